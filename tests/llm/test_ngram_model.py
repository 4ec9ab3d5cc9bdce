"""The word pair model against plain Kneser-Ney over dictionaries, on made-up texts."""

import math
import os
import random
from collections import Counter, defaultdict

import pytest

from shopscope.llm import ngram_model
from shopscope.session import new_work_dir

WORDS = ["the", "a", "cat", "dog", "sat", "ran", "on", "mat", "é", *(f"w{i}" for i in range(60))]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(WORDS, [60 / (i + 1) for i in range(len(WORDS))], k=rng.randrange(40))) for _ in range(200)]
    rows = [(i, text) for i, text in enumerate([*texts, texts[0], "", None, "The  CAT\n sat"])]
    return spark.createDataFrame(rows, "doc_id long, text string")


def discounts(counts):
    n = [sum(count == k for count in counts) for k in (1, 2, 3, 4)]
    if min(n) == 0:
        return 0.5, 0.5, 0.5
    share = n[0] / (n[0] + 2 * n[1])
    return tuple(min(max(k - (k + 1) * share * n[k] / n[k - 1], 0.05), k - 0.05) for k in (1, 2, 3))


def tokens(text):
    return [*(text or "").lower().split(), "\n"]


def plain_scores(texts, queries):
    pairs = Counter(pair for text in texts for pair in zip(["\n", *tokens(text)], tokens(text)))
    words = Counter(word for text in texts for word in tokens(text))
    continued, after = Counter(second for _, second in pairs), defaultdict(list)
    for (first, _), count in pairs.items():
        after[first].append(count)
    pair_steps, word_steps = discounts(pairs.values()), discounts(continued.values())
    less = lambda count, steps: count - (steps[min(count, 3) - 1] if count else 0)
    spared = sum(word_steps[min(n, 3) - 1] for n in continued.values()) / len(pairs)

    def probability(first, second):
        lower = less(continued[second], word_steps) / len(pairs) + spared / (len(words) + 1)
        if first not in after:
            return lower
        rest = sum(pair_steps[min(n, 3) - 1] for n in after[first])
        return (less(pairs[first, second], pair_steps) + rest * lower) / words[first]

    return [sum(math.log10(probability(*pair)) for pair in zip(["\n", *tokens(text)], tokens(text))) for text in queries]


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "max_files": 3}])
def test_scores_equal_plain_kneser_ney(spark, docs, sizes):
    folder = new_work_dir(spark, "plain-model")
    model = ngram_model.train_pair_model(docs, folder, **sizes)
    # However many shards, the number of files stays the same.
    assert len(os.listdir(folder)) <= 5 * sizes.get("max_files", 1)
    texts = [row["text"] for row in docs.orderBy("doc_id").collect()]
    queries = [*texts[-40:], "never seen the cat", "the the the"]
    rows = spark.createDataFrame(list(enumerate(queries)), "doc_id long, text string")
    found = [row["lm"] for row in ngram_model.score_texts(rows, model).orderBy("doc_id").collect()]
    assert [row["score"] for row in found] == pytest.approx(plain_scores(texts, queries))
    assert [row["n_tokens"] for row in found] == [len(tokens(text)) for text in queries]
    assert found[-2]["n_known"] == 3


def test_nothing_to_learn_from(spark, docs):
    model = ngram_model.train_pair_model(docs.limit(0), new_work_dir(spark, "empty-model"))
    rows = ngram_model.score_texts(docs, model).select("lm.*").collect()
    assert len(rows) == docs.count() and all(math.isfinite(row["score"]) and row["n_known"] == 0 for row in rows)
