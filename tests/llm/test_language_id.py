"""Languages of made-up texts, each language with syllables of its own."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopscope.llm import language_id

SYLLABLES = {
    "aa": "the and ing tion her ous ly est".split(),
    "bb": "der und sch keit zu über ein ver".split(),
    "cc": "ción que los ña ado mente ar ez".split(),
    "д": "при ство ный ать ого ение по ка".split(),
}


def made_up(language, rng, words):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randrange(1, 4))) + rng.choice(["", "", ",", "."]) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    rows = [(i, made_up(language, rng, rng.choice([3, 20, 200])), language, "x") for i in range(600) for language in [rng.choice(list(SYLLABLES))]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, language string")


@pytest.fixture(scope="module")
def model(docs):
    return language_id.learn_languages(docs.where("doc_id < 400"), texts_per_language=80)


def test_subwords_equal_a_plain_search():
    texts = ["Über 2 Ça-va?", "", "12 +", "a", "ab\n\nabc d'é"]
    ids, owner = language_id.subwords(texts)
    for k, text in enumerate(texts):
        spaced = f" {' '.join(''.join(c if c.isalpha() else ' ' for c in text.lower()).split())} "
        plain = []
        for start in range(len(spaced)):
            for size in (2, 3, 4):
                part = spaced[start : start + size]
                if len(part) == size and part.strip() and " " not in part[1:-1]:
                    value = ord(part[0])
                    for i, char in enumerate(part[1:], 2):
                        value = (value * 0x01000193 + ord(char) + i) % 2**32
                    plain.append(value * 0x9E3779B1 % 2**32 >> 18)
        assert ids[owner == k].tolist() == plain


def test_languages_of_texts_kept_back(docs, model):
    found = language_id.predict_languages(docs.where("doc_id >= 400"), model)
    rows = found.select("lang", "language.*").toDF("truth", "lang", "score", "accepted").collect()
    assert len(rows) == 200 and sum(row["truth"] == row["lang"] for row in rows) >= 196
    accepted = [row for row in rows if row["accepted"]]
    assert len(accepted) > 150 and sum(row["truth"] != row["lang"] for row in accepted) <= 4
    # Calibrated: the mean probability is close to the share that is right.
    assert abs(np.mean([row["score"] for row in rows]) - np.mean([row["truth"] == row["lang"] for row in rows])) < 0.05


def test_unclear_texts_are_rejected():
    """Labels drawn by lot leave nothing to learn, so next to nothing may be accepted."""
    rng = random.Random(9)
    texts = [made_up("aa", rng, 12) for _ in range(300)]
    model = language_id.train(texts, [rng.choice("xyz") for _ in texts])
    assert (model.probabilities([made_up("aa", rng, 12) for _ in range(100)]).max(1) >= model.min_score).mean() < 0.2


def test_odd_texts(spark, docs, model):
    long = made_up("bb", random.Random(1), 200_000)
    texts = [None, "", " \n", "1234 !?", "λόγος", "the and", "the and", long]
    rows = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, language string")
    found = [row["language"] for row in language_id.predict_languages(rows, model, slice_bytes=100).orderBy("doc_id").collect()]
    assert [tuple(row) for row in found[:4]] == [("und", 0.0, False)] * 4
    assert found[4]["lang"] in SYLLABLES and found[5] == found[6] and found[5]["lang"] == "aa" and found[7]["lang"] == "bb"
    assert all(0 <= row["score"] <= 1 for row in found)
    assert language_id.predict_languages(rows.limit(0), model).count() == 0


def test_without_labelled_texts_nothing_is_determined(docs):
    nothing = language_id.learn_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    rows = language_id.predict_languages(docs, nothing).select("language.lang").distinct().collect()
    assert [row["lang"] for row in rows] == ["und"]


def test_one_language_alone(docs):
    only = language_id.learn_languages(docs.where("lang = 'cc'"), texts_per_language=3)
    assert language_id.predict_languages(docs, only).select("language.lang").distinct().count() == 1
