"""Runs of repeated words against a plain search over all periods."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopscope.llm.periodic_runs import find_runs, run_digests, word_runs

import numpy as np


def plain_runs(words, min_length=6, min_periods=4):
    found, n = {}, len(words)
    for period in range(1, n // min_periods + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_length, min_periods * period):
                found.setdefault((start, end), period)  # the smallest period comes first
            start = max(start + 1, end - period + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def plain_collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=60), st.sampled_from([(6, 4), (2, 2), (5, 3)]))
def test_runs_equal_a_plain_search(words, limits):
    assert word_runs(np.array([*words, 3]), *limits).tolist() == [list(run) for run in plain_runs(words, *limits)]


def made_up_texts():
    rng = random.Random(2)
    for _ in range(150):
        words = []
        while len(words) < rng.randrange(200):
            said = [rng.choice("abcdefgh") for _ in range(rng.randrange(1, 9))]
            words += (said * rng.randrange(1, 9))[: rng.randrange(1, 60)]
        yield rng.choice([" ", "\n", " \t "]).join(words)


ODD = [None, "", " \t\n", "one", "la " * 5, "la " * 6, "x\x1cy " * 7, " " + "ho ho hum\r\n" * 9 + "é", "é é é é " * 8]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [*ODD, *made_up_texts()]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(None, "ha " * 9, None)] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, repetition string")


def test_every_text_keeps_one_period_of_each_run(docs):
    rows = find_runs(docs, slice_bytes=500).collect()
    assert len(rows) == docs.count()
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        runs = plain_runs(words)
        found = row["repetition"]
        assert [tuple(run) for run in found["runs"]] == runs
        assert (found["n_words"], found["collapsed"]) == (len(words), plain_collapsed(words, runs))


def test_digests_name_the_run_with_most_periods(spark):
    texts = [(1, "a a a a a a b c b c b c b c b c b c"), (2, "a b c"), (3, None), (4, "x y " * 3 + "z")]
    rows = {row["doc_id"]: tuple(row)[1:] for row in run_digests(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert rows == {
        1: (2, 0, 6, 1, 6000, sha("0,6,1\n6,12,2\n"), sha("a b c")),
        2: (0, None, None, None, None, sha(""), sha("a b c")),
        3: (0, None, None, None, None, sha(""), sha("")),
        4: (0, None, None, None, None, sha(""), sha("x y x y x y z")),
    }


def test_no_rows_give_no_rows(docs):
    assert find_runs(docs.where(F.lit(False))).count() == 0
    assert run_digests(docs.limit(0)).count() == 0
