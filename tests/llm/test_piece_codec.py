"""Texts encoded in many chunks against the library's ids for the whole."""

import random

import numpy as np
import pytest

from shopscope.llm import piece_codec


@pytest.mark.parametrize("group_chunks", [1, 3, 64])
def test_texts_of_many_chunks_equal_the_library(spark, group_chunks):
    rng = random.Random(group_chunks)
    syllables = ["the", "ing", "tion", "é", "un", " ", "  ", ".", "\n", "中", "\U0001f600", "s"]
    texts = ["".join(rng.choices(syllables, k=900)), "".join(rng.choices(syllables[:5], k=700)), "a" * 1500, " " * 400, "short", "", None]
    rows = spark.createDataFrame([(i, text, "x", "y") for i, text in enumerate([*texts, texts[0]])], "doc_id long, text string, key string, restored string")
    model = piece_codec.default_model()
    library = piece_codec.PieceScanner(open(model, "rb").read()).library
    found = piece_codec.encode_texts(rows, model, chunk_chars=60, group_chunks=group_chunks).collect()
    assert len(found) == len(texts) + 1 and all(row["restored"] for row in found)
    assert all(row["piece_ids"] == library.encode(row["text"] or "") for row in found)
    assert piece_codec.encode_texts(rows.limit(0), model).count() == 0


def test_products_are_associative():
    rng = np.random.default_rng(2)
    a, b, c = (np.where(rng.random((5, 5)) < 0.5, 0.0, -np.inf) for _ in range(3))
    assert np.array_equal(piece_codec._times(piece_codec._times(a, b), c), piece_codec._times(a, piece_codec._times(b, c)))
