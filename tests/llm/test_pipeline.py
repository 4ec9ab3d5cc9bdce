"""What the corpus pipeline leaves, on made-up documents with one fault each."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from shopscope.llm.piece_codec import decode_ids, default_model

SHARED = "This line of more than twenty characters stands in many documents."


def prose(seed, words=160):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("etaoinshrdlucmfwyp", k=rng.randrange(2, 9))) for _ in range(words))


def test_each_stage_removes_its_own_fault(spark, tmp_path):
    item = prose("item", 30)
    texts = {
        1: prose(1), 2: prose(2), 3: f"{prose(3)}\n{SHARED}", 4: f"{SHARED}\n{prose(4)}", 5: f"{prose(5)}\n{SHARED}",
        6: prose(1), 7: f"{prose(7)} {item}", 8: "too short", 9: "again and again " * 60, 10: None, 11: "",
    }
    rows = [(doc, text, "en", "made up", len(text or "")) for doc, text in texts.items()]
    documents = spark.createDataFrame([*rows, rows[1]], "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    result = corpus_pipeline.run(spark, str(tmp_path))
    left = {row["doc_id"]: row["decoded"] for row in decode_ids(result, default_model()).collect()}
    assert left == {1: texts[1], 2: texts[2], 3: prose(3), 4: prose(4), 5: texts[5]}
    assert result.where(~F.col("restored")).isEmpty() and result.count() == 5


def test_no_documents_give_none(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
