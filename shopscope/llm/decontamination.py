"""Detection of benchmark passages in training documents.

A window is a run of ``width`` words of a benchmark item. To find every window
in a document it's enough to look at three-word grams that start at every
eleventh word: each run of 13 words holds exactly one of them. These few grams
meet a broadcast hash set of the items' grams; the neighbourhood of each match is
then compared word by word with the items' windows. All of it runs as DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.text import read_table, row_key

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Java matches these many times faster than the same sets written as what they leave out.
_WORD = r"[a-z0-9\x{80}-\x{10FFFF}]+"
_WORD_ANY_CASE = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
_GRAM = 3


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.translate(text, _UPPER, _UPPER.lower()), F.lit(_WORD), F.lit(0))


def _small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has no more than ``max_rows`` rows of
    fixed width; otherwise Spark joins it by a shuffle."""
    return F.broadcast(df) if df.count() <= max_rows else df


def _item_windows(items: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """(size, window, items): each run of words with the ids of the items that hold
    it; an item without an id adds its runs only."""
    words = items.select(F.col(id_col).cast("string").alias("item"), _words(text_col).alias("w"))
    runs = words.where("size(w) > 0").withColumn("size", F.least(F.lit(width), F.size("w")))
    return (
        runs.select("item", "size", F.explode(F.expr("transform(sequence(1, size(w) - size + 1), i -> slice(w, i, size))")).alias("window"))
        .groupBy("size", "window")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )


def benchmark_hits(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    width: int = 13,
    broadcast_rows: int = 2_000_000,
) -> DataFrame:
    """(key, start, end, items): every occurrence of an item's window in ``docs``,
    which has a column ``key``; start and end count words from 0.

    An item with fewer than ``width`` words is one window; an item without words
    has none. ``items`` holds no entry for an item without an id.
    """
    windows = _item_windows(items, item_id_col, item_text_col, width)
    # At most ``width`` different sizes, so this list stays short.
    sizes = sorted(row["size"] for row in windows.select("size").distinct().collect())
    if not sizes:
        sizes = [width]

    gram = F.expr(f"xxhash64(slice(window, i + 1, least({_GRAM}, size)))")
    grams = (
        windows.select("size", "window", F.explode(F.expr(f"sequence(0, size - least({_GRAM}, size))")).alias("i"))
        .select("size", gram.alias("gram"))
        .distinct()
    )

    def anchors(size: int) -> str:
        """Neighbourhoods of the grams at each ``step``-th word, for one size."""
        length = min(_GRAM, size)
        step = size - length + 1
        return (
            f"transform(filter(sequence(0, greatest(size(w) - {length}, 0), {step}), i -> size(w) >= {size}), i -> struct("
            f"{size} as size, greatest(i - {step - 1}, 0) as first, xxhash64(slice(w, i + 1, {length})) as gram, "
            f"slice(w, greatest(i - {step - 1}, 0) + 1, least(i, {step - 1}) + {size}) as near))"
        )

    found = (
        docs.select("key", _words(text_col).alias("w"))
        .select("key", F.explode(F.expr(f"flatten(array({', '.join(map(anchors, sizes))}))")).alias("a"))
        .select("key", "a.*")
        .join(_small(grams, broadcast_rows), ["size", "gram"])
        .select("key", "first", "size", F.explode(F.expr(
            "transform(sequence(0, size(near) - size), s -> struct(s as shift, slice(near, s + 1, size) as window))"
        )).alias("r"))
        .select("key", (F.col("first") + F.col("r.shift")).alias("start"), "size", "r.window")
    )
    return found.join(windows, ["size", "window"]).select(
        "key", "start", (F.col("start") + F.col("size")).alias("end"), "items"
    )


def contamination_report(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    width: int = 13,
    one_in: int = 20,
    output: str = "contamination",
) -> DataFrame:
    """``docs`` with a struct column ``output``: n_words, n_hit (words inside any
    window of an item), n_items, items (their sorted ids, as far as they have one) and contaminated (words
    were hit, and they are at least one in ``one_in`` of all).

    A null or empty text has no words and is clean. Repeated rows get equal
    results. Other columns pass through; a column already named ``output`` is
    replaced.
    """
    key = "__contamination_key"
    covered = F.expr(
        "aggregate(array_sort(collect_set(struct(start, end))), struct(0L as hit, 0L as reach), (acc, x) -> struct("
        "acc.hit + greatest(x.end - greatest(x.start, acc.reach), 0L) as hit, greatest(acc.reach, x.end) as reach)).hit"
    )
    keyed = docs.withColumn(key, row_key(id_col, text_col))
    hits = (
        benchmark_hits(keyed.select(F.col(key).alias("key"), F.col(text_col)), items, text_col, item_id_col, item_text_col, width)
        .select("key", F.col("start").cast("long").alias("start"), F.col("end").cast("long").alias("end"), "items")
        .groupBy("key")
        .agg(covered.alias("__n_hit"), F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("__items"))
    )
    n_words = F.coalesce(F.regexp_count(text_col, F.lit(_WORD_ANY_CASE)), F.lit(0)).cast("long")
    n_hit = F.coalesce("__n_hit", F.lit(0).cast("long"))
    found = F.coalesce("__items", F.array().cast("array<string>"))
    return (
        keyed.withColumn("__n_words", n_words)
        .join(hits, keyed[key] == hits["key"], "left")
        .withColumn(
            output,
            F.struct(
                F.col("__n_words").alias("n_words"),
                n_hit.alias("n_hit"),
                F.size(found).cast("long").alias("n_items"),
                found.alias("items"),
                ((n_hit > 0) & (n_hit * one_in >= F.col("__n_words"))).alias("contaminated"),
            ),
        )
        .drop(key, hits["key"], "__n_words", "__n_hit", "__items")
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that aren't contaminated, with their columns.

    Null and empty texts stay, and so do all rows if there are no items. Repeated rows
    stay or go together, and no rows give none.
    """
    verdict = "__contamination_verdict"
    report = contamination_report(docs, items, id_col, text_col, output=verdict)
    return report.where(~F.col(f"{verdict}.contaminated")).drop(verdict)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that also stand in a benchmark item."""
    report = contamination_report(
        read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark")
    )
    result = F.col("contamination")
    return report.select(
        "doc_id",
        result["n_words"].alias("n_words"),
        result["n_hit"].alias("n_hit"),
        result["n_items"].alias("n_items"),
        F.sha2(F.array_join(result["items"], ","), 256).alias("items_sha256"),
        result["contaminated"].alias("contaminated"),
    )
