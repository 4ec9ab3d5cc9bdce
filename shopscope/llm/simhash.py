"""Near-duplicate detection with SimHash fingerprints and a trie self-join.

Two fingerprints of 64 bits that differ in at most three agree on one of four
blocks of 16 bits. Each fingerprint is therefore stored four times, turned so
that another block leads, and a binary trie over the turned values needs to be
searched only below equal leading blocks. There, pairs of trie nodes go down
together; a pair counts the bits in which its paths differ and is given up when
they exceed the budget. A cell, one pair of nodes, that holds too many
fingerprints for one task is split into the pairs of its children.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.components import connected_components
from shopscope.llm.text import lowered_words, read_table
from shopscope.session import write_once

BITS = 64
STEP = 8
_FRONTIER = 1 << 18
_BATCH_SHINGLES = 1 << 15


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of the word shingles of ``text``: a bit is set if more than half
    of the shingle hashes have it. No words give zero."""
    words = lowered_words(text)
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, n, _BATCH_SHINGLES):
        stop = min(n, start + _BATCH_SHINGLES)
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), seed) for i in range(start, stop)),
            dtype="<u8",
            count=stop - start,
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def add_fingerprint(docs: DataFrame, text_col: str, output: str, shingle_words: int = 3) -> DataFrame:
    """``docs`` with the fingerprint of each text as a signed long in ``output``."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(text, shingle_words) for text in texts], dtype=np.uint64)
        return pd.Series(values.view(np.int64))

    return docs.withColumn(output, of_texts(F.col(text_col)))


def _links(key: np.ndarray, cells: np.ndarray, budget: int) -> np.ndarray:
    """For each fingerprint the position of one it is tied to, itself included,
    so that these ties join all fingerprints within ``budget`` bits.

    ``key`` holds turned fingerprints; ``cells`` rows (first, middle, end, errors,
    depth): the two nodes of a cell are key[first:middle] and key[middle:end],
    or one node, paired with itself, if middle equals end. Both are sorted.
    """
    root = np.arange(len(key))
    bits_before: dict[int, np.ndarray] = {}

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    def settle() -> None:
        nonlocal root
        while not np.array_equal(root, root[root]):
            root = root[root]

    def tie(a: np.ndarray, b: np.ndarray) -> None:
        pairs = np.stack([root[a], root[b]])
        pairs = np.unique(pairs[:, pairs[0] != pairs[1]], axis=1)
        for i, j in pairs.T:
            i, j = find(i), find(j)
            root[max(i, j)] = min(i, j)
        settle()

    def middle(low: np.ndarray, high: np.ndarray, depth: int) -> np.ndarray:
        if depth not in bits_before:
            bit = (key >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
            bits_before[depth] = np.concatenate([[0], np.cumsum(bit)]).astype(np.int32)
        ones = bits_before[depth]
        return high - (ones[high] - ones[low])

    selfs = cells[:, 1] == cells[:, 2]
    start = np.stack(
        [
            cells[:, 0],
            cells[:, 1],
            np.where(selfs, cells[:, 0], cells[:, 1]),
            cells[:, 2],
            cells[:, 3],
        ]
    )
    stack = [(int(depth), start[:, cells[:, 4] == depth]) for depth in np.unique(cells[:, 4])]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > _FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(depth, pairs[:, half:]), (depth, pairs[:, :half])]
            continue
        a0, a1, b0, b1, errors = pairs
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        one, other = a0[single], b0[single]
        near = np.bitwise_count(key[one] ^ key[other]) <= budget
        tie(one[near], other[near])
        pairs = pairs[:, ~single]
        # Nodes whose fingerprints are all tied together have nothing to add.
        change = np.concatenate([[0], np.cumsum(root[1:] != root[:-1])])
        a0, a1, b0, b1, errors = pairs
        joined = (change[a0] == change[a1 - 1]) & (change[b0] == change[b1 - 1]) & (root[a0] == root[b0])
        a0, a1, b0, b1, errors = pairs[:, ~joined]
        if not len(a0) or depth == BITS:
            tie(a0, b0)
            continue
        am, bm = middle(a0, a1, depth), middle(b0, b1, depth)
        own = (a0 == b0) & (a1 == b1)
        children = np.concatenate(
            [
                np.stack([a0, am, b0, bm, errors]),
                np.stack([am, a1, bm, b1, errors]),
                np.stack([a0, am, bm, b1, errors + 1]),
                np.stack([am, a1, b0, bm, errors + 1])[:, ~own],
            ],
            axis=1,
        )
        a0, a1, b0, b1, errors = children
        alive = (a1 > a0) & (b1 > b0) & (errors <= budget) & ~((a0 == b0) & (a1 - a0 == 1) & (b1 - b0 == 1))
        if alive.any():
            stack.append((depth + 1, children[:, alive]))
    return root


def _join_cells(budget: int):
    """The task's part: reads rows sorted by cell and returns ties (a, b)."""

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def solve(rows: pd.DataFrame) -> pd.DataFrame:
            key = rows["key"].to_numpy().view(np.uint64)
            turn = rows["turn"].to_numpy().astype(np.uint64)
            cell, side = rows["cell"], rows["side"].to_numpy()
            first = np.flatnonzero((cell != cell.shift()).to_numpy())
            end = np.append(first[1:], len(rows))
            right = np.add.reduceat(side == 2, first)
            left = np.add.reduceat(side == 1, first)
            bounds = np.stack(
                [first, end - right, end, rows["errors"].to_numpy()[first], rows["depth"].to_numpy()[first]], axis=1
            ).astype(np.int64)
            # A pair of two nodes needs both; a node paired with itself needs two values.
            useful = np.where(side[first] == 0, end - first > 1, (left > 0) & (right > 0))
            root = _links(key, bounds[useful], budget)
            tied = np.flatnonzero(root != np.arange(len(root)))
            back = turn * np.uint64(16)
            whole = (key >> back) | np.where(back == 0, np.uint64(0), key << ((np.uint64(64) - back) % np.uint64(64)))
            whole = whole.view(np.int64)
            return pd.DataFrame({"a": whole[tied], "b": whole[root[tied]]})

        held: list[pd.DataFrame] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= _FRONTIER:
                rows = pd.concat(held, ignore_index=True)
                last = int((rows["cell"] != rows["cell"].iloc[-1]).sum())
                if last:
                    yield solve(rows[:last].reset_index(drop=True))
                held = [rows[last:]]
                size = len(rows) - last
        if size > 1:
            yield solve(pd.concat(held, ignore_index=True))

    return join


def near_links(prints: DataFrame, budget: int = 3, cell_rows: int = 250_000) -> DataFrame:
    """Ties (a, b) between values of ``prints`` (one long column ``fp`` of distinct
    values) that differ in at most ``budget`` bits, 3 at most.

    Enough ties come back to connect all that are linked, not every pair: a
    cluster of n values gives about n ties. ``cell_rows`` is the most that one
    task takes at once; larger cells are split, whatever their number.
    """
    if not 0 <= budget <= 3:
        raise ValueError("four leading blocks find differences of up to three bits")
    turned = F.when(F.col("turn") == 0, F.col("fp")).otherwise(
        F.expr("shiftleft(fp, turn * 16) | shiftrightunsigned(fp, 64 - turn * 16)")
    )
    rows = prints.select("fp", F.explode(F.array(*[F.lit(i) for i in range(4)])).alias("turn")).select(
        "turn",
        turned.alias("key"),
        F.concat_ws("/", "turn", F.expr("shiftrightunsigned(key, 48)")).alias("cell"),
        F.lit(0).alias("side"),
        F.lit(0).alias("errors"),
        F.lit(16).alias("depth"),
    )
    ready = None
    while True:
        large = rows.groupBy("cell").count().where(F.col("count") > cell_rows).select("cell")
        if large.isEmpty() or rows.agg(F.max("depth")).first()[0] >= BITS:
            break
        large = write_once(large, "large-cells")
        small = rows.join(large, "cell", "left_anti")
        ready = small if ready is None else ready.union(small)
        rows = write_once(_children(rows.join(large, "cell"), budget), "cells")
    rows = rows if ready is None else ready.union(rows)
    return (
        rows.repartition("cell")
        .sortWithinPartitions("cell", "side", F.expr("key < 0"), "key")
        .mapInPandas(_join_cells(budget), "a long, b long")
    )


def _children(rows: DataFrame, budget: int) -> DataFrame:
    """The rows of cells in the pairs of child nodes, one step of bits deeper.

    A value joins the pairs of its own child node with every node whose path
    differs by no more bits than are left; pairs beyond the budget never arise.
    """
    masks = F.array(*[F.lit(mask) for mask in range(1 << STEP) if mask.bit_count() <= budget])
    own = F.expr(f"cast(shiftrightunsigned(key, {BITS - STEP} - depth) & {(1 << STEP) - 1} as int)")
    split = rows.withColumn("own", own).withColumn("mask", F.explode(masks))
    split = split.withColumn("other", F.expr("own ^ mask"))
    side = (
        F.when((F.col("side") == 0) & (F.col("mask") == 0), 0)
        .when(F.col("side") == 0, F.when(F.col("own") < F.col("other"), 1).otherwise(2))
        .otherwise(F.col("side"))
    )
    # The left node's bits come first in the name, so both sides agree on it.
    left_first = F.when(side == 2, F.concat_ws("-", "other", "own")).otherwise(F.concat_ws("-", "own", "other"))
    return split.where(F.expr(f"errors + bit_count(mask) <= {budget}")).select(
        "turn",
        "key",
        F.concat_ws("/", "cell", left_first).alias("cell"),
        side.alias("side"),
        F.expr("errors + bit_count(mask)").cast("int").alias("errors"),
        (F.col("depth") + STEP).alias("depth"),
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 3,
) -> DataFrame:
    """(id, text_hash, fingerprint, group, component) of every row of ``docs``.

    A ``group`` holds all rows that can be reached over fingerprints differing in
    at most ``max_bits`` bits, and ``component`` is its smallest id. Equal texts
    share a fingerprint; so do all texts without words, null included. Where no
    row of a group has an id, ``component`` is null.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    prints = write_once(add_fingerprint(rows, "text", "fingerprint", shingle_words).drop("text"), "fingerprints")
    classes = write_once(
        prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("id").alias("first_id")), "fingerprint-classes"
    )
    nodes = connected_components(near_links(classes.select("fp"), max_bits))
    placed = classes.join(nodes, classes["fp"] == nodes["node"], "left").select(
        F.col("fp").alias("fingerprint"), "first_id", F.coalesce("component", "fp").alias("group")
    )
    groups = placed.groupBy("group").agg(F.min("first_id").alias("component"))
    return prints.join(placed.join(groups, "group"), "fingerprint").select(
        "id", "text_hash", "fingerprint", "group", "component"
    )


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings: int) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest
    id, and the smallest hash of its text among rows with one id. Rows without an
    id come first. ``settings`` go to ``near_duplicate_groups``."""
    kept = (
        near_duplicate_groups(docs, id_col, text_col, **settings)
        .groupBy("group")
        .agg(F.min(F.struct("id", "text_hash")).alias("first"))
        .select(F.col("first.id").alias("__kept_id"), F.col("first.text_hash").alias("__kept_hash"))
    )
    text_hash = "__text_hash"
    return (
        docs.withColumn(text_hash, F.xxhash64(text_col))
        .join(kept, F.col(id_col).eqNullSafe(F.col("__kept_id")) & (F.col(text_hash) == F.col("__kept_hash")), "left_semi")
        .dropDuplicates([id_col, text_hash])
        .drop(text_hash)
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
