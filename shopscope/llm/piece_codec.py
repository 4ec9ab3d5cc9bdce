"""SentencePiece encoding and decoding of texts of any length.

Ordinary texts go to the library whole. A giant text is cut into chunks that
different tasks encode. What a chunk needs to know of the others is the piece that
lies across its borders. Each chunk first gives a transfer matrix over the pieces
possible at its two borders: 0 where a valid run of pieces leads from one to the
other, minus infinity elsewhere. Max-plus products of these matrices are
associative, so tasks multiply the matrices of neighbouring chunks first, and the few
products of a text fix the pieces at the borders of these groups. Each group then fixes
its inner borders, and each chunk is traced back by itself.

A run of pieces is what byte-pair merging makes of a text exactly if merging
leaves each two neighbours as they are, so the result equals the library's.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, reduce
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from shopscope.llm.text import read_table
from shopscope.session import write_once

SPACE = "▁"
_ROWS = 256
Span = tuple[int, int]


class PieceScanner:
    """Piece boundaries of parts of one text under a byte-pair vocabulary."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = self.library
        self.ids = {
            special.id_to_piece(i): i
            for i in range(special.get_piece_size())
            if not (special.is_byte(i) or special.is_control(i) or special.is_unknown(i))
        }
        self.bytes = [special.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        self.longest = max(map(len, self.ids))
        # If no piece has a space mark after another character, every such
        # place in a text is a border between pieces.
        self.cuts_at_spaces = not any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.stay_apart = lru_cache(maxsize=1 << 18)(self._stay_apart)

    def _merge(self, text: str) -> list[str]:
        parts = list(text)
        while True:
            known = [
                (-self.library.get_score(self.ids[a + b]), i)
                for i, (a, b) in enumerate(zip(parts, parts[1:]))
                if a + b in self.ids
            ]
            if not known:
                return parts
            i = min(known)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _stay_apart(self, left: str, right: str) -> bool:
        return self._merge(left + right) == ([left, right] if left else [right])

    def border_pieces(self, text: str, at: int, first: bool) -> list[Span]:
        """Pieces that start before ``at`` and reach it; before the text, none."""
        if first:
            return [(at, at)]
        return [
            (start, end)
            for start in range(max(0, at - self.longest), at)
            for end in range(at, min(len(text), start + self.longest) + 1)
            if end == start + 1 or text[start:end] in self.ids
        ]

    def _walk(self, text: str, origins: list[Span], stop: int) -> dict[Span, dict[Span, int]]:
        """For each piece the pieces that can stand before it, with a bit for
        each of ``origins`` from which that way leads."""
        reached: dict[Span, dict[Span, int]] = {}
        ending: dict[int, dict[Span, int]] = {}
        for bit, span in enumerate(origins):
            reached[span] = {span: 1 << bit}
            ending.setdefault(span[1], {})[span] = 1 << bit
        position = min(ending, default=stop)
        while position < stop:
            before = ending.pop(position, None)
            for end in range(position + 1, min(len(text), position + self.longest) + 1) if before else ():
                piece = text[position:end]
                if end > position + 1 and piece not in self.ids:
                    continue
                ways = {span: mask for span, mask in before.items() if self.stay_apart(text[slice(*span)], piece)}
                if ways:
                    mask = 0
                    for way in ways.values():
                        mask |= way
                    reached[position, end] = ways
                    ending.setdefault(end, {})[position, end] = mask
            position += 1
        return reached

    def _cuts(self, text: str, start: int, stop: int) -> tuple[int, int] | None:
        """First and last certain border in ``start``..``stop``, if there is one."""
        if not self.cuts_at_spaces:
            return None
        is_cut = lambda i: text[i] == SPACE and text[i - 1] != SPACE
        first = next((i for i in range(max(start, 1), stop) if is_cut(i)), None)
        return None if first is None else (first, next(i for i in range(stop - 1, first - 1, -1) if is_cut(i)))

    def transfer(self, text: str, start: int, stop: int, first: bool) -> np.ndarray:
        """Max-plus matrix from the pieces at ``start`` to those at ``stop``."""
        origins, goals = self.border_pieces(text, start, first), self.border_pieces(text, stop, False)
        matrix = np.full((len(origins), len(goals)), -np.inf)
        cuts = self._cuts(text, start + self.longest, stop)
        if cuts:
            head = self._walk(text, origins, cuts[0])
            alive = 0
            for span, ways in head.items():
                if span[1] == cuts[0]:
                    for mask in ways.values():
                        alive |= mask
            tail = self._walk(text, [(cuts[1], cuts[1])], stop)
            ends = {span: alive for span in tail}
        else:
            ends = {}
            for span, ways in self._walk(text, origins, stop).items():
                for mask in ways.values():
                    ends[span] = ends.get(span, 0) | mask
        for column, goal in enumerate(goals):
            for row in range(len(origins)):
                if ends.get(goal, 0) >> row & 1:
                    matrix[row, column] = 0.0
        return matrix

    def _trace(self, text: str, origin: Span, goal: Span | None, stop: int) -> list[int]:
        """Ids of the pieces after ``origin`` up to ``goal``, or up to ``stop``."""
        reached = self._walk(text, [origin], stop)
        if goal is None:
            goal = next(span for span in reached if span[1] == stop)
        spans = []
        while goal != origin:
            spans.append(goal)
            goal = next(iter(reached[goal]))
        return [i for span in reversed(spans) for i in self._ids(text[slice(*span)])]

    def _ids(self, piece: str) -> list[int]:
        known = self.ids.get(piece)
        return [self.bytes[b] for b in piece.encode("utf-8", "surrogatepass")] if known is None else [known]

    def encode_part(self, text: str, start: int, stop: int, origin: Span, goal: Span) -> list[int]:
        """Ids of the pieces that start in ``start``..``stop``, given those at
        its borders."""
        cuts = self._cuts(text, max(start, origin[1]), stop)
        if not cuts:
            return self._trace(text, origin, goal, stop)
        head = self._trace(text, origin, None, cuts[0]) if origin[1] < cuts[0] else []
        # The library puts a space mark before each text, as stands here already.
        between = self.library.encode(text[cuts[0] + 1 : cuts[1]].replace(SPACE, " ")) if cuts[0] < cuts[1] else []
        return head + between + self._trace(text, (cuts[1], cuts[1]), goal, stop)


def _scanner(model: bytes, cache: dict = {}) -> PieceScanner:
    if model not in cache:
        cache[model] = PieceScanner(model)
    return cache[model]


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus product."""
    return (a[:, :, None] + b[None, :, :]).max(axis=1)


def _choose_borders(matrices: list[np.ndarray], origin: int = 0, goal: int | None = None) -> list[int]:
    """The piece at each border, from ``origin`` to ``goal`` or any piece at the end."""
    only = lambda size, place: np.where(np.arange(size) == place, 0.0, -np.inf)
    ahead = [only(len(matrices[0]), origin)[None, :]]
    for matrix in matrices:
        ahead.append(_times(ahead[-1], matrix))
    width = matrices[-1].shape[1]
    behind = [(np.zeros(width) if goal is None else only(width, goal))[:, None]]
    for matrix in reversed(matrices):
        behind.append(_times(matrix, behind[-1]))
    return [int(np.argmax(a[0] + b[:, 0])) for a, b in zip(ahead, reversed(behind))]


def _matrices(rows: pd.DataFrame) -> list[np.ndarray]:
    return [np.reshape(matrix, (-1, width)) for matrix, width in zip(rows["matrix"], rows["width"])]


def _encode_giants(giants: DataFrame, model: bytes, chunk_chars: int, group_chunks: int) -> DataFrame:
    """(key, ids) for the distinct rows (key, text) of ``giants``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        margin = _scanner(model).longest
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                text = SPACE + text.replace(" ", SPACE)
                for number, start in enumerate(range(0, len(text), chunk_chars)):
                    low, stop = max(0, start - margin), min(len(text), start + chunk_chars)
                    yield pd.DataFrame(
                        {"key": [key], "number": [number], "start": [start - low], "stop": [stop - low],
                         "part": [text[low : stop + margin]]}
                    )

    def transfer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = _scanner(model)
        for batch in batches:
            matrices = [
                scanner.transfer(row.part, row.start, row.stop, row.number == 0) for row in batch.itertuples(index=False)
            ]
            yield pd.DataFrame(
                {
                    "key": batch["key"],
                    "number": batch["number"],
                    "width": [matrix.shape[1] for matrix in matrices],
                    "matrix": [matrix.ravel() for matrix in matrices],
                }
            )

    def multiply(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        product = reduce(_times, _matrices(rows.sort_values("number")))
        return pd.DataFrame({"key": key[0], "group": key[1], "width": product.shape[1], "matrix": [product.ravel()]})

    def combine(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("group")
        borders = _choose_borders(_matrices(rows))
        return pd.DataFrame({"key": key[0], "group": rows["group"], "first": borders[:-1], "last": borders[1:]})

    def settle(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("number")
        borders = _choose_borders(_matrices(rows), int(rows["first"].iat[0]), int(rows["last"].iat[0]))
        return pd.DataFrame({"key": key[0], "number": rows["number"], "origin": borders[:-1], "goal": borders[1:]})

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = _scanner(model)
        for batch in batches:
            ids = []
            for row in batch.itertuples(index=False):
                origin = scanner.border_pieces(row.part, row.start, row.number == 0)[row.origin]
                goal = scanner.border_pieces(row.part, row.stop, False)[row.goal]
                ids.append(np.array(scanner.encode_part(row.part, row.start, row.stop, origin, goal), np.int32))
            yield pd.DataFrame({"key": batch["key"], "number": batch["number"], "ids": ids})

    parts = write_once(
        giants.repartition("key").mapInPandas(cut, "key string, number int, start int, stop int, part string")
        .repartition("key", "number"),
        "text-chunks",
    )
    matrices = write_once(
        parts.mapInPandas(transfer, "key string, number int, width int, matrix array<double>")
        .withColumn("group", F.floor(F.col("number") / group_chunks).cast("int")),
        "transfer-matrices",
    )
    # A string has at most 2 GiB, so a text has a few hundred products.
    products = matrices.groupBy("key", "group").applyInPandas(multiply, "key string, group int, width int, matrix array<double>")
    outer = products.groupBy("key").applyInPandas(combine, "key string, group int, first int, last int")
    borders = (
        matrices.join(outer, ["key", "group"]).groupBy("key", "group")
        .applyInPandas(settle, "key string, number int, origin int, goal int")
    )
    return (
        parts.join(borders, ["key", "number"])
        .mapInPandas(encode, "key string, number int, ids array<int>")
        .groupBy("key")
        .agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("number", "ids"))), lambda x: x["ids"])).alias("ids"))
    )


def encode_texts(
    docs: DataFrame,
    model_file: str,
    text_col: str = "text",
    output: str = "piece_ids",
    restored: str = "restored",
    chunk_chars: int = 65_536,
    group_chunks: int = 64,
) -> DataFrame:
    """``docs`` with the piece ids of each text in ``output``, and in ``restored``
    whether decoding them gives the text again.

    Texts longer than ``chunk_chars`` are encoded in chunks by several tasks, with
    the ids that the library gives for the whole; a task combines the matrices of
    ``group_chunks`` of them. A null or empty text has no
    ids and counts as restored. A text that itself holds the space mark U+2581
    decodes to a space in its place. Repeated rows get equal ids. Other columns
    pass through; columns already named ``output`` or ``restored`` are replaced.
    The vocabulary must be a byte-pair one that keeps white space.
    """
    model = Path(model_file).read_bytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _scanner(model).library
        # A few rows at a time: ids take several times the room of their text.
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(start, _ROWS)
                texts = [text or "" for text in rows.column(text_col).to_pylist()]
                ids = [library.encode(text) if text else [] for text in texts]
                same = [library.decode(found) == text if text else True for found, text in zip(ids, texts)]
                new = [pa.array(ids, pa.list_(pa.int32())), pa.array(same, pa.bool_())]
                yield pa.RecordBatch.from_arrays([*rows.columns, *new], [*rows.schema.names, output, restored])

    key, giant, decoded = "__text_key", "__giant_key", "__decoded"
    docs = docs.drop(*{output, restored} - {text_col})
    is_giant = F.coalesce(F.length(text_col) > chunk_chars, F.lit(False))
    text_key = F.concat_ws("-", F.hex(F.xxhash64(text_col)), F.hex(F.xxhash64(F.lit(1), text_col)), F.length(text_col))
    giants = docs.where(is_giant).withColumn(key, text_key)
    encoded = _encode_giants(
        giants.select(F.col(key).alias("key"), F.col(text_col).alias("text")).dropDuplicates(["key"]), model, chunk_chars, group_chunks
    )
    # Only the giants take part in a join; the other texts stay where they are read.
    joined = decode_ids(
        giants.join(encoded.select(F.col("key").alias(giant), F.col("ids").alias(output)), F.col(key) == F.col(giant)),
        model_file,
        output,
        decoded,
    ).withColumn(restored, F.col(decoded) == F.col(text_col))
    schema = StructType([*docs.schema.fields, StructField(output, ArrayType(IntegerType())), StructField(restored, BooleanType())])
    return docs.where(~is_giant).mapInArrow(encode, schema).unionByName(joined.drop(key, giant, decoded))


def decode_ids(docs: DataFrame, model_file: str, ids_col: str = "piece_ids", output: str = "decoded") -> DataFrame:
    """``docs`` with the text of each list of piece ids in ``output``; a null or
    empty list gives an empty text."""
    model = Path(model_file).read_bytes()

    @F.pandas_udf("string")
    def decode(lists: pd.Series) -> pd.Series:
        library = _scanner(model).library
        return pd.Series([library.decode(ids.tolist()) if ids is not None else "" for ids in lists])

    return docs.withColumn(output, decode(F.col(ids_col)))


def default_model() -> str:
    """The byte-pair vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_and_verify(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece_ids, n_pieces, restored) of each row of ``docs``, repeated ones too.

    Null and empty texts have no pieces and count as restored; no rows give none.
    """
    encoded = encode_texts(docs.select(F.col(id_col), F.col(text_col).alias("text")), model_file)
    return encoded.select(id_col, "piece_ids", F.size("piece_ids").cast("long").alias("n_pieces"), "restored")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, checked by decoding them."""
    return encode_and_verify(read_table(spark, folder, "documents"), default_model())
