"""Quality rules: word statistics and compression bands.

Repetitive text compresses far better than prose, random or encoded text far
worse. Each text is compressed whole and in chunks; a text whose ratio leaves the
band for its length, or too many of whose bytes lie in chunks that leave theirs,
is rejected.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.text import read_table

SYMBOLS = "#*$%&|<>"

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, ratio double, n_chunks long, n_chunks_outside long"
)


@dataclass(frozen=True)
class CompressionBands:
    """Limits on the ratio of raw to compressed bytes.

    ``bands`` holds (bytes from, lowest ratio, highest ratio): short texts give
    the compressor little to find, so both limits rise with the length. Each
    lower limit lies just above the ratio of random letters and digits of that
    length, up to 1.44, and below that of prose; the upper limits are exceeded
    by text that says the same thing over and over.
    """

    bands: tuple[tuple[int, float, float], ...] = (
        (0, 0.0, 3.0),
        (256, 1.25, 3.5),
        (384, 1.3, 3.5),
        (512, 1.35, 3.5),
        (768, 1.4, 3.5),
        (1024, 1.45, 4.5),
        (4096, 1.45, 5.5),
        (65536, 1.45, 6.5),
    )
    chunk_bytes: int = 4096
    max_outside_share: float = 0.34
    level: int = 3

    def outside(self, size: int, ratio: float) -> bool:
        _, low, high = self.bands[bisect.bisect_right(self.bands, size, key=lambda band: band[0]) - 1]
        return not low <= ratio <= high


def _repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """Words that lie in a window of ``width`` words found twice or more."""
    starts = len(words) - width + 1
    if starts < 2:
        return 0
    ids = pd.factorize(np.array(words, dtype=object))[0].astype(np.int64)
    window = ids[:starts]
    for offset in range(1, width):
        # Renumbering after each word keeps the product within 64 bits.
        window = np.unique(window * len(words) + ids[offset : offset + starts], return_inverse=True)[1]
    repeated = np.bincount(window)[window] > 1
    covered = np.zeros(len(words), dtype=bool)
    for offset in range(width):
        covered[offset : offset + starts] |= repeated
    return int(covered.sum())


def _judge(text: str | None, compressor: zstandard.ZstdCompressor, bands: CompressionBands) -> tuple:
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    repeat_words = _repeated_window_words(words)
    base_failed = len(words) < 50 or 100 * repeat_words > 50 * len(words)

    ratio = len(raw) / len(compressor.compress(raw)) if raw else 0.0
    chunks = outside = outside_bytes = 0
    for start in range(0, len(raw), bands.chunk_bytes):
        chunk = raw[start : start + bands.chunk_bytes]
        chunks += 1
        if bands.outside(len(chunk), len(chunk) / len(compressor.compress(chunk))):
            outside += 1
            outside_bytes += len(chunk)
    # Weighed by bytes, so that a short rest hardly counts beside full chunks.
    in_band = not bands.outside(len(raw), ratio) and outside_bytes <= bands.max_outside_share * len(raw)
    return (
        len(words),
        len(text) - sum(text.count(space) for space in " \t\n\x0b\x0c\r"),
        sum(text.count(symbol) for symbol in SYMBOLS),
        len(lines) - len(set(lines)),
        repeat_words,
        base_failed,
        in_band and not base_failed,
        ratio,
        chunks,
        outside,
    )


def quality_report(
    docs: DataFrame, text_col: str = "text", output: str = "quality", bands: CompressionBands = CompressionBands()
) -> DataFrame:
    """``docs`` with a struct column ``output`` of word statistics, compression
    figures and the verdict ``kept``.

    Rows are judged one by one, so repeated rows get equal verdicts. A null or
    empty text has no words and is rejected. Other columns pass through; a
    column already named ``output`` is replaced.
    """

    @F.pandas_udf(SCHEMA)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=bands.level)
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        for texts in batches:
            yield pd.DataFrame([_judge(text, compressor, bands) for text in texts], columns=names)

    # Marked so that a later filter on the verdict doesn't compute it twice.
    return docs.withColumn(output, judge.asNondeterministic()(F.col(text_col)))


def keep_good_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, with their columns.

    Null and empty texts don't pass. Repeated rows pass or go together, and no rows
    give none.
    """
    verdict = "__quality_verdict"
    return quality_report(docs, text_col, verdict).where(F.col(f"{verdict}.kept")).drop(verdict)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics and the quality verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality_report(docs).select("doc_id", "quality.*")
