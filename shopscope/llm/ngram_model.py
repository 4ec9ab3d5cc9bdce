"""An interpolated modified Kneser-Ney model of word pairs.

Spark counts words and word pairs of the training texts. Tasks exchange packed
arrays of hashes and counts, dealt out by hash so that no frequent word weighs on
one task. The hashes fall into equal ranges, the shards, which are small enough to
merge in memory. A task merges neighbouring shards one after the other and appends them
to one file. So the model is a fixed number of sorted hash arrays in the shared folder,
however large the corpus. Workers map them into memory to score texts; they hold no copy
of their own.

A text is a run of words that ends with an end mark, and the mark also stands
before its first word.
"""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.text import read_table
from shopscope.session import new_work_dir, write_once

END = b"\n"  # can't be a word
_RUN_TOKENS = 1 << 17
_HELD_TOKENS = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
BLOCKS = "shard int, kind string, keys binary, others binary, counts binary"
# Files of each of the five kinds at most. Workers keep them all open.
_MAX_FILES = 128
# Figures of so many neighbouring words are added up at once.
_WORD_BLOCK = 1 << 17


def _pack(values: np.ndarray) -> bytes:
    """Differences of ``values`` by byte position: the many high zero bytes of
    ascending numbers lie together, where the shuffle compresses them away."""
    steps = np.diff(values.astype(np.uint64), prepend=np.uint64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def _range_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each hash; shards are equal ranges, in ascending order."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def _mix(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair of word numbers."""
    value = first * np.uint64(0x9E3779B97F4A7C15) + second + np.uint64(1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        value = (value ^ (value >> np.uint64(shift))) * np.uint64(factor)
    return value ^ (value >> np.uint64(31))


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``keys``, ascending, with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _word_lists(text: str | None) -> Iterator[list[bytes]]:
    raw = text.encode("utf-8", "surrogatepass") if text else b""
    start = 0
    while start < len(raw):
        space = _SPACE.search(raw, start + (1 << 20))
        stop = space.start() if space else len(raw)
        yield raw[start:stop].lower().split()
        start = stop


def _hash_words(words: list[bytes]) -> np.ndarray:
    codes, distinct = pd.factorize(np.array(words, dtype=object))
    return np.fromiter(map(xxhash.xxh64_intdigest, distinct), dtype=np.uint64, count=len(distinct))[codes]


def _token_runs(texts: pd.Series) -> Iterator[np.ndarray]:
    """Hashes of all tokens of ``texts``, an end mark after each, in runs."""
    held: list[bytes] = []
    for text in texts:
        for words in _word_lists(text):
            held += words
            if len(held) >= _RUN_TOKENS:
                yield _hash_words(held)
                held = []
        held.append(END)
    if held:
        yield _hash_words(held)


END_HASH = np.uint64(xxhash.xxh64_intdigest(END))


class _NewFile:
    """A new file in ``folder`` that takes arrays one after the other."""

    def __init__(self, folder: str):
        system, inner = FileSystem.from_uri(folder)
        system.create_dir(inner, recursive=True)
        name = uuid.uuid4().hex
        self.path = f"{folder}/{name}"
        self._stream = system.open_output_stream(f"{inner}/{name}", compression=None)

    def add(self, array: np.ndarray) -> None:
        if len(array):
            self._stream.write(np.ascontiguousarray(array).data.cast("B"))

    def close(self) -> str:
        self._stream.close()
        return self.path


@lru_cache(maxsize=None)
def _mapped(path: str, kind: str) -> np.ndarray:
    """The array in a file, mapped into memory. Where the shared folder isn't mounted,
    the file is first copied to a nameless one that goes with the process."""
    system, inner = FileSystem.from_uri(path)
    if not system.get_file_info(inner).size:
        return np.zeros(0, kind)
    if isinstance(system, LocalFileSystem):
        return np.memmap(inner, kind, "r")
    source = tempfile.TemporaryFile()
    with system.open_input_stream(inner, compression=None) as file:
        while part := file.read(1 << 24):
            source.write(part)
    source.flush()
    return np.memmap(source, kind, "r")


def _one_by_one(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, pd.DataFrame]]:
    """The rows of each shard, from batches in the order of their shards."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        for shard, rows in batch.groupby("shard"):
            if held and held[0]["shard"].iat[0] != shard:
                yield int(held[0]["shard"].iat[0]), pd.concat(held)
                held = []
            held.append(rows)
    if held:
        yield int(held[0]["shard"].iat[0]), pd.concat(held)


def _merge(blocks: DataFrame, files: int, shards_per_file: int, merge: Callable, schema: str) -> DataFrame:
    """Calls ``merge`` with the number of each file and its (shard, rows), in order."""

    def each_file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for file, shards in groupby(_one_by_one(batches), lambda item: item[0] // shards_per_file):
            yield from merge(file, shards)

    dealt = blocks.repartitionById(files, F.floor(F.col("shard") / shards_per_file).cast("int"))
    return dealt.sortWithinPartitions("shard").mapInPandas(each_file, schema)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``wanted`` in the sorted ``keys`` and whether they are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def _by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(shards, kind="stable")
    found, first = np.unique(shards[order], return_index=True)
    for shard, members in zip(found, np.split(order, first[1:])):
        yield int(shard), members


@dataclass
class PairModel:
    """Where the arrays of a trained model lie, by number of the file, and its few
    global figures."""

    words: dict[int, str]  # hashes, ascending
    counts: dict[int, str]
    starts: list[int]  # number of the first word of each file; the last is the number of words
    tokens: int
    figures: list[str] = field(default_factory=list)
    words_per_file: int = 1  # in figures
    pairs: dict[int, tuple[str, str]] = field(default_factory=dict)  # hashes and counts
    pair_files: int = 1
    pair_discounts: tuple[float, ...] = ()
    word_discounts: tuple[float, ...] = ()
    word_rest: float = 1.0
    pair_types: int = 0

    @property
    def vocabulary(self) -> int:
        return self.starts[-1]

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, or ``vocabulary`` for an unknown one."""
        distinct, back = np.unique(hashes, return_inverse=True)
        numbers = np.full(len(distinct), self.vocabulary, dtype=np.uint64)
        for file, members in _by_shard(_range_of(distinct, len(self.starts) - 1)):
            if file in self.words:
                place, known = _find(_mapped(self.words[file], "<u8"), distinct[members])
                numbers[members[known]] = self.starts[file] + place[known]
        return numbers[back]

    def word_figures(self, numbers: np.ndarray) -> np.ndarray:
        """Count, continuation count and numbers of successors seen once, twice
        and more often, for each word; zeros for unknown words."""
        distinct, back = np.unique(numbers, return_inverse=True)
        figures = np.zeros((5, len(distinct)))
        known = distinct[distinct < self.vocabulary].astype(np.int64)
        for file, members in _by_shard(np.searchsorted(self.starts, known, side="right") - 1):
            figures[0, members] = _mapped(self.counts[file], "<u8")[known[members] - self.starts[file]]
        for file, members in _by_shard(known // self.words_per_file):
            rows = _mapped(self.figures[file], "<u8").reshape(-1, 4)
            figures[1:, members] = rows[known[members] % self.words_per_file].T
        return figures[:, back]

    def pair_counts(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys, back = np.unique(_mix(first, second), return_inverse=True)
        counts = np.zeros(len(keys))
        for file, members in _by_shard(_range_of(keys, self.pair_files)):
            if file in self.pairs:
                stored, values = self.pairs[file]
                place, known = _find(_mapped(stored, "<u8"), keys[members])
                counts[members[known]] = _mapped(values, "<u4")[place[known]]
        return counts[back]

    def log_probabilities(self, before: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 of the model's probability of each word after the one before
        it, and of its add-one frequency."""
        count, continued = self.word_figures(numbers)[:2]
        discount = lambda counts, steps: np.asarray((0.0, *steps))[np.minimum(counts, 3).astype(np.int64)]
        types = max(1, self.pair_types)
        lower = (continued - discount(continued, self.word_discounts)) / types + self.word_rest / (self.vocabulary + 1)
        seen, _, once, twice, more = self.word_figures(before)
        pair = np.where(seen > 0, self.pair_counts(before, numbers), 0.0)
        one, two, three = self.pair_discounts
        rest = np.where(seen > 0, one * once + two * twice + three * more, 1.0)
        model = (pair - discount(pair, self.pair_discounts) + rest * lower) / np.maximum(seen, 1.0)
        return np.log10(model), np.log10((count + 1) / (self.tokens + self.vocabulary + 1))


def _discounts(n: list[int]) -> tuple[float, float, float]:
    """Discounts for counts of one, two and more, from how many keys have the
    counts one to four. Too small a corpus for the estimate gets plain halves."""
    if min(n) == 0:
        return 0.5, 0.5, 0.5
    share = n[0] / (n[0] + 2 * n[1])
    steps = [k - (k + 1) * share * n[k] / n[k - 1] for k in (1, 2, 3)]
    return tuple(min(max(step, 0.05), k - 0.05) for k, step in enumerate(steps, 1))


def _count_words(texts: DataFrame, shards: int) -> DataFrame:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

        def blocks() -> pd.DataFrame:
            cuts = np.searchsorted(_range_of(keys, shards), np.arange(shards + 1))
            return pd.DataFrame(
                [(i, "count", _pack(keys[a:b]), None, _pack(counts[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a],
                columns=["shard", "kind", "keys", "others", "counts"],
            )

        for batch in batches:
            for run in _token_runs(batch["text"]):
                found, times = np.unique(run, return_counts=True)
                keys, counts = _sums(np.concatenate([keys, found]), np.concatenate([counts, times]))
                if len(keys) > _HELD_TOKENS:
                    yield blocks()
                    keys, counts = keys[:0], counts[:0]
        if len(keys):
            yield blocks()

    return texts.mapInPandas(count, BLOCKS)


def _count_pairs(texts: DataFrame, model: PairModel, shards: int) -> DataFrame:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0

        def blocks() -> pd.DataFrame:
            first, second = (np.concatenate(part) for part in zip(*held))
            shard = _range_of(_mix(first, second), shards)
            order = np.lexsort((second, first, shard))
            first, second, shard = first[order], second[order], shard[order]
            new = np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))
            start = np.flatnonzero(new)
            times = np.diff(np.append(start, len(first)))
            first, second, shard = first[start], second[start], shard[start]
            cuts = np.searchsorted(shard, np.arange(shards + 1))
            return pd.DataFrame(
                [
                    (i, "pair", _pack(first[a:b]), second[a:b].view(np.uint8).reshape(-1, 8).T.tobytes(), _plain(times[a:b]))
                    for i, (a, b) in enumerate(zip(cuts, cuts[1:]))
                    if b > a
                ],
                columns=["shard", "kind", "keys", "others", "counts"],
            )

        for batch in batches:
            last = END_HASH
            for run in _token_runs(batch["text"]):
                numbers = model.number(np.append(last, run))
                last = run[-1]
                held.append((numbers[:-1], numbers[1:]))
                size += len(run)
                if size > _HELD_TOKENS:
                    yield blocks()
                    held, size = [], 0
        if held:
            yield blocks()

    return texts.mapInPandas(count, BLOCKS)


def _plain(values: np.ndarray) -> bytes:
    return values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unplain(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def _counts_of_counts(counts: np.ndarray) -> list[int]:
    return [int(n) for n in np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5]]


def train_pair_model(texts: DataFrame, folder: str, text_col: str = "text", shard_bytes: int = 8_000_000, max_files: int = _MAX_FILES) -> PairModel:
    """Count the texts of ``texts`` and write a model to ``folder``, which all
    machines must share. Null and empty texts consist of an end mark alone.

    The driver gets one row for each file. There are five kinds of files with
    ``max_files`` each at most.
    """
    texts = texts.select(F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = min(max_files, math.ceil((size + 1) / shard_bytes))
    per_file = math.ceil((size + 1) / shard_bytes / files)

    def merge_words(file: int, shards: Iterator[tuple[int, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        words, times, n, tokens = _NewFile(folder), _NewFile(folder), 0, 0
        for _, rows in shards:
            keys, counts = _sums(np.concatenate([*map(_unpack, rows["keys"])]), np.concatenate([*map(_unpack, rows["counts"])]))
            words.add(keys)
            times.add(counts.astype("<u8"))
            n, tokens = n + len(keys), tokens + int(counts.sum())
        yield pd.DataFrame({"file": [file], "words": [words.close()], "counts": [times.close()], "n": [n], "tokens": [tokens]})

    counted = _merge(
        _count_words(texts, files * per_file), files, per_file, merge_words, "file int, words string, counts string, n long, tokens long"
    )
    found = {row["file"]: row for row in write_once(counted, "word-files").collect()}
    starts = np.cumsum([0, *(found[i]["n"] if i in found else 0 for i in range(files))]).tolist()
    model = PairModel(
        {i: row["words"] for i, row in found.items()}, {i: row["counts"] for i, row in found.items()}, starts,
        sum(row["tokens"] for row in found.values()), pair_files=files,
    )
    blocks = np.arange(0, starts[-1] + _WORD_BLOCK, _WORD_BLOCK)

    def merge_pairs(file: int, shards: Iterator[tuple[int, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        columns = ["shard", "kind", "keys", "others", "counts"]
        hashed, counts, counts_of_counts = _NewFile(folder), _NewFile(folder), np.zeros(4, np.int64)
        for _, rows in shards:
            first = np.concatenate([*map(_unpack, rows["keys"])])
            second, times = (np.concatenate([*map(_unplain, rows[name])]) for name in ("others", "counts"))
            hashes = _mix(first, second)
            order = np.argsort(hashes)
            hashes = hashes[order]
            start = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
            times = np.add.reduceat(times[order], start)
            first, second = first[order][start], second[order][start]
            hashed.add(hashes[start])
            counts.add(np.minimum(times, 2**32 - 1).astype("<u4"))
            counts_of_counts += _counts_of_counts(times)
            out = []
            for kind, numbers in (
                ("continued", second), ("once", first[times == 1]), ("twice", first[times == 2]), ("more", first[times > 2])
            ):
                numbers, times_seen = np.unique(numbers, return_counts=True)
                cuts = np.searchsorted(numbers, blocks)
                out += [(i, kind, _pack(numbers[a:b]), None, _plain(times_seen[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            yield pd.DataFrame(out, columns=columns)
        places = [path.encode() for path in (hashed.close(), counts.close())]
        yield pd.DataFrame([(-1 - file, "file", *places, _plain(counts_of_counts))], columns=columns)

    figures = write_once(_merge(_count_pairs(texts, model, files * per_file), files, per_file, merge_pairs, BLOCKS), "pair-figures")
    made = figures.where("shard < 0").collect()
    model.pairs = {-1 - row["shard"]: (row["keys"].decode(), row["others"].decode()) for row in made}
    model.pair_discounts = _discounts([int(sum(n)) for n in zip(*(_unplain(row["counts"]) for row in made))] or [0])

    figure_files = min(max_files, len(blocks) - 1) or 1
    blocks_per_file = math.ceil((len(blocks) - 1) / figure_files) or 1
    model.words_per_file = blocks_per_file * _WORD_BLOCK

    def merge_figures(file: int, shards: Iterator[tuple[int, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        out, types, n = _NewFile(folder), 0, np.zeros(7, np.int64)
        # Each word follows another, so no block is missing.
        for block, rows in shards:
            low = block * _WORD_BLOCK
            sums = {kind: np.zeros(min(_WORD_BLOCK, starts[-1] - low), np.uint64) for kind in ("continued", "once", "twice", "more")}
            for kind, keys, counts in zip(rows["kind"], rows["keys"], rows["counts"]):
                sums[kind][(_unpack(keys) - np.uint64(low)).astype(np.int64)] += _unplain(counts)
            out.add(np.stack([*sums.values()], 1))
            continued = sums["continued"]
            types += int(continued.sum())
            n += [*_counts_of_counts(continued), (continued == 1).sum(), (continued == 2).sum(), (continued > 2).sum()]
        yield pd.DataFrame({"file": [file], "path": [out.close()], "types": [types], "n": [n.tolist()]})

    done = _merge(figures.where("shard >= 0"), figure_files, blocks_per_file, merge_figures, "file int, path string, types long, n array<long>")
    rows = sorted(write_once(done, "word-figures").collect())
    model.figures = [row["path"] for row in rows]
    model.pair_types = sum(row["types"] for row in rows)
    n = [sum(column) for column in zip(*(row["n"] for row in rows))] or [0] * 7
    model.word_discounts = _discounts(n[:4])
    if model.pair_types:
        model.word_rest = sum(d * k for d, k in zip(model.word_discounts, n[4:])) / model.pair_types
    return model


def score_texts(docs: DataFrame, model: PairModel, text_col: str = "text", output: str = "lm") -> DataFrame:
    """``docs`` with a struct column ``output``: n_tokens, n_known, base_score (add-one
    word frequencies), score (log10 probability under the model) and perplexity.

    A null or empty text is an end mark alone. Repeated rows get equal scores.
    Other columns pass through; a column already named ``output`` is replaced.
    """

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double, perplexity double")
    def score(texts: pd.Series) -> pd.DataFrame:
        sums, done, last = np.zeros((4, len(texts) + 1)), 0, END_HASH
        for run in _token_runs(texts):
            numbers = model.number(np.append(last, run))
            last = run[-1]
            values, base = model.log_probabilities(numbers[:-1], numbers[1:])
            ends = np.cumsum(run == END_HASH)
            text = done + np.append(0, ends[:-1])
            done += int(ends[-1])
            for row, weights in enumerate((None, numbers[1:] < model.vocabulary, base, values)):
                part = np.bincount(text, weights)
                sums[row, : len(part)] += part
        n, known, base, values = sums[:, : len(texts)]
        return pd.DataFrame(
            {"n_tokens": n.astype(int), "n_known": known.astype(int), "base_score": base, "score": values,
             "perplexity": 10 ** np.minimum(-values / np.maximum(n, 1), 300)}
        )

    return docs.withColumn(output, score.asNondeterministic()(F.col(text_col)))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document with a model of six sevenths of them; ``held_out``
    marks the rest, on which the model can be judged."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = read_table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    model = train_pair_model(docs.where(~F.col("held_out")), new_work_dir(spark, "pair-model"))
    result = F.col("lm")
    return score_texts(docs, model).select(
        "doc_id",
        "held_out",
        result["n_tokens"].alias("n_tokens"),
        result["n_known"].alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        result["base_score"].alias("base_score"),
        result["score"].alias("score"),
        result["perplexity"].alias("perplexity"),
    )
