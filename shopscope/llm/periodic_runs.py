"""Finds stretches of text that say the same words over and over with a fixed period.

A run is a stretch with smallest period p that no neighbouring word extends. Every run
starts a Lyndon word of length p somewhere, the longest one at its place under one of two
opposite word orders. So the longest Lyndon words under both orders, at most two per
place, hold all candidates. How far each reaches to both sides is the longest common
extension of two places: a lowest common ancestor in the suffix tree of the text, or in
that of its reversal.

A word of a run comes back at least once per period. Words that are too rare for that cut
the text into pieces, so trees are only built over what may repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ukkonen(symbols: list[int], alphabet: int) -> tuple[dict[int, int], list[int], list[int], list[int]]:
    """Ukkonen's suffix tree. Returns the edges, keyed by parent * alphabet + first symbol,
    and each node's first symbol's place, end and suffix (-1 within the tree)."""
    end = len(symbols)
    edges: dict[int, int] = {}
    starts, ends, suffixes, links = [0], [0], [-1], [0]
    node = place = length = waiting = suffix = 0
    for i, symbol in enumerate(symbols):
        unlinked = 0
        waiting += 1
        while waiting:
            if not length:
                place = i
            edge = node * alphabet + symbols[place]
            child = edges.get(edge)
            if child is None:
                parent = node
            else:
                start = starts[child]
                size = ends[child] - start
                if length >= size:
                    node, place, length = child, place + size, length - size
                    continue
                if symbols[start + length] == symbol:
                    length += 1
                    if unlinked:
                        links[unlinked] = node
                    break
                parent = len(starts)
                starts.append(start)
                ends.append(start + length)
                suffixes.append(-1)
                links.append(0)
                starts[child] = start + length
                edges[edge] = parent
                edges[parent * alphabet + symbols[start + length]] = child
            edges[parent * alphabet + symbol] = len(starts)
            starts.append(i)
            ends.append(end)
            suffixes.append(suffix)
            links.append(0)
            suffix += 1
            if unlinked:
                links[unlinked] = parent
            unlinked = parent
            waiting -= 1
            if node:
                node = links[node]
            elif length:
                length -= 1
                place = i - waiting + 1
    return edges, starts, ends, suffixes


class SuffixTree:
    """Suffix tree of ``symbols`` (numbers from 0, the last one found once) for common
    prefixes in constant time: the tour around the tree is kept as the depth of its lowest
    node between neighbouring leaves, with the minima of all ranges of 1, 2, 4 ... leaves."""

    def __init__(self, symbols: np.ndarray):
        alphabet = int(symbols.max()) + 1
        edges, starts, ends, suffixes = _ukkonen(symbols.tolist(), alphabet)
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        children = np.fromiter(edges.values(), np.int64, len(edges))
        del edges
        parents = np.zeros(len(starts), np.int64)
        parents[children] = keys // alphabet
        # The last child goes on the stack first, so that leaves come in the order of their suffixes.
        order = np.lexsort((-keys, keys // alphabet))
        first = np.searchsorted(keys[order] // alphabet, np.arange(len(starts) + 1)).tolist()
        children = children[order].tolist()
        sizes = (np.array(ends) - np.array(starts)).tolist()
        above = parents.tolist()

        depths = [0] * len(starts)
        leaves, lowest = [], [0]
        stack = [0]
        after_leaf = False
        while stack:
            node = stack.pop()
            depth = depths[above[node]]
            if after_leaf:
                lowest.append(depth)
                after_leaf = False
            if suffixes[node] < 0:
                depths[node] = depth + sizes[node]
                stack += children[first[node] : first[node + 1]]
            else:
                leaves.append(suffixes[node])
                after_leaf = True
        self.ranks = np.empty(len(leaves), np.int64)
        self.ranks[leaves] = np.arange(len(leaves))
        self._minima = [np.array(lowest, np.int32)]
        while 2 ** len(self._minima) <= len(leaves):
            last, half = self._minima[-1], 2 ** (len(self._minima) - 1)
            self._minima.append(np.minimum(last[:-half], last[half:]))

    def common_prefixes(self, ones: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the suffixes at each pair of different places."""
        ranks = self.ranks[ones], self.ranks[others]
        low, high = np.minimum(*ranks) + 1, np.maximum(*ranks) + 1
        levels = np.frexp(high - low)[1] - 1
        found = np.empty(len(low), np.int64)
        for level in np.unique(levels):
            at = levels == level
            minima = self._minima[level]
            found[at] = np.minimum(minima[low[at]], minima[high[at] - 2**level])
        return found


def _next_smaller(values: list[int]) -> np.ndarray:
    """For each place the next one with a smaller value, or the end."""
    found, stack = [len(values)] * len(values), []
    for i, value in enumerate(values):
        while stack and values[stack[-1]] > value:
            found[stack.pop()] = i
        stack.append(i)
    return np.array(found)


def word_runs(symbols: np.ndarray, min_length: int, min_periods: int) -> np.ndarray:
    """Rows (start, length, period) of all runs in ``symbols`` with at least ``min_length``
    symbols and ``min_periods`` periods, by start and period. The last symbol is found once."""
    n = len(symbols)
    tree, reverse = SuffixTree(symbols), SuffixTree(np.append(symbols[-2::-1], symbols[-1]))
    starts = np.tile(np.arange(n), 2)
    # A Lyndon word ends before the next suffix that sorts before its own.
    periods = np.concatenate([_next_smaller(order.tolist()) for order in (tree.ranks, -tree.ranks)]) - starts
    fits = starts + periods < n
    starts, periods = starts[fits], periods[fits]
    repeats = symbols[starts] == symbols[starts + periods]
    starts, periods = starts[repeats], periods[repeats]
    ends = starts + periods + tree.common_prefixes(starts, starts + periods)
    inner = starts > 0
    # The symbol before place i is at n - 1 - i of the reversal.
    before = n - 1 - starts[inner]
    starts[inner] -= reverse.common_prefixes(before, before - periods[inner])
    long_enough = ends - starts >= np.maximum(min_length, min_periods * periods)
    return np.unique(np.stack([starts, periods, ends - starts], 1)[long_enough], axis=0)[:, [0, 2, 1]]


def _may_repeat(texts: np.ndarray, words: np.ndarray, min_length: int, min_periods: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that a run may hold, and the number of the piece each lies in.
    ``texts`` has the number of each word's text. Pieces are cut at words with fewer than
    ``min_periods`` copies in their piece, until there are none."""
    places, pieces = np.arange(len(words)), texts
    while len(places):
        _, which, counts = np.unique(pieces * (int(words.max()) + 1) + words[places], return_inverse=True, return_counts=True)
        stays = counts[which] >= min_periods
        places, pieces = places[stays], pieces[stays]
        breaks = (np.diff(places, prepend=-2) != 1) | (np.diff(pieces, prepend=-1) != 0)
        pieces = np.cumsum(breaks) - 1
        stays = np.bincount(pieces, minlength=1)[pieces] >= min_length
        if stays.all() and len(stays) == len(which):
            break
        places, pieces = places[stays], pieces[stays]
    return places, pieces


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _collapse(texts: pa.Array, min_length: int, min_periods: int) -> pa.StructArray:
    """Word count, runs and collapsed text of each text."""
    # Splits at ASCII white space; the text's ends may give empty words.
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = split.flatten()
    owner = pc.list_parent_indices(split).to_numpy()
    filled = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    words, owner = words.filter(pa.array(filled)), owner[filled]
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1))

    runs = np.empty((0, 3), np.int64)
    holders = np.empty(0, np.int64)
    dropped = np.zeros(len(words) + 1, np.int64)
    if len(words):
        ids = words.dictionary_encode().indices.to_numpy().astype(np.int64)
        places, pieces = _may_repeat(owner, ids, min_length, min_periods)
        bounds = np.searchsorted(owner[places], np.arange(len(texts) + 1))
        found = []
        for text in np.flatnonzero(np.diff(bounds)):
            own = slice(bounds[text], bounds[text + 1])
            # A separator of its own after each piece keeps runs from crossing.
            at = places[own]
            cuts = np.flatnonzero(np.diff(pieces[own], append=-1)) + 1
            symbols = np.unique(ids[at], return_inverse=True)[1]
            symbols = np.insert(symbols, cuts, symbols.max() + 1 + np.arange(len(cuts)))
            at = np.insert(at, cuts, -1)
            own_runs = word_runs(symbols, min_length, min_periods)
            own_runs[:, 0] = at[own_runs[:, 0]]
            found.append(own_runs)
            holders = np.append(holders, np.full(len(own_runs), text))
        if found:
            runs = np.concatenate(found)
        np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
        np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    stays = np.cumsum(dropped)[:-1] == 0
    kept = np.searchsorted(np.flatnonzero(stays), offsets)
    collapsed = pc.binary_join(pa.ListArray.from_arrays(kept.astype(np.int32), words.filter(pa.array(stays))), " ")
    # Back to word numbers within the text.
    numbers = [runs[:, 0] - offsets[holders], runs[:, 1], runs[:, 2]]
    run_list = pa.ListArray.from_arrays(
        np.searchsorted(holders, np.arange(len(texts) + 1)).astype(np.int32),
        pa.StructArray.from_arrays([pa.array(column) for column in numbers], fields=list(_RUN)),
    )
    return pa.StructArray.from_arrays([pa.array(np.diff(offsets)), run_list, collapsed], ["n_words", "runs", "collapsed"])


def _slices(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Neighbouring texts of about ``size`` bytes together, one at least."""
    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(total // size, prepend=0)).tolist()
    for start, stop in pairwise(sorted({0, *cuts, len(texts)})):
        yield texts.slice(start, stop - start)


def find_runs(
    docs: DataFrame, text_col: str = "text", output: str = "repetition", min_length: int = 6, min_periods: int = 4, slice_bytes: int = 4_000_000
) -> DataFrame:
    """``docs`` with a struct column ``output``: ``n_words``, ``runs`` (start and length in
    words, period; by start, then period) and ``collapsed``, the text with only the first
    period of each run, its words joined by one space.

    Words are separated by ASCII white space and numbered from 0. A run has at least
    ``min_length`` words and ``min_periods`` (two or more) periods. Rows are read one by
    one, so repeated rows get equal results. A null or empty text has no words and no runs.
    Other columns pass through; a column already named ``output`` is replaced. Memory grows
    with the longest stretch of repeated words in one text, about 1 KB for each word.
    """
    if min_periods < 2:
        raise ValueError("a run has two periods at least")

    @F.arrow_udf("n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def collapse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [_collapse(part, min_length, min_periods) for part in _slices(texts, slice_bytes)]
            yield pa.concat_arrays(parts)

    # Marked so that later uses of the fields don't compute it twice.
    return docs.withColumn(output, collapse.asNondeterministic()(F.col(text_col)))


def strongest_run(runs: Column) -> Column:
    """The run with most periods; of equal ones the first, then the one of the shortest period."""
    more = lambda a, b: a["length"] * b["period"] - b["length"] * a["period"]
    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(run, best) > 0, run).otherwise(best))


def run_digests(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): number of runs, the strongest one and its
    periods in thousandths (null without runs), and hashes of all runs and of the collapsed text."""
    found = find_runs(docs.select("doc_id", "text")).select("doc_id", "repetition.*").withColumn("best", strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
