"""Repairs conversations whose turns are lost, empty, repeated, cut off or mislabelled.

Each conversation is parsed by a weighted grammar whose sentences are the legal role
orders: nothing, or an opening system turn at most and then pairs of user and assistant.
The grammar is in Chomsky normal form. Its symbols are fragments "from role p to role
q", and each is made of two: p-q becomes p-r r-q. A cell of the chart holds the cheapest
(cost, edits) of one symbol over one span of turns. Insertions may stand anywhere, so
each cell is closed under them. Since a fragment can be cut at any turn, one way to halve
a span finds its cheapest parse: spans are combined bottom-up at lengths 1, 2, 4 and so
on, and a long conversation is parsed in blocks by several tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopscope.session import write_once

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
_REROLE_COST, _DELETE_COST, _INSERT_COST, _TRUNCATED_COST = 3, 4, 3, 3

# The role before a place in the conversation, by its initial; none at the start.
_START, _SYSTEM, _USER, _ASSISTANT = _STATES = range(4)
# What a turn with this initial leads to.
_NEXT = {
    "s": {_START: _SYSTEM},
    "u": {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER},
    "a": {_USER: _ASSISTANT},
}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_LEGAL_PAIRS = {"su", "ua", "au"}
_MUST_GO = {"blank", "duplicate"}

# (cost, edits) by (role before, role after)
Cell = dict[tuple[int, int], tuple[int, str]]


def _joined(left: Cell, right: Cell) -> Cell:
    """The cheapest fragments over two neighbouring spans; of equally cheap ones the
    edits that sort first. Edits of equal cost over the same turns never continue one
    another, so the best halves make the best whole."""
    best: Cell = {}
    for (before, middle), (cost, edits) in left.items():
        for after in _STATES:
            more = right.get((middle, after))
            if more and ((before, after) not in best or (cost + more[0], edits + more[1]) < best[before, after]):
                best[before, after] = (cost + more[0], edits + more[1])
    return best


def _insertions() -> Cell:
    """Fragments made of inserted turns alone, the empty one included."""
    one = {(before, after): (_INSERT_COST, INSERT) for role in "ua" for before, after in _NEXT[role].items()}
    closed = one | {(state, state): (0, "") for state in _STATES}
    return _joined(closed, closed)


_INSERTED = _insertions()


@lru_cache(maxsize=4096)
def _turn_cell(initial: str, fault: str | None) -> tuple[tuple[tuple[int, int], tuple[int, str]], ...]:
    """The cell of one turn, closed under insertions around it."""
    cell = {(state, state): (_DELETE_COST, DELETE) for state in _STATES}
    if fault not in _MUST_GO:
        extra = _TRUNCATED_COST if fault == "truncated" else 0
        options = [(before, after, extra + _REROLE_COST, REROLE) for role in "ua" for before, after in _NEXT[role].items()]
        options += [(before, after, extra, KEEP) for before, after in _NEXT.get(initial, {}).items()]
        for before, after, cost, edit in options:
            cell[before, after] = min(cell.get((before, after), (cost, edit)), (cost, edit))
    return tuple(_joined(_joined(_INSERTED, cell), _INSERTED).items())


def span_cell(turns: Iterable[tuple[str, str | None]]) -> Cell:
    """The chart's top cell over ``turns``, each a role's initial and a fault or None."""
    cells = [dict(_turn_cell(*turn)) for turn in turns]
    while len(cells) > 1:
        pairs = [_joined(left, right) for left, right in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[len(cells) - len(cells) % 2 :]
    return cells[0] if cells else _INSERTED


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held), schema)], schema=schema)


def _copies(initial: str, fault: str | None, copies: int) -> Iterator[tuple[str, str | None]]:
    """A turn and its exact copies, which count as blank or duplicate."""
    yield initial, fault
    for _ in range(copies - 1):
        yield initial, "blank" if fault == "blank" else "duplicate"


_BLOCKS = pa.schema([
    ("conversation", pa.string()), ("block", pa.int64()), ("first", pa.string()), ("last", pa.string()), ("illegal", pa.int64()),
    ("befores", pa.list_(pa.int32())), ("afters", pa.list_(pa.int32())), ("costs", pa.list_(pa.int64())), ("edits", pa.list_(pa.string())),
])


def _parse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def parsed() -> Iterator[tuple]:
        for (conversation, block), rows in groupby(_rows(batches), lambda row: row[:2]):
            turns = [turn for _, _, role, fault, copies in rows for turn in _copies(role[:1], fault, copies)]
            illegal = sum(a + b not in _LEGAL_PAIRS for (a, _), (b, _) in zip(turns, turns[1:]))
            keys, values = zip(*span_cell(turns).items())
            yield conversation, block, turns[0][0], turns[-1][0], illegal, *zip(*keys), *zip(*values)

    return _batches(parsed(), _BLOCKS, 500)


_CHOSEN = pa.schema([
    ("conversation", pa.string()), ("block", pa.int64()), ("state", pa.int32()), ("edits", pa.string()), ("cost", pa.int64()), ("illegal", pa.int64()),
])


class _Way(NamedTuple):
    """The cheapest edits of some blocks, as a chain back to the first one."""

    before: _Way | None
    state: int
    edits: str


def _sorts_first(one: _Way, other: _Way) -> bool:
    """Compares the edits of two ways through equally many blocks."""
    ends = []
    while one is not other:
        ends.append((one.edits, other.edits))
        one, other = one.before, other.before
    mine, others = zip(*reversed(ends))
    return "".join(mine) < "".join(others)


def _better(way: tuple[int, _Way], than: tuple[int, _Way] | None) -> bool:
    return than is None or way[0] < than[0] or (way[0] == than[0] and _sorts_first(way[1], than[1]))


def _choose_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the blocks of each conversation and cuts the cheapest legal edits at the
    blocks' borders again. Cost and illegal pairs stand at the first block."""

    def chosen() -> Iterator[tuple]:
        for conversation, blocks in groupby(_rows(batches), lambda row: row[0]):
            numbers, illegal, previous = [], 0, None
            ways: dict[int, tuple[int, _Way | None]] = {_START: (0, None)}
            for _, block, first, last, within, befores, afters, costs, edits in blocks:
                numbers.append(block)
                illegal += within + (previous is not None and previous + first not in _LEGAL_PAIRS)
                previous = last
                longer: dict[int, tuple[int, _Way]] = {}
                for before, after, cost, some in zip(befores, afters, costs, edits):
                    if before in ways:
                        total, way = ways[before]
                        new = (total + cost, _Way(way, before, some))
                        if _better(new, longer.get(after)):
                            longer[after] = new
                ways = longer
            cost, way = ways[_START] if _START in ways else ways[_ASSISTANT]
            if _better(ways[_ASSISTANT], (cost, way)):
                cost, way = ways[_ASSISTANT]
            parts = []
            while way:
                parts.append(way)
                way = way.before
            for k, (number, part) in enumerate(zip(numbers, reversed(parts))):
                yield conversation, number, part.state, part.edits, 0 if k else cost, 0 if k else illegal

    return _batches(chosen(), _CHOSEN, 500)


_REPAIRED = pa.schema([
    ("conversation", pa.string()), ("block", pa.int64()), ("place", pa.int64()), ("new_role", pa.string()),
    ("turn", pa.int64()), ("role", pa.string()), ("text_a", pa.int64()), ("text_b", pa.int64()),
])


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that stay or are inserted, without their texts."""

    def repaired() -> Iterator[tuple]:
        for (conversation, block), rows in groupby(_rows(batches), lambda row: row[:2]):
            place, at, now = 0, 0, None
            for _, _, turn, role, text_a, text_b, copies, state, edits in rows:
                now = state if now is None else now
                # Turns inserted after one go with it, so those at the end aren't left over.
                while copies or edits[at : at + 1] == INSERT:
                    edit, at = edits[at], at + 1
                    copies -= edit != INSERT
                    if edit != DELETE:
                        initial = role[:1] if edit == KEEP else "a" if now == _USER else "u"
                        now = _NEXT[initial][now]
                        source = (None,) * 4 if edit == INSERT else (turn, role, text_a, text_b)
                        yield conversation, block, place, role if edit == KEEP else _ROLES[now], *source
                        place += 1

    return _batches(repaired(), _REPAIRED)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conversation", pa.string()), ("repaired_sha256", pa.string())])

    def digests() -> Iterator[tuple]:
        for conversation, rows in groupby(_rows(batches), lambda row: row[0]):
            whole, gap = hashlib.sha256(), ""
            for _, role, text in rows:
                whole.update(f"{gap}{role}:{text}".encode("utf-8", "surrogatepass"))
                gap = "\n"
            yield conversation, whole.hexdigest()

    return _batches(digests(), schema)


def _prepared(turns: DataFrame, id_col: str) -> DataFrame:
    """Named columns, nulls as one space, a key for each conversation and text."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select(
        F.to_json(F.struct(F.col(id_col).alias("id"))).alias("conversation"),
        F.col(id_col).alias("id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        text.alias("text"),
        F.xxhash64(text).alias("text_a"),
        F.xxhash64(F.lit(1), text).alias("text_b"),
    )


def _text_fault(text: Column) -> Column:
    stripped = F.rtrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(stripped == "", "blank").when(~F.right(stripped, F.lit(1)).isin(".", "!", "?"), "truncated")


class RepairPlan:
    """The cheapest repair of each conversation in ``turns`` (``id_col``, turn, role, text).

    Turns are taken by ``turn``, nulls first, and at the same number by role. Null
    roles and texts are one space; a null id is a conversation of its own. A turn is
    blank without a visible character, a duplicate if role and text were seen earlier,
    and truncated if it doesn't end with a full stop, exclamation or question mark; only
    the first of these counts. Blank and duplicate turns must go. Exact copies of a row
    are duplicates at the same place. Other columns are ignored, and no rows give no rows.
    """

    def __init__(self, turns: DataFrame, id_col: str = "conv_id", block_turns: int = 1000):
        self.turns = _prepared(turns, id_col)
        self.id_col = id_col
        text = ["conversation", "role", "text_a", "text_b"]
        facts = self.turns.groupBy(*text, "turn", _text_fault(F.col("text")).alias("fault")).agg(F.count("*").alias("copies"))
        order = F.struct(F.col("turn").isNotNull(), "turn")
        earliest = facts.groupBy(*text).agg(F.min(order).alias("earliest"))
        repeated = (F.col("earliest") < order) & ~F.col("fault").eqNullSafe("blank")
        facts = facts.join(earliest, text).select(
            *text, "turn", "copies",
            F.when(repeated, "duplicate").otherwise(F.col("fault")).alias("fault"),
            # Nulls come first.
            F.coalesce(F.floor(F.col("turn") / block_turns), F.lit(-(2**62))).cast("long").alias("block"),
        )
        self.facts = write_once(facts, "conversation-turns")
        in_order = ["conversation", "block", "turn", "role", "text_a", "text_b"]
        blocks = (
            self.facts.repartition("conversation", "block").sortWithinPartitions(*in_order)
            .select("conversation", "block", "role", "fault", "copies")
            .mapInArrow(_parse_blocks, _ddl(_BLOCKS))
        )
        chosen = blocks.repartition("conversation").sortWithinPartitions("conversation", "block").mapInArrow(_choose_edits, _ddl(_CHOSEN))
        self.edits = write_once(chosen, "conversation-edits")
        self._order = in_order

    def repaired(self) -> DataFrame:
        """The repaired turns: conversation key, block and place give their order; new
        role and text, and the number of the turn they come from (null if inserted)."""
        key = ["conversation", "turn", "role", "text_a", "text_b"]
        kept = (
            self.facts.join(self.edits.select("conversation", "block", "state", "edits"), ["conversation", "block"])
            .repartition("conversation", "block").sortWithinPartitions(*self._order)
            .select("conversation", "block", "turn", "role", "text_a", "text_b", "copies", "state", "edits")
            .mapInArrow(_apply_edits, _ddl(_REPAIRED))
        )
        texts = self.turns.select(*[F.col(c).alias(f"of_{c}") for c in key], "text").dropDuplicates([f"of_{c}" for c in key])
        same = [F.col(c) == F.col(f"of_{c}") if c != "turn" else F.col(c).eqNullSafe(F.col("of_turn")) for c in key]
        return kept.join(texts, same, "left").select(
            "conversation", "block", "place", F.col("new_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "turn"
        )

    def summary(self) -> DataFrame:
        """One row per conversation: missing turn numbers (``gaps``), turns with each
        fault, illegal neighbours, cost and edits (``audit``) of the repair, and the
        SHA-256 of the repaired turns as lines ``role:text``."""
        copies = F.col("copies")
        extra = F.when(F.col("fault").eqNullSafe("blank"), 0).otherwise(copies - 1)
        by_turn = self.facts.groupBy("conversation", "turn").agg(
            F.sum(F.when(F.col("fault") == "blank", copies).otherwise(0)).alias("blank"),
            F.sum(extra + F.when(F.col("fault") == "duplicate", 1).otherwise(0)).alias("duplicate"),
            F.sum(F.when(F.col("fault") == "truncated", 1).otherwise(0)).alias("truncated"),
        )
        faults = by_turn.groupBy("conversation").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
            *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")],
        )
        edits = self.edits.groupBy("conversation").agg(
            F.sum("illegal").alias("illegal"),
            F.sum("cost").alias("cost"),
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "edits"))), lambda x: x["edits"]), "").alias("audit"),
        )
        # A digest needs its texts in order, so each conversation runs through one task, a batch at a time.
        digests = (
            self.repaired().repartition("conversation").sortWithinPartitions("conversation", "block", "place")
            .select("conversation", "role", "text").mapInArrow(_digest, "conversation string, repaired_sha256 string")
        )
        ids = self.turns.groupBy("conversation").agg(F.first("id").alias(self.id_col))
        nothing = F.lit(hashlib.sha256().hexdigest())
        return (
            ids.join(faults, "conversation").join(edits, "conversation").join(digests, "conversation", "left")
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", nothing)).drop("conversation")
        )


def _ddl(schema: pa.Schema) -> str:
    names = {pa.string(): "string", pa.int64(): "bigint", pa.int32(): "int"}
    kind = lambda t: f"array<{names[t.value_type]}>" if pa.types.is_list(t) else names[t]
    return ", ".join(f"{field.name} {kind(field.type)}" for field in schema)
