"""Exact order statistics, quantiles and equal-count tiles at scale.

Spark's global ``ntile`` or ``row_number`` windows without a partition run in
a single task, and the exact ``percentile`` aggregate keeps every distinct
value in one buffer.  Both break on billions of rows.  Here the rows are dealt
into consecutive key ranges and counted per range, which tells in which range
each wanted rank lies; only those ranges are sorted, each in its own task.
Spark's driver sees one count per range and the wanted rows.

Keys must form a total order (end the key list with a unique column), so every
rank names exactly one row.
"""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopscope.session import write_once


def _lex(keys: list[str], vals: tuple, strict_op: str) -> Column:
    """``tuple(keys) < vals`` (strict_op '<') or ``> vals`` (strict_op '>')."""
    expr = None
    for k, v in reversed(list(zip(keys, vals))):
        c, lit = F.col(k), F.lit(v)
        head = (c < lit) if strict_op == "<" else (c > lit)
        expr = head if expr is None else (head | ((c == lit) & expr))
    return expr


def select_ranks(
    df: DataFrame, keys: list[str], ranks: list[int], n: int | None = None, range_rows: int = 1_000_000, copies: str | None = None
) -> dict[int, tuple]:
    """Key tuples of the rows at the given 0-based ranks, ascending by ``keys``.

    ``range_rows`` is the mean number of rows of a range, and so of a sort. With
    ``copies``, a column, each row stands for that many equal ones and ``n`` is their sum.
    """
    base = df.select(*keys, *([copies] if copies else []))
    size = F.col(copies) if copies else F.lit(1)
    if n is None:
        n = base.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    wanted = sorted({r for r in ranks if 0 <= r < n})
    if not wanted:
        return {}
    dealt = base.repartitionByRange(n // range_rows + 1, *keys).withColumn("_range", F.spark_partition_id())
    # Written, so that the counts and the sorts see the same ranges.
    ranges = write_once(dealt, "ranges")
    places, start = {}, 0
    for number, rows in sorted(ranges.groupBy("_range").agg(F.sum(size)).collect()):
        places |= {r: (number, r - start) for r in wanted if start <= r < start + rows}
        start += rows
    up_to_row = Window.partitionBy("_range").orderBy(*keys).rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("_end")
    is_wanted = reduce(Column.__or__, [(F.col("_range") == number) & (end - size <= place) & (end > place) for number, place in places.values()])
    needed = ranges.where(F.col("_range").isin([number for number, _ in places.values()]))
    found = needed.withColumn("_end", F.sum(size).over(up_to_row)).withColumn("_start", end - size).where(is_wanted).collect()
    return {
        r: tuple(row[k] for k in keys)
        for r, (number, place) in places.items() for row in found if row["_range"] == number and row["_start"] <= place < row["_end"]
    }


def round_half_up(x: Fraction, places: int = 6) -> Decimal:
    q = Decimal(1).scaleb(-places)
    return (Decimal(x.numerator) / Decimal(x.denominator)).quantize(q, rounding=ROUND_HALF_UP) if x.denominator != 1 else Decimal(x.numerator).quantize(q)


QUINTILE_PROBS = [Fraction(0), Fraction(1, 5), Fraction(2, 5), Fraction(3, 5), Fraction(4, 5), Fraction(1)]


def quintile_edges(df: DataFrame, values: list[str], tiebreak: str, n: int | None = None, range_rows: int = 1_000_000) -> dict[str, list[Decimal]]:
    """For each of the non-null columns ``values``: minimum, the four inner
    quintiles and maximum, linearly interpolated at position (n - 1) p and
    rounded half up to 6 places. No edges where two of them coincide.

    All columns are ranked in one pass, one after the other in a single order. Equal
    values are counted first, so ``tiebreak``, a unique column, plays no part.
    """
    if n is None:
        n = df.count()
    if n == 0:
        return {v: [] for v in values}
    measures = F.array(*[F.col(v).cast("decimal(38,6)") for v in values])
    counted = df.select(F.posexplode(measures).alias("measure", "value")).groupBy("measure", "value").agg(F.count("*").alias("copies"))
    positions = [(n - 1) * p for p in QUINTILE_PROBS]
    near = {rank for x in positions for rank in (math.floor(x), math.ceil(x))}
    ranks = [i * n + rank for i in range(len(values)) for rank in near]
    rows = select_ranks(counted, ["measure", "value"], ranks, n=n * len(values), range_rows=range_rows, copies="copies")
    edges = {}
    for i, name in enumerate(values):
        at = {rank: Fraction(rows[i * n + rank][1]) for rank in near}
        found = [
            round_half_up(at[math.floor(x)] + (at[math.ceil(x)] - at[math.floor(x)]) * (x - math.floor(x))) for x in positions
        ]
        edges[name] = found if len(set(found)) == len(found) else []
    return edges


def bucket_score(value: str | Column, edges: list, descending: bool = False) -> Column:
    """1 to 5 from six edges: 1 + number of inner edges strictly below the value
    (``6 -`` that when ``descending``); 3 for everyone without edges."""
    col = F.col(value) if isinstance(value, str) else value
    if not edges:
        return F.lit(3).cast("int")
    b = F.lit(1)
    for e in edges[1:5]:
        b = b + F.when(col > F.lit(e), 1).otherwise(0)
    return (F.lit(6) - b if descending else b).cast("int")


def tile_cut_ranks(n: int, tiles: int = 5) -> list[int]:
    """Start ranks of tiles 2..tiles when n rows are cut into equal-count tiles,
    the first ``n mod tiles`` tiles holding one extra row."""
    b, r = divmod(n, tiles)
    starts, pos = [], 0
    for t in range(tiles):
        pos += b + (1 if t < r else 0)
        starts.append(pos)
    return [s for s in starts[:-1] if s < n]


def tile_number(df: DataFrame, keys: list[str], tiles: int = 5, n: int | None = None) -> Column:
    """Equal-count tile (1-based) of each row ascending by ``keys``; the same
    numbering as the ``ntile`` window, computed without a global sort."""
    if n is None:
        n = df.select(*keys).count()
    cuts = tile_cut_ranks(n, tiles)
    found = select_ranks(df, keys, cuts, n=n)
    t = F.lit(1)
    for c in cuts:
        t = t + F.when(~_lex(keys, found[c], "<"), 1).otherwise(0)
    return t.cast("int")
