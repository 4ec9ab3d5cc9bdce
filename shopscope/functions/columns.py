"""Scalar column expressions used across the shop analytics.

All helpers return native Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Characters treated as surrounding white space: those with the Unicode
# property White_Space, the full-width space of Chinese text among them.
WHITESPACE = (
    " \t\n\u000b\f\r\u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Chinese action words and the standard action codes they stand for.
ACTION_WORDS = {
    "浏览": "pv",
    "点击": "click",
    "收藏": "fav",
    "加购": "cart",
    "购买": "buy",
}

# A plain decimal number: optional sign, digits, optional point and digits.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# ``yyyy-MM-dd HH:mm:ss`` from year 1 on.
EVENT_TIME = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space; null stays null."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c: str | Column) -> Column:
    """Stripped text, with an empty result turned into null."""
    s = strip_ws(c)
    return F.when(s != "", s)


def log_action(c: str | Column) -> Column:
    """Action of the flat behaviour log: stripped and lower-cased, empty as null."""
    return F.lower(blank_to_null(c))


def action_code(c: str | Column) -> Column:
    """Standard action code of a raw behaviour type.

    The value is stripped and lower-cased; the Chinese words map to
    ``pv``, ``click``, ``fav``, ``cart`` and ``buy``; any other value keeps
    its stripped lower-case form and null stays null.
    """
    s = F.lower(strip_ws(c))
    out = None
    for word, code in ACTION_WORDS.items():
        out = F.when(s == word, code) if out is None else out.when(s == word, code)
    return out.otherwise(s)


def payment(c: str | Column = "actual_payment", precision: int = 22) -> Column:
    """Payment text read as ``DECIMAL(precision, 2)``, by default as wide as the
    totals it adds up to.

    Surrounding white space is ignored.  Anything that is not a plain decimal
    number (empty text, words, ``NaN``, exponents) becomes null; extra digits
    are rounded half away from zero.
    """
    s = strip_ws(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast(DecimalType(precision, 2)))


def event_time(c: str | Column = "behavior_time") -> Column:
    """Event time text in ``yyyy-MM-dd HH:mm:ss`` as a zone-less timestamp.

    Other layouts, impossible dates and empty text become null. The session's
    time zone plays no part.
    """
    text = _col(c)
    return F.when(text.rlike(EVENT_TIME), text.try_cast("timestamp_ntz"))


def elapsed_days(later: str | Column, earlier: str | Column) -> Column:
    """Whole days elapsed from ``earlier`` to ``later``, rounded down.

    23:00 to 01:00 the next day is 0 days; a negative span rounds towards
    minus infinity.
    """
    micros = F.timestamp_diff("MICROSECOND", _col(earlier), _col(later))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def safe_ratio(num: str | Column, den: str | Column, default: float | None = None) -> Column:
    """``num / den`` as a double; ``default`` when the denominator is 0 or null."""
    n, d = _col(num).cast("double"), _col(den).cast("double")
    ratio = F.try_divide(n, d)
    if default is None:
        return F.when(d != 0, ratio)
    return F.when(d != 0, ratio).otherwise(F.lit(float(default)))
