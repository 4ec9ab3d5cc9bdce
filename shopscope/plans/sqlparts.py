"""Shared fragments for the reference SQL texts (DuckDB dialect)."""

from shopscope.functions.columns import WHITESPACE

# Surrounding white space, as stripped by the Spark helpers.
WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"


def strip(col: str) -> str:
    return f"trim({col}, {WS})"


def action(col: str = "behavior_type") -> str:
    s = f"lower({strip(col)})"
    return (
        f"(CASE {s} WHEN '浏览' THEN 'pv' WHEN '点击' THEN 'click' WHEN '收藏' THEN 'fav' "
        f"WHEN '加购' THEN 'cart' WHEN '购买' THEN 'buy' ELSE {s} END)"
    )


def log_action(col: str = "behavior_type") -> str:
    return f"lower(nullif({strip(col)}, ''))"


def payment(col: str = "actual_payment", precision: int = 22) -> str:
    s = strip(col)
    return (
        f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST({s} AS DECIMAL({precision},2)) END)"
    )


def event_time(col: str = "behavior_time") -> str:
    return f"try_strptime({col}, '%Y-%m-%d %H:%M:%S')"


def elapsed_days(later: str, earlier: str) -> str:
    return f"CAST(floor((epoch_us({later}) - epoch_us({earlier})) / 86400000000.0) AS BIGINT)"


def mean_money(total: str, count: str, precision: int = 16) -> str:
    """Exact mean of a money sum over a count, rounded half away from zero to cents."""
    c = f"CAST({total} * 100 AS HUGEINT)"
    return (
        f"(CASE WHEN {count} > 0 THEN CAST(CAST(sign({c}) * ((2 * abs({c}) + {count}) // (2 * {count})) "
        f"AS DECIMAL(38,0)) * 0.01 AS DECIMAL({precision},2)) END)"
    )
