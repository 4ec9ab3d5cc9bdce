"""Column-level helpers shared by the operators."""

from shopscope.functions.columns import (
    WHITESPACE,
    action_code,
    blank_to_null,
    elapsed_days,
    event_time,
    log_action,
    payment,
    safe_ratio,
    strip_ws,
)

__all__ = [
    "WHITESPACE",
    "action_code",
    "blank_to_null",
    "elapsed_days",
    "event_time",
    "log_action",
    "payment",
    "safe_ratio",
    "strip_ws",
]
