"""Column expressions: null-safe difference flags, text forms, time parsing."""

from reconcile.functions.columns import (
    all_present,
    as_text,
    blank,
    col,
    comparable,
    count_true,
    differs,
    equal_text,
    event_time,
    quote,
)
from reconcile.functions.text import cosmetic_form, nfc, same_after_nfc

__all__ = [
    "all_present",
    "as_text",
    "blank",
    "col",
    "comparable",
    "cosmetic_form",
    "count_true",
    "differs",
    "equal_text",
    "event_time",
    "nfc",
    "quote",
    "same_after_nfc",
]
