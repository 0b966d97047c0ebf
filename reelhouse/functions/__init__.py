"""Column expressions shared by the cleaning steps, builders and reports."""

from reelhouse.functions.genres import split_genres
from reelhouse.functions.text import MISSING_VALUE_TOKENS, is_missing_text, null_if_missing
from reelhouse.functions.time import (
    calendar_parts,
    epoch_to_date,
    epoch_to_timestamp,
    timestamp_to_date,
)

__all__ = [
    "MISSING_VALUE_TOKENS",
    "calendar_parts",
    "epoch_to_date",
    "epoch_to_timestamp",
    "is_missing_text",
    "null_if_missing",
    "split_genres",
    "timestamp_to_date",
]
