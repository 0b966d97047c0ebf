"""Missing-value handling for delivered text fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-field values that a delivered text field uses to mean "missing": the
# default missing-value markers of the pandas CSV reader, matched exactly and
# case-sensitively.
MISSING_VALUE_TOKENS: tuple[str, ...] = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def is_missing_text(col: Column | str, tokens: Sequence[str] = MISSING_VALUE_TOKENS) -> Column:
    """True when the value is null or exactly one of the missing-value tokens."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.isin(list(tokens))


def null_if_missing(col: Column | str, tokens: Sequence[str] = MISSING_VALUE_TOKENS) -> Column:
    """The value itself, or null when it is a missing-value token.

    Anything else is kept byte for byte: no trimming, case folding or Unicode
    normalisation, so ``" NA"`` and ``"na"`` are ordinary text.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)
