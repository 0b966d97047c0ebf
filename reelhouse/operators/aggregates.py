"""Grouping, ordering and top-k helpers used by the reports.

Every sort ends with the group key ascending, so ties (and membership at a
top-k cut) are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_by(df: DataFrame, keys: str | Sequence[str], name: str = "n_ratings") -> DataFrame:
    """Rows per group."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))


def average_by(df: DataFrame, keys: str | Sequence[str], col: str = "rating",
               name: str = "avg_rating") -> DataFrame:
    """Unrounded mean per group."""
    return df.groupBy(*_cols(keys)).agg(F.avg(col).alias(name))


def summarize_having(
    df: DataFrame,
    keys: str | Sequence[str],
    col: str = "rating",
    count_above: int | None = None,
    avg_below: float | None = None,
) -> DataFrame:
    """Count and mean per group in one pass, then strict filters on them."""
    out = df.groupBy(*_cols(keys)).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg(col).alias("avg_rating")
    )
    if count_above is not None:
        out = out.where(F.col("n_ratings") > count_above)
    if avg_below is not None:
        out = out.where(F.col("avg_rating") < avg_below)
    return out


def order_by(df: DataFrame, measure: str | None, keys: str | Sequence[str],
             descending: bool = True) -> DataFrame:
    """Sort on a measure, then on the group key ascending."""
    order: list[Column] = []
    if measure is not None:
        order.append(F.col(measure).desc() if descending else F.col(measure).asc())
    order += [F.col(k).asc() for k in _cols(keys)]
    return df.orderBy(*order)


def top_k(df: DataFrame, measure: str, keys: str | Sequence[str], k: int = 10) -> DataFrame:
    """The first ``k`` groups by a descending measure (ties broken on the key).

    Planned as a per-partition top-k followed by one small merge.
    """
    return order_by(df, measure, keys).limit(k)
