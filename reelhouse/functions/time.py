"""Zone-free conversions of epoch seconds.

Event times are UTC.  Spark's ``timestamp_seconds`` and ``to_date`` follow
the session time zone, so these helpers stay on ``TIMESTAMP_NTZ`` and dates,
whose arithmetic never consults a zone.  Results are therefore the same
whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_to_timestamp(col: Column | str) -> Column:
    """Epoch seconds to the UTC wall-clock time, as a zone-less timestamp."""
    name = col if isinstance(col, str) else None
    if name is not None:
        return F.expr(f"timestampadd(SECOND, `{name}`, {_EPOCH_NTZ})")
    return F.timestamp_add("SECOND", col, F.expr(_EPOCH_NTZ))


def timestamp_to_date(col: Column | str) -> Column:
    """Calendar day of a zone-less timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("date")


def epoch_to_date(col: Column | str) -> Column:
    """UTC calendar day of epoch seconds."""
    return timestamp_to_date(epoch_to_timestamp(col))


def calendar_parts(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add day of month, month, year and quarter of a date column."""
    d = F.col(date_col)
    return df.withColumns({
        "day": F.dayofmonth(d),
        "month": F.month(d),
        "year": F.year(d),
        "quarter": F.quarter(d),
    })
