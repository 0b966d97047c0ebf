"""Surrogate keys and key lookups.

``assign_keys`` gives rows dense, increasing keys without funnelling the data
through one task: rows are range-partitioned on the requested order (or left
in their partitions when no order matters), numbered inside each partition,
materialised with a reliable checkpoint so the numbering is stable across
actions and task retries, and shifted by the running total of the partition
sizes.  Only one small row per partition ever reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.session import shared_dir

_PART = "_key_part"
_ROW = "_key_row"


@dataclass(frozen=True)
class Keyed:
    """A materialised frame with a new key column, and its size."""

    frame: DataFrame
    rows: int
    first_key: int
    bytes: int = 0

    @property
    def last_key(self) -> int:
        """Largest key given out, or ``first_key - 1`` when no row was keyed."""
        return self.first_key + self.rows - 1


def row_bytes(df: DataFrame) -> Column:
    """An upper estimate of a row's size: text and binary by length, other fields 8 bytes."""
    size = F.lit(0)
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            size = size + F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)) + 8
        else:
            size = size + 8
    return size


def _order_columns(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def assign_keys(
    df: DataFrame,
    name: str,
    order: Sequence[str | Column] = (),
    start: int = 1,
    num_partitions: int | None = None,
) -> Keyed:
    """Add a column ``name`` holding start, start + 1, ... with no gaps.

    With ``order``, keys follow that order (ties in an arbitrary but fixed
    order); range partitioning keeps the partitions balanced when the order
    columns are a unique key.  Without ``order`` the existing partitioning is
    kept, which avoids a shuffle and any skew from repeated values.
    """
    spark = df.sparkSession
    shared_dir(spark)
    if order:
        cols = _order_columns(order)
        n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        staged = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    else:
        staged = df
    # monotonically_increasing_id numbers the rows of each partition
    # consecutively, in the order the partition is read.
    staged = staged.withColumns({
        _PART: F.spark_partition_id(),
        _ROW: F.monotonically_increasing_id(),
    }).checkpoint(eager=True)

    data_cols = [c for c in staged.columns if c not in (_PART, _ROW)]
    sizes = sorted(
        staged.groupBy(_PART)
        .agg(F.count(F.lit(1)).alias("n"), F.min(_ROW).alias("first_row"),
             F.sum(row_bytes(staged.select(*data_cols))).alias("bytes"))
        .collect()
    )
    offsets, total, total_bytes = [], 0, 0
    for part, n, first_row, size in sizes:
        offsets.append((part, start + total - first_row))
        total += n
        total_bytes += size or 0
    schema = T.StructType([
        T.StructField(_PART, T.IntegerType()),
        T.StructField("_key_shift", T.LongType()),
    ])
    shift = spark.createDataFrame(offsets, schema)
    keyed = staged.join(F.broadcast(shift), _PART).select(
        (F.col(_ROW) + F.col("_key_shift")).alias(name), *data_cols
    )
    # The new key column adds 8 bytes a row.
    return Keyed(keyed, total, start, total_bytes + 8 * total)


def keep_resolved(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose every looked-up key matched (is not null)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)
