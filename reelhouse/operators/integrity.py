"""Key integrity checks over warehouse tables.

Parquet tables enforce no keys, so these checks find violations after the
fact.  Each returns one row per table or relationship with a violation
count, so a clean warehouse gives all zeros.  Each check is a single
aggregation (plus, for foreign keys, an anti-join of *distinct* key values),
so the work is linear in the table sizes.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.schemas import DIMENSIONS, FOREIGN_KEYS, TABLES, TABLE_ORDER


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows with a null primary key and key values held more than once."""
    frames = []
    for name in TABLE_ORDER:
        pk = TABLES[name].primary_key
        per_key = tables[name].groupBy(pk).agg(F.count(F.lit(1)).alias("n"))
        frames.append(per_key.agg(
            F.coalesce(F.sum(F.when(F.col(pk).isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
            F.count(F.when(F.col(pk).isNotNull() & (F.col("n") > 1), F.lit(1))).alias("repeated_keys"),
        ).select(F.lit(name).alias("table_name"), "null_keys", "repeated_keys"))
    return _union(frames)


def check_unique_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per dimension: non-null natural key values held by more than one row."""
    frames = []
    for spec in DIMENSIONS:
        key = list(spec.natural_key)
        rows = tables[spec.name].dropna(subset=key)
        repeated = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        frames.append(repeated.agg(F.count(F.lit(1)).alias("repeated_values")).select(
            F.lit(spec.name).alias("table_name"),
            F.lit(",".join(key)).alias("natural_key"),
            "repeated_values",
        ))
    return _union(frames)


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per relationship: fact rows whose non-null key matches no dimension row."""
    frames = []
    for fk in FOREIGN_KEYS:
        pk = TABLES[fk.dimension].primary_key
        used = (
            tables[fk.fact].where(F.col(fk.column).isNotNull())
            .groupBy(fk.column).agg(F.count(F.lit(1)).alias("n"))
        )
        known = tables[fk.dimension].select(F.col(pk).alias(fk.column)).distinct()
        dangling = used.join(known, fk.column, "left_anti")
        frames.append(dangling.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_dangling")).select(
            F.lit(fk.fact).alias("fact_table"),
            F.lit(fk.column).alias("fk_column"),
            F.lit(fk.dimension).alias("dimension"),
            F.col("n_dangling").cast("bigint"),
        ))
    return _union(frames)


def integrity_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All three checks as (check_name, subject, n_violations): 6 + 4 + 7 rows."""
    pk = check_primary_keys(tables).select(
        F.lit("primary_key").alias("check_name"),
        F.col("table_name").alias("subject"),
        (F.col("null_keys") + F.col("repeated_keys")).cast("bigint").alias("n_violations"),
    )
    nk = check_unique_keys(tables).select(
        F.lit("natural_key").alias("check_name"),
        F.col("table_name").alias("subject"),
        F.col("repeated_values").cast("bigint").alias("n_violations"),
    )
    fk = check_foreign_keys(tables).select(
        F.lit("foreign_key").alias("check_name"),
        F.concat_ws(".", "fact_table", "fk_column").alias("subject"),
        F.col("n_dangling").alias("n_violations"),
    )
    return pk.unionByName(nk).unionByName(fk)
