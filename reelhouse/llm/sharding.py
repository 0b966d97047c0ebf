"""A reproducible shuffle of a whole table into shards, computed row by row.

Rows are numbered from 0 in key order.  A Feistel network permutes these
numbers, and a row's new number alone gives its shard and its slot there, so
any row can be placed, and any slot traced back, without sorting by a random value.
"""

from __future__ import annotations

from collections.abc import Callable
from math import inf, isqrt

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ROUNDS = 6
# Times a number may be permuted again until it falls inside the table.
WALKS = 64


def permute(number: Column, rows: int, seed: int | str, hashed: Callable[..., Column] = F.xxhash64) -> Column:
    """Permute 0 .. rows - 1 by a Feistel network with cycle walking.

    The network works on a grid of a x b cells with a x b just above ``rows``.
    A number that lands beyond the table is permuted again until it lands inside, which
    keeps the mapping one to one.  Fewer than a cells lie outside, so walks are short.
    ``hashed`` turns the seed, the round and one half of the number into a BIGINT.
    """
    if rows <= 1:
        return number
    a = isqrt(rows - 1) + 1
    b = -(-rows // a)

    def once(n: Column) -> Column:
        state = F.struct(F.expr("0L").alias("r"), F.floor(n / b).cast("bigint").alias("x"), (n % b).alias("y"))
        rounds = F.sequence(F.lit(1), F.lit(ROUNDS))
        return F.aggregate(
            rounds, state,
            lambda s, i: F.when(i % 2 == 1, F.struct(
                s.r.alias("r"), F.pmod(s.x + F.pmod(hashed(F.lit(seed), i, s.y), F.lit(a)), F.lit(a)).alias("x"), s.y.alias("y"))
            ).otherwise(F.struct(
                s.r.alias("r"), s.x.alias("x"), F.pmod(s.y + F.pmod(hashed(F.lit(seed), i, s.x), F.lit(b)), F.lit(b)).alias("y"))),
            lambda s: s.x * b + s.y)

    walked = F.aggregate(F.sequence(F.lit(1), F.lit(WALKS)), once(number),
                         lambda n, _: F.when(n < rows, n).otherwise(once(n)))
    return F.when(walked < rows, walked).otherwise(F.raise_error(F.lit("permutation left the table")).cast("bigint"))


def number_rows(table: DataFrame, id_col: str, ties: Column) -> tuple[DataFrame, int]:
    """Add ``_row``, numbering rows from 0 by a numeric id, null ids first; and the number of rows.

    The id range is cut into ranges of about equal counts, and only these counts are
    gathered.  Each range is numbered in a task of its own, starting after the
    ranges before it, so the numbers don't depend on where the cuts are.
    """
    spark = table.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = table.select(F.col(id_col).cast("double").alias("id")).approxQuantile(
        "id", [i / ranges for i in range(1, ranges)], 0.2 / ranges)
    bucketizer = Bucketizer(splits=[-inf, *sorted(set(cuts) or {0.0}), inf], inputCol="_id", outputCol="_range")
    ids = F.coalesce(F.col(id_col).cast("double"), F.lit(-inf))
    ranged = bucketizer.transform(table.withColumn("_id", ids)).drop("_id")
    counts = sorted(ranged.groupBy("_range").count().collect())
    starts, total = [], 0
    for part, n in counts:
        starts.append((part, total))
        total += n
    starts = spark.createDataFrame(starts, "_range double, _start bigint")
    in_range = Window.partitionBy("_range").orderBy(F.col(id_col).asc_nulls_first(), ties)
    numbered = ranged.withColumn("_row", F.row_number().over(in_range) - 1).join(F.broadcast(starts), "_range")
    return numbered.withColumn("_row", F.col("_row") + F.col("_start")).drop("_range", "_start"), total


def shard_rows(table: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", seed: int = 1) -> DataFrame:
    """Add ``shard`` (0 .. shards - 1) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by one row at most.  The result depends on the ids, the
    texts of rows with equal ids and the seed, not on partitioning.  Null ids come
    first; equal rows get places of their own.  Existing columns named shard or slot are replaced.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    table = table.drop("shard", "slot")
    numbered, rows = number_rows(table, id_col, F.xxhash64(text_col))
    place = numbered.withColumn("_place", permute(F.col("_row"), rows, seed))
    return place.withColumns({
        "shard": (F.col("_place") % shards).cast("int"),
        "slot": F.floor(F.col("_place") / shards).cast("bigint"),
    }).drop("_row", "_place")
