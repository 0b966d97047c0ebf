"""From raw documents to sharded training data, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns what it keeps.  ``run``
writes every stage's result to the shared folder and reads it back for the
next stage, so a lost executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import decontaminate, mixing, sharding, simhash, toxicity
from reelhouse.llm.jobs import DECISION, table
from reelhouse.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model doesn't reject; empty texts stay."""
    model = toxicity.train_toxicity(docs, table(spark, tables_dir, "labels"))
    return docs.withColumn("_score", model.score("text")).where(
        (F.col("_score") < DECISION) | (F.coalesce(F.trim("text"), F.lit("")) == "")).drop("_score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id."""
    row = F.struct("doc_id", F.xxhash64("text").alias("text"))
    found = simhash.near_duplicates(docs.withColumn("_row", row), shingle_words=3, max_bits=3, id_col="_row")
    kept = found.where(F.col("_row") == F.col("component_id")).groupBy("_row").agg(F.count("*").alias("_rows")).checkpoint()
    chosen = docs.withColumn("_row", row).join(kept, "_row")
    once, repeated = chosen.where("_rows = 1"), kept.where("_rows > 1")
    if not repeated.isEmpty():
        once = once.unionByName(chosen.where("_rows > 1").dropDuplicates(["_row"]))
    return once.select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that hold no passage of the benchmark."""
    found = decontaminate.contamination(docs, table(spark, tables_dir, "benchmark")).where("n_hit > 0").select(F.col("key").alias("_hit"))
    return docs.join(found, decontaminate.row_key() == F.col("_hit"), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source meets its token target."""
    mixed = mixing.mix(docs).where("copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Shuffle all rows into 16 shards of equal row counts, adding shard and slot."""
    return sharding.shard_rows(docs, 16)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, "corpus", name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
