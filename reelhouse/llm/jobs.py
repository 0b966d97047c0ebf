"""Corpus jobs: each takes (spark, tables_dir) and works on all of ``documents``."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from reelhouse.llm import (
    alignment,
    byte_pairs,
    decontaminate,
    language_model,
    mixing,
    pseudonyms,
    quality,
    repeated_lines,
    sharding,
    simhash,
    toxicity,
)
from reelhouse.session import scratch_path

# Scores from here on count as label 1.
DECISION = 0.3


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def fold(folds: int):
    """Which of ``folds`` parts a document belongs to, by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _scored(documents: DataFrame, held_out, score) -> DataFrame:
    scored = documents.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= DECISION).cast("int"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    documents, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = fold(4) == 2
    model = toxicity.train_toxicity(documents, labels.where(~held_out))
    return _scored(documents, held_out, model.score("text"))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how many of their words."""
    documents = table(spark, tables_dir, "documents")
    found = decontaminate.contamination(documents, table(spark, tables_dir, "benchmark"))
    return documents.select("doc_id", decontaminate.row_key().alias("key")).join(found, "key").select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    documents, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = fold(5) == 0
    model = quality.train_quality(documents, labels.where(~held_out))
    return _scored(documents, held_out, model.score("text"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shuffled place for every document in 16 shards of equal row counts."""
    rows = table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    placed = sharding.shard_rows(rows, 16, text_col="text_crc32")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the balanced mix takes each document."""
    mixed = mixing.mix(table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a model learned from nine tenths of them."""
    scored = language_model.score_texts(table(spark, tables_dir, "documents"), fold(10) != 0).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", (fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def pseudonymized_documents(spark: SparkSession, tables_dir: str, key: str = "change this key") -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced by linked pseudonyms."""
    replaced = pseudonyms.pseudonymize(table(spark, tables_dir, "documents"), key)
    return replaced.select("doc_id", "text", "kinds", F.size("kinds").alias("n_replaced"))


def documents_without_repeated_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the line runs that an earlier document holds."""
    cleaned = repeated_lines.remove_repeated_runs(table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "text", "removed_lines")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's byte-pair tokens and of the text they decode to."""
    tokenizer = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    encoded = byte_pairs.encode(table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer)
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode("ids", spark, tokenizer), 256).alias("decoded_sha256"))


def group_digests(aligned: pa.Array) -> list[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty for texts without tokens."""
    sizes = {side: aligned.field(f"{side}_sizes").flatten().to_numpy().astype(np.int64) for side in "ab"}
    ids = {side: aligned.field(f"{side}_ids").flatten().to_numpy() for side in "ab"}
    ends = {side: np.cumsum(sizes[side]) for side in "ab"}
    # Tokens in writing order, each followed by its separator.
    words = np.empty(2 * (len(ids["a"]) + len(ids["b"])), object)
    for side, before, sign in (("a", ends["b"] - sizes["b"], "|"), ("b", ends["a"], ";")):
        place = 2 * (np.arange(len(ids[side])) + np.repeat(before, sizes[side]))
        different, name = np.unique(ids[side], return_inverse=True)
        words[place], words[place + 1] = np.array([*map(str, different.tolist()), ""], object)[name], ","
        words[place[ends[side] - 1] + 1] = sign
    lengths = sum(np.asarray(pc.list_value_length(aligned.field(f"{side}_ids"))) for side in "ab")
    until = 2 * np.cumsum(lengths)
    return [hashlib.sha256("".join(words[end - 2 * n:end - 1]).encode()).hexdigest() if n else "" for n, end in zip(lengths, until)]


def alignment_summary(aligned: pa.Array) -> pa.Array:
    """Counts, digest and links of each text, some texts at a time."""
    parts = [aligned.slice(i, 200) for i in range(0, len(aligned), 200)]
    digests = [digest for part in parts for digest in group_digests(part)]
    counts = [pc.list_value_length(aligned.field(name)).cast(pa.int64()) for name in ("a_ids", "b_ids", "a_sizes")]
    return pa.StructArray.from_arrays([*counts, pa.array(digests, pa.string()), alignment.linked_tokens(aligned)], ALIGNMENT_SUMMARY.fieldNames())


ALIGNMENT_SUMMARY = (
    StructType().add("n_a", "long").add("n_b", "long").add("n_groups", "long").add("groups_sha256", "string")
    .add("links", StructType().add("a", ArrayType(IntegerType())).add("b", ArrayType(IntegerType())).add("n", ArrayType(IntegerType()))))


def token_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its links are."""
    found = alignment.align(
        table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir),
        tokenizer_file("piece_bpe_32k.model", tokenizer_dir), summary=(alignment_summary, ALIGNMENT_SUMMARY))
    path = scratch_path(spark, "alignment")
    found.select(F.col("doc_id").cast("bigint").alias("doc_id"), "aligned.*").write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)
    strength = alignment.link_strength("links", alignment.link_counts(rows))
    # Every group gives one link.
    return rows.withColumn("strength", strength).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "strength.n_best", "strength.count_sum", "groups_sha256")
