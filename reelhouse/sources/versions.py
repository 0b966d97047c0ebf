"""Telling one state of some input files from another."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def input_version(spark: SparkSession, *paths: str) -> str:
    """A short name for the files below ``paths``: their names, sizes and times, not their content."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
             .select("path", "modificationTime", "length"))
    state = files.agg(F.count("*"), F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)"))).first()
    return hashlib.sha256(repr(tuple(map(str, state))).encode()).hexdigest()[:12]


def tables_version(spark: SparkSession, tables_dir: str) -> str:
    """``input_version`` of the movies, ratings and tags tables in one folder."""
    root = tables_dir.rstrip("/")
    return input_version(spark, *[f"{root}/{name}.parquet" for name in ("movies", "ratings", "tags")])
