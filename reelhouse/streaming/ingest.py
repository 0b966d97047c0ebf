"""Streaming ingest of rating events into the warehouse.

The catalogue is loaded first.  Each micro-batch of landing ratings is then
loaded as a named load, ``<label>-<query id>-<batch id>``: it inserts the users and
days it brings, resolves its ratings against the stored dimensions and
appends them to the rating fact.  A micro-batch replayed after a restart
finds its load committed and is skipped, or resumes the step it had not
committed, so the fact neither loses nor repeats rows; the stream's own
checkpoint records which micro-batches are done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelhouse.plans.load import run_load
from reelhouse.plans.warehouse import Warehouse
from reelhouse.sources.tables import Sources


def load_catalogue(wh: Warehouse, movies: DataFrame, load_name: str = "catalogue") -> None:
    """Insert the catalogue's movie and genre members before any event arrives."""
    run_load(wh, Sources.only_movies(movies), load_name)


def ingest_ratings_batch(wh: Warehouse, ratings: DataFrame, batch_id: int, label: str) -> None:
    """Load one micro-batch of ratings (idempotent per ``batch_id``)."""
    ratings.persist()
    try:
        run_load(wh, Sources.only_ratings(ratings), f"{label}-{batch_id:012d}")
    finally:
        ratings.unpersist()


def start_rating_ingest(
    wh: Warehouse, ratings_stream: DataFrame, checkpoint: str, label: str = "stream"
) -> StreamingQuery:
    """Start ingesting landing ratings; runs until the landed files are consumed.

    Batches are numbered from 0 for each new checkpoint.  The query id that Spark keeps in the
    checkpoint tells two streams apart, and stays the same when a stream restarts.
    """
    context = wh.spark.sparkContext

    def ingest(batch: DataFrame, batch_id: int) -> None:
        query = context.getLocalProperty("sql.streaming.queryId")
        ingest_ratings_batch(wh, batch, batch_id, f"{label}-{query}")

    return (
        ratings_stream.writeStream.foreachBatch(ingest)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
