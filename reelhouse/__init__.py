"""Movie-ratings warehouse on Apache Spark.

Reads a movie catalogue, rating events and tag events, cleans them, loads a
Parquet star schema (four dimensions, two facts) with insert-only dimensions
and append-only facts, checks key integrity, and answers the standard
reports on titles, genres, years, users, rating values and tags.  Every step
is a DataFrame plan that Spark partitions and shuffles; nothing is collected
to the driver beyond small, bounded metadata.
"""

__all__ = ["schemas"]
