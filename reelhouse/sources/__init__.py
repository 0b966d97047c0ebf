"""Readers of the three source deliveries: Parquet tables, CSV files and streams."""

from reelhouse.sources.tables import (
    Sources,
    conform,
    read_sources,
    scan_movies,
    scan_ratings,
    scan_tags,
)

__all__ = ["Sources", "conform", "read_sources", "scan_movies", "scan_ratings", "scan_tags"]
