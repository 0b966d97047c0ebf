"""Runnable jobs: each takes a Spark session and the folder holding the
``movies``, ``ratings`` and ``tags`` Parquet tables, and returns a DataFrame.

Jobs that report on a loaded warehouse share one full load per session and
source folder (see :func:`reelhouse.jobs.common.loaded_warehouse`); jobs
that change a warehouse work on a fresh one or on a clone.
"""
