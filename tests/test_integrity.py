"""Key checks find seeded faults and nothing on a clean load."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from reelhouse.operators.integrity import (
    check_foreign_keys,
    check_primary_keys,
    check_unique_keys,
    integrity_report,
)
from reelhouse.plans.load import full_load
from reelhouse.plans.warehouse import Warehouse
from reelhouse.sources.csv import read_csv_sources

EDGE = str(Path(__file__).parent / "fixtures" / "edge")


def test_clean_load_has_no_violations(spark, scratch):
    wh = Warehouse.create(spark, f"{scratch}/wh")
    full_load(wh, read_csv_sources(spark, EDGE))
    report = integrity_report(wh.tables()).collect()
    assert len(report) == 17
    assert all(r.n_violations == 0 for r in report)


def test_seeded_faults_are_found(spark, scratch):
    wh = Warehouse.create(spark, f"{scratch}/wh")
    full_load(wh, read_csv_sources(spark, EDGE))
    t = wh.tables()
    first_user = t["dim_user"].orderBy("user_id").limit(1)
    t["dim_user"] = t["dim_user"].unionByName(first_user).unionByName(
        spark.createDataFrame([(90, None), (91, None)], "user_key bigint, user_id bigint"))
    t["fact_tag"] = t["fact_tag"].unionByName(
        t["fact_tag"].limit(1).withColumns({"tagging_id": F.lit(None).cast("bigint"),
                                           "movie_key": F.lit(None).cast("bigint")}))
    t["fact_rating"] = t["fact_rating"].unionByName(
        t["fact_rating"].limit(2).withColumn("date_key", F.lit(999).cast("bigint")))
    t["dim_tag"] = t["dim_tag"].unionByName(t["dim_tag"].limit(1).withColumn("tag_key", F.lit(77).cast("bigint")))

    pk = {r.table_name: (r.null_keys, r.repeated_keys) for r in check_primary_keys(t).collect()}
    assert pk["dim_user"] == (0, 1) and pk["fact_tag"] == (1, 0) and pk["dim_movie"] == (0, 0)
    nk = {r.table_name: r.repeated_values for r in check_unique_keys(t).collect()}
    assert nk == {"dim_movie": 0, "dim_user": 1, "dim_tag": 1, "dim_date": 0}
    fk = {(r.fact_table, r.fk_column): r.n_dangling for r in check_foreign_keys(t).collect()}
    assert fk[("fact_rating", "date_key")] == 2
    assert fk[("fact_tag", "movie_key")] == 0
    assert sum(fk.values()) == 2
