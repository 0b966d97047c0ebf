"""The command line loads a CSV delivery, checks keys and writes reports."""

from __future__ import annotations

from pathlib import Path

from reelhouse.__main__ import main
from reelhouse.plans.warehouse import Warehouse

EDGE = str(Path(__file__).parent / "fixtures" / "edge")


def test_load_check_reports_reset(spark, scratch, capsys):
    root = f"{scratch}/wh"
    main(["load", "--warehouse", root, "--csv", EDGE])
    main(["load", "--warehouse", root, "--csv", EDGE])
    assert "skipped" in capsys.readouterr().out
    wh = Warehouse.open(spark, root)
    assert wh.row_count("fact_rating") == 8
    main(["check", "--warehouse", root])
    main(["reports", "--warehouse", root, "--out", f"{scratch}/reports"])
    assert spark.read.parquet(f"{scratch}/reports/top_tags").count() == 3
    main(["load", "--warehouse", root, "--csv", EDGE, "--name", "second"])
    main(["compact", "--warehouse", root])
    compacted = Warehouse.open(spark, root)
    assert compacted.row_count("fact_rating") == 16 and len(compacted.segments("fact_rating")) == 1
    main(["reset", "--warehouse", root])
    assert Warehouse.open(spark, root).row_count("fact_rating") == 0
