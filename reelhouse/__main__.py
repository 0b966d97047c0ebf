"""Command line: load deliveries, write reports, check keys.

    python -m reelhouse load    --warehouse ROOT --tables DIR [--incremental]
    python -m reelhouse load    --warehouse ROOT --csv DIR [--batch-no N]
    python -m reelhouse reports --warehouse ROOT --out DIR
    python -m reelhouse check   --warehouse ROOT
    python -m reelhouse reset   --warehouse ROOT
    python -m reelhouse compact --warehouse ROOT [--files N]

(on a cluster, ``spark-submit --py-files reelhouse.zip reelhouse/__main__.py``
with the same arguments).  The session comes
from the environment, so cluster settings such as ``spark.checkpoint.dir``
are passed the usual way with ``--conf``.
"""

from __future__ import annotations

import argparse
import hashlib

from pyspark.sql import SparkSession

from reelhouse.operators.integrity import integrity_report
from reelhouse.plans.arrivals import load_deliveries
from reelhouse.plans.load import full_load, load_csv_folder, reset_warehouse
from reelhouse.plans.reports import write_standard_reports
from reelhouse.plans.warehouse import Warehouse
from reelhouse.schemas import TABLE_ORDER
from reelhouse.sources.tables import read_sources
from reelhouse.sources.versions import tables_version


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelhouse")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="load deliveries into the warehouse")
    load.add_argument("--warehouse", required=True)
    src = load.add_mutually_exclusive_group(required=True)
    src.add_argument("--tables", help="folder with movies, ratings and tags Parquet tables")
    src.add_argument("--csv", help="folder with movies.csv, ratings.csv and tags.csv")
    load.add_argument("--batch-no", type=int, default=1, help="delivery number of CSV files")
    load.add_argument("--incremental", action="store_true", help="load deliveries one at a time")
    load.add_argument("--name", default=None, help="load name; a committed name is skipped")
    rep = sub.add_parser("reports", help="write the standard reports")
    rep.add_argument("--warehouse", required=True)
    rep.add_argument("--out", required=True)
    chk = sub.add_parser("check", help="report key violations")
    chk.add_argument("--warehouse", required=True)
    rst = sub.add_parser("reset", help="empty the facts and three dimensions")
    rst.add_argument("--warehouse", required=True)
    cmp_ = sub.add_parser("compact", help="merge each table's segments into one")
    cmp_.add_argument("--warehouse", required=True)
    cmp_.add_argument("--files", type=int, default=None, help="files per compacted table")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"reelhouse-{args.command}").getOrCreate()
    if args.command == "load":
        wh = Warehouse.open_or_create(spark, args.warehouse)
        if args.csv:
            print(load_csv_folder(spark, args.csv, wh, args.batch_no, args.name))
        elif args.incremental:
            # Deliveries of another folder are other loads; a folder may gain deliveries, and these may gain rows.
            folder = hashlib.sha256(args.tables.rstrip("/").encode()).hexdigest()[:12]
            stored = load_deliveries(wh, read_sources(spark, args.tables), prefix=args.name or f"delivery-{folder}", again=True)
            for delivery, rows in stored.items():
                print(f"delivery {delivery}: {rows['rating']} ratings and {rows['tag']} tags stored")
        else:
            print(full_load(wh, read_sources(spark, args.tables), args.name or f"full-{tables_version(spark, args.tables)}"))
        wh.row_counts().show(truncate=False)
    elif args.command == "reports":
        write_standard_reports(Warehouse.open(spark, args.warehouse), args.out).show(truncate=False)
    elif args.command == "check":
        integrity_report(Warehouse.open(spark, args.warehouse).tables()).show(50, truncate=False)
    elif args.command == "reset":
        reset_warehouse(Warehouse.open(spark, args.warehouse))
    elif args.command == "compact":
        wh = Warehouse.open(spark, args.warehouse)
        for name in TABLE_ORDER:
            wh.compact(name, args.files)
        wh.row_counts().show(truncate=False)


if __name__ == "__main__":
    main()
