"""Command line: run the pipeline or one of its stages.

    python -m reelhouse --source DIR --warehouse DIR [--only STAGE] [--skip-validate]
    python -m reelhouse --source DIR --warehouse DIR --legacy
    spark-submit --py-files reelhouse.zip reelhouse/__main__.py --source ... --warehouse ...

The source folder holds the delivery tables as ``<name>.parquet``, or with
``--csv`` one delivery as ``ratings.csv`` and ``movies.csv``, or with
``--legacy`` the older export as ``u.data``, ``u.item`` and ``u.genre``; the
warehouse folder holds the raw zone, the star schema and the daily table.
The last stage's output is printed (at most ``--show`` rows).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from reelhouse.plans.legacy_jobs import load_legacy_files
from reelhouse.plans.pipeline import STAGES, run_pipeline


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelhouse", description="Ratings pipeline on Spark")
    parser.add_argument("--source", required=True, help="folder of delivery tables (<name>.parquet)")
    parser.add_argument("--warehouse", required=True, help="folder for the raw zone and the warehouse")
    parser.add_argument("--only", choices=STAGES, help="run just this stage (overrides --skip-validate)")
    parser.add_argument("--skip-validate", action="store_true", help="do not run the quality gate")
    parser.add_argument("--batch", type=int, default=24, help="load deliveries 1 to this number; with --csv, the files' own number")
    parser.add_argument("--csv", action="store_true", help="read ratings.csv and movies.csv")
    parser.add_argument("--legacy", action="store_true", help="convert and load u.data, u.item and u.genre")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("reelhouse").getOrCreate()
    if args.legacy:
        load_legacy_files(spark, args.source, args.warehouse).show(args.show, truncate=False)
        return 0
    result = run_pipeline(
        spark,
        args.source,
        warehouse_dir=args.warehouse,
        only=args.only,
        skip_validate=args.skip_validate,
        batch=args.batch,
        csv=args.csv,
    )
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
