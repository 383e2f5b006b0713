"""Command line: run (or resume) the daily refresh.

    spark-submit --py-files quotelake.zip -m quotelake \\
        --registry s3a://bucket/config/ticker_registry.parquet \\
        --landing s3a://bucket/landing --store s3a://bucket/warehouse \\
        --lake s3a://bucket/data-lake --run-ts 2026-07-01T06:00:00

Running it again with the same ``--run-ts`` after a stop resumes the refresh; running it
again after it finished changes nothing.
"""

from __future__ import annotations

import argparse
from datetime import date, datetime

from pyspark.sql import SparkSession

from quotelake.plans.refresh import refresh_all
from quotelake.schemas import REGISTRY_SCHEMA
from quotelake.sources.store import TableStore
from quotelake.sources.tables import read_vendor_files


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quotelake", description="Daily refresh of the price-bar layers and lake.")
    parser.add_argument("--registry", required=True, help="Parquet path of the symbol registry")
    parser.add_argument("--landing", required=True, help="folder of landed vendor files")
    parser.add_argument("--landing-format", default="parquet")
    parser.add_argument("--store", required=True, help="root of the versioned layer tables")
    parser.add_argument("--lake", required=True, help="root of the published data lake")
    parser.add_argument("--run-ts", required=True, type=datetime.fromisoformat, help="run time stamped on loaded rows")
    parser.add_argument("--default-start", default="2020-01-01", type=date.fromisoformat)
    parser.add_argument(
        "--full", action="store_true", help="rewrite bronze whole and recompute silver and gold for every symbol"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("quotelake-refresh").getOrCreate()
    registry = spark.read.schema(REGISTRY_SCHEMA).parquet(args.registry)
    vendor = read_vendor_files(spark, args.landing, args.landing_format)
    result = refresh_all(
        spark,
        TableStore(spark, args.store),
        registry,
        vendor,
        args.lake,
        args.run_ts,
        args.default_start,
        incremental=not args.full,
        after_step=lambda step: print(f"done: {step}", flush=True),
    )
    result.published.show(truncate=False)
    rejected = result.rejected.select("symbol").distinct()
    if not rejected.isEmpty():
        print("rejected symbols (unreadable dates):")
        rejected.show(truncate=False)


if __name__ == "__main__":
    main()
