"""Publishing tables to a Parquet data lake and reading them back.

Each lake table is an ordinary Parquet folder, ``<root>/<folder>/<table>``, with folders
``dimensions``, ``bronze_layer``, ``silver_layer`` and ``gold_layer``; any Parquet reader opens
it. The root is any URI Spark writes (``file://``, ``hdfs://``, ``s3a://``).

A new copy is finished beside the table under a hidden name and then takes its place by two
renames; an empty table never replaces an earlier copy. If a run stops between the renames,
the next export completes the swap; until then :func:`read_lake` reads the finished copy where it
stands. Readers never move anything. Replaced copies stay, hidden.

Dashboards that open one ``data.parquet`` per table with text dates get that layout from
:func:`export_compatible`, or for all tables from ``publish_lake(..., single_files=True)``.
"""

from __future__ import annotations

import json
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions.dates import date_text, timestamp_text
from quotelake.schemas import LAKE_FOLDERS
from quotelake.sources import fs

COMPATIBLE_FILE = "data.parquet"
RECORD = "_published"  # in a complete copy: the run that wrote it and its rows

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("folder", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


@dataclass(frozen=True)
class ExportResult:
    table_name: str
    folder: str
    row_count: int | None
    status: str  # 'written', 'skipped' or 'failed'
    error: str | None = None


def lake_table_dir(root: str, folder: str, table: str) -> str:
    return f"{root.rstrip('/')}/{folder}/{table}"


def _swap_in(spark: SparkSession, root: str, folder: str, table: str, fresh: str) -> None:
    target = lake_table_dir(root, folder, table)
    if fs.exists(spark, target):
        fs.rename(spark, target, lake_table_dir(root, folder, f"_old-{table}-{uuid.uuid4().hex[:12]}"))
    if not fs.rename(spark, fresh, target):
        raise RuntimeError(f"could not move the new copy to {target}")


def _finished_copy(spark: SparkSession, root: str, folder: str, table: str) -> str | None:
    """The newest complete copy that waits beside the table."""
    names = [n for n in fs.list_names(spark, f"{root.rstrip('/')}/{folder}") if n.startswith(f"_new-{table}-")]
    paths = [lake_table_dir(root, folder, n) for n in sorted(names)]
    complete = [p for p in paths if fs.exists(spark, f"{p}/{RECORD}")]
    return complete[-1] if complete else None


def finish_swap(spark: SparkSession, root: str, folder: str, table: str) -> None:
    """Puts a complete new copy in place where a run stopped after moving the old one away."""
    if fs.exists(spark, lake_table_dir(root, folder, table)):
        return
    fresh = _finished_copy(spark, root, folder, table)
    if fresh is not None:
        _swap_in(spark, root, folder, table, fresh)


def gathered(df: DataFrame, parts: str) -> DataFrame:
    """The rows of ``df`` with text dates, in one partition, by way of the new folder ``parts``.

    One file has one writer. The steps before it stay parallel and leave compressed columns, which
    are fewer bytes for it to read than shuffled rows; it turns the dates into text itself.
    """
    df.write.option("compression", "zstd").parquet(parts)
    return with_text_dates(df.sparkSession.read.schema(df.schema).parquet(parts).coalesce(1))


def _replace(df: DataFrame, root: str, folder: str, table: str, run_id: str | None, single_file: bool) -> ExportResult:
    spark = df.sparkSession
    finish_swap(spark, root, folder, table)
    if df.isEmpty():
        return ExportResult(table, folder, None, "skipped")
    fresh = lake_table_dir(root, folder, f"_new-{table}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    if single_file:
        parts = lake_table_dir(root, folder, f"_parts-{table}-{uuid.uuid4().hex}")
        df = gathered(df, parts)
    df.write.parquet(fresh)
    if single_file:
        fs.remove_own(spark, parts)
        (file,) = fs.data_files(spark, fresh)
        fs.rename(spark, file, f"{fresh}/{COMPATIBLE_FILE}")
    rows = spark.read.schema(df.schema).parquet(fresh).count()
    fs.write_text(spark, f"{fresh}/{RECORD}", json.dumps({"run_id": run_id, "rows": rows}))
    _swap_in(spark, root, folder, table, fresh)
    return ExportResult(table, folder, rows, "written")


def published_by(spark: SparkSession, root: str, folder: str, table: str, run_id: str) -> ExportResult | None:
    """The outcome of publishing ``table`` if the copy in place is from run ``run_id``."""
    finish_swap(spark, root, folder, table)
    record = f"{lake_table_dir(root, folder, table)}/{RECORD}"
    if not fs.exists(spark, record):
        return None
    found = json.loads(fs.read_text(spark, record))
    return ExportResult(table, folder, found["rows"], "written") if found["run_id"] == run_id else None


def export_parquet(
    df: DataFrame,
    root: str,
    folder: str,
    table: str,
    *,
    run_id: str | None = None,
) -> ExportResult:
    """Replaces the lake copy of ``table`` with ``df``; skips an empty table."""
    return _replace(df, root, folder, table, run_id, single_file=False)


def publish_lake(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    root: str,
    *,
    run_id: str | None = None,
    parallel: int = 4,
    single_files: bool = False,
) -> list[ExportResult]:
    """Publishes each table to its lake folder; one table's failure does not stop the others.

    With ``single_files`` every table is one ``data.parquet`` with text dates.

    The exports are independent Spark jobs, submitted from ``parallel`` threads so that the
    cluster runs them side by side; results come back in the order of ``tables``.
    """

    def publish(item: tuple[str, DataFrame]) -> ExportResult:
        name, df = item
        folder = LAKE_FOLDERS.get(name, "curated_data")
        try:
            if single_files:
                return export_compatible(df, root, folder, name, run_id=run_id)
            return export_parquet(df, root, folder, name, run_id=run_id)
        except Exception as exc:  # isolate the failed table and report it as data
            return ExportResult(name, folder, None, "failed", f"{type(exc).__name__}: {exc}")

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return list(pool.map(publish, tables.items()))


def results_frame(spark: SparkSession, results: list[ExportResult]) -> DataFrame:
    """The publication outcome as rows: table_name, folder, row_count, status."""
    return spark.createDataFrame(
        [(r.table_name, r.folder, r.row_count, r.status) for r in results], STATUS_SCHEMA
    )


def with_text_dates(df: DataFrame) -> DataFrame:
    """Dates as ``YYYY-MM-DD`` text and timestamps as ``YYYY-MM-DD HH:MM:SS`` text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DateType):
            cols.append(date_text(f.name).alias(f.name))
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(timestamp_text(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def export_compatible(
    df: DataFrame, root: str, folder: str, table: str, *, run_id: str | None = None
) -> ExportResult:
    """Writes ``df`` as the single file ``<root>/<folder>/<table>/data.parquet`` with text dates.

    An empty table writes nothing. One file means one writer task: this layout is for readers
    that cannot read a folder of part files, not for large tables.
    """
    return _replace(df, root, folder, table, run_id, single_file=True)


def _typed_dates(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if f.name == "date" and isinstance(f.dataType, T.StringType):
            cols.append(F.to_date(F.col(f.name), "yyyy-MM-dd").alias(f.name))
        elif f.name == "data_ingestion_timestamp" and isinstance(f.dataType, T.StringType):
            cols.append(F.to_timestamp_ntz(F.col(f.name), F.lit("yyyy-MM-dd HH:mm:ss")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_lake(
    spark: SparkSession,
    root: str,
    table: str,
    folder: str | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Reads a published table back, with typed dates whether they were written typed or as text."""
    folder = folder or LAKE_FOLDERS.get(table, "curated_data")
    path = lake_table_dir(root, folder, table)
    if not fs.exists(spark, path):  # a swap is under way, or stopped half-way
        path = _finished_copy(spark, root, folder, table) or path
    if not fs.exists(spark, path):
        raise FileNotFoundError(f"no published copy of {table!r} under {root}")
    df = spark.read.parquet(path)
    df = _typed_dates(df)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df
