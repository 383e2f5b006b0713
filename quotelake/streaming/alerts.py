"""Golden and death cross alerts as new gold rows arrive.

Gold is read as a stream.  A cross compares a row's spread ``ma50 - ma200`` with the
previous gold row of the same symbol, which may have arrived in an earlier micro-batch, so
the last spread of each symbol is kept as streaming state (``applyInPandasWithState``,
grouped by symbol: the state is one small record per symbol).  Alerts go to a file sink,
which with its checkpoint commits each micro-batch exactly once, so a restart emits no
alert twice.  Each symbol's rows must arrive in date order.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quotelake.schemas import GOLD_SCHEMA

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("stock_symbol", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("ma50", T.DoubleType()),
        T.StructField("ma200", T.DoubleType()),
    ]
)

STATE_SCHEMA = T.StructType(
    [
        T.StructField("last_date", T.DateType()),
        T.StructField("last_spread", T.DoubleType()),
    ]
)


def cross_events(rows: pd.DataFrame, previous_spread: float | None) -> pd.DataFrame:
    """Crosses within one symbol's rows (sorted by date), given the spread before them."""
    spread = rows["ma50"] - rows["ma200"]
    prev = spread.shift(1)
    if len(prev):
        prev.iloc[0] = previous_spread if previous_spread is not None else float("nan")
    golden = (prev <= 0) & (spread > 0)
    death = (prev >= 0) & (spread < 0)
    event = pd.Series([None] * len(rows), index=rows.index, dtype=object)
    event[golden] = "golden"
    event[death] = "death"
    out = rows.assign(event=event)
    return out[out["event"].notna()][["date", "stock_symbol", "event", "ma50", "ma200"]]


def _alerts_for_symbol(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches)).sort_values("date")
    previous = None
    if state.exists:
        last_date, last_spread = state.get
        rows = rows[rows["date"] > last_date]
        previous = None if last_spread is None or pd.isna(last_spread) else float(last_spread)
    if rows.empty:
        yield pd.DataFrame(columns=ALERT_SCHEMA.fieldNames())
        return
    yield cross_events(rows.reset_index(drop=True), previous)
    last = rows.iloc[-1]
    spread = last["ma50"] - last["ma200"]
    state.update((last["date"], None if pd.isna(spread) else float(spread)))


def crossover_alerts(gold_stream: DataFrame) -> DataFrame:
    """The alert stream of a gold stream."""
    # Ship the per-symbol function by value, so executors need not have this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return (
        gold_stream.select("date", "stock_symbol", "ma50", "ma200")
        .groupBy("stock_symbol")
        .applyInPandasWithState(
            _alerts_for_symbol,
            outputStructType=ALERT_SCHEMA,
            stateStructType=STATE_SCHEMA,
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )


def start_alert_stream(
    spark: SparkSession,
    gold_folder: str,
    alerts_folder: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Streams gold files from ``gold_folder`` and appends alerts to ``alerts_folder``."""
    reader = spark.readStream.schema(GOLD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    alerts = crossover_alerts(reader.parquet(gold_folder))
    writer = (
        alerts.writeStream.format("parquet")
        .option("path", alerts_folder)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_alerts(spark: SparkSession, alerts_folder: str) -> DataFrame:
    """Alerts committed so far (the sink's log lists only committed files)."""
    return spark.read.schema(ALERT_SCHEMA).parquet(alerts_folder)
