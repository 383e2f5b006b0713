"""Alerts for registered symbols whose next vendor file is overdue.

The landing area is read as a stream in the order of landing. Time is what the stream itself has shown: the
watermark follows the newest landing time of any symbol, so neither the wall clock nor how rows fall
into micro-batches matters. Each symbol's state is its last delivery and whether its silence was
reported; a timer fires once the watermark passes the time its next file was due, while the silence
still lasts. Times are compared to the millisecond, as Spark's timers are.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from datetime import timedelta
from functools import partial

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

OVERDUE_SCHEMA = "symbol string, last_landed_at timestamp, due_at timestamp"
MAX_WAIT = timedelta(days=7)
SLACK_MS = 1000  # the watermark stays behind the newest row, so rows landed at that very time still count


def _overdue_of_symbol(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState, wait: int) -> Iterator[pd.DataFrame]:
    """Silences of one symbol longer than ``wait`` microseconds: between deliveries, or up to the watermark."""
    last, reported = state.get if state.exists else (None, False)
    silences = []
    landed = [] if state.hasTimedOut else sorted(set(pd.concat(list(batches))["landed"]))
    for at in landed:
        if last is not None and at > last + wait and not reported:
            silences.append(last)
        if last is None or at > last:
            last, reported = at, False
    timer = (last + wait) // 1000 - SLACK_MS
    if not reported and timer < state.getCurrentWatermarkMs():
        silences.append(last)
        reported = True
    state.update((last, reported))
    if not reported:
        state.setTimeoutTimestamp(max(timer, state.getCurrentWatermarkMs() + 1))
    yield pd.DataFrame({"symbol": key[0], "last": silences}).astype({"symbol": object, "last": "int64"})


def overdue_deliveries(landed: DataFrame, registry: DataFrame, max_wait: timedelta = MAX_WAIT) -> DataFrame:
    """The alert stream: one row per delivery that no other of its symbol followed within ``max_wait``.

    ``landed`` streams symbol and landed_at. Symbols that never delivered give no alert. A restart needs the
    registry that the stream began with.
    """
    # Ship the per-symbol function by value, so executors need not have this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    wait = max_wait // timedelta(microseconds=1)
    registered = registry.select(F.col("stock_symbol").alias("symbol")).distinct()
    # The watermark comes before the join: files of any symbol move time on.
    deliveries = landed.select("symbol", "landed_at").withWatermark("landed_at", f"{SLACK_MS} milliseconds").join(registered, "symbol")
    silences = (
        deliveries.select("symbol", "landed_at", F.unix_micros("landed_at").alias("landed")).groupBy("symbol")
        .applyInPandasWithState(
            partial(_overdue_of_symbol, wait=wait), "symbol string, last long", "last long, reported boolean", "append", GroupStateTimeout.EventTimeTimeout
        )
    )
    return silences.select(
        "symbol", F.timestamp_micros("last").alias("last_landed_at"), F.timestamp_micros(F.col("last") + wait).alias("due_at")
    )


def start_overdue_stream(
    landed: DataFrame, registry: DataFrame, alerts_folder: str, checkpoint: str, *, max_wait: timedelta = MAX_WAIT, available_now: bool = True
) -> StreamingQuery:
    """Appends alerts to ``alerts_folder``; the checkpoint keeps a restart from losing or repeating one."""
    writer = (
        overdue_deliveries(landed, registry, max_wait).writeStream.format("parquet")
        .option("path", alerts_folder).option("checkpointLocation", checkpoint).outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
