"""The stream of overdue deliveries, against plain Python and across restarts."""

import os
import random
import tempfile
from datetime import datetime, timedelta

from quotelake.streaming import overdue

START = datetime(2024, 1, 1)
SCHEMA = "symbol string, landed_at timestamp"


def run(spark, chunks, registry):
    """The alerts on file after each chunk has landed; the stream stops in between."""
    root = tempfile.mkdtemp(prefix="quotelake-overdue-")
    landing, alerts = os.path.join(root, "landing"), os.path.join(root, "alerts")
    seen = []
    for chunk in chunks:
        spark.createDataFrame(chunk, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(SCHEMA).parquet(landing)
        overdue.start_overdue_stream(stream, registry, alerts, os.path.join(root, "checkpoint")).awaitTermination()
        seen.append(sorted(tuple(r) for r in spark.read.schema(overdue.OVERDUE_SCHEMA).parquet(alerts).collect()))
    return seen


def plain(rows, registered):
    wait, newest, found = timedelta(days=7), max(r[1] for r in rows), []
    for symbol in registered:
        times = sorted({t for s, t in rows if s == symbol})
        for last, following in zip(times, times[1:] + [datetime.max]):
            if following > last + wait and newest > last + wait:
                found.append((symbol, last, last + wait))
    return sorted(found)


def test_alerts_come_during_the_silence_and_once(spark):
    registry = spark.createDataFrame([("A",), ("A",), ("B",), ("never",)], "stock_symbol string")
    day = [START + timedelta(days=i) for i in range(40)]
    chunks = [
        [("A", day[0]), ("B", day[0]), ("other", day[7])],  # due now, not yet overdue
        [("B", day[7]), ("other", day[7] + timedelta(seconds=1))],  # B is just in time
        [("other", day[9])],
        [("A", day[12]), ("B", day[14])],  # A comes back late
        [("other", day[30])],
    ]
    seen = run(spark, chunks, registry)
    for i in range(len(chunks)):
        assert seen[i] == plain([r for c in chunks[: i + 1] for r in c], ["A", "B"])
    assert [len(s) for s in seen] == [0, 1, 1, 1, 3]


def test_micro_batches_change_nothing(spark):
    rng = random.Random(3)
    rows = sorted(((rng.choice("ABCDx"), START + timedelta(hours=rng.randrange(2000))) for _ in range(120)), key=lambda r: r[1])
    registry = spark.createDataFrame([(s,) for s in "ABCD"], "stock_symbol string")
    expected = plain(rows, "ABCD")
    assert len(expected) > 5
    assert run(spark, [rows], registry)[-1] == run(spark, [rows[:50], rows[50:51], rows[51:]], registry)[-1] == expected
