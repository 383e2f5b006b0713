"""Numbering rows in order without bringing a group together in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.shared import written


def numbered(spark: SparkSession, rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``position``, counted from 0 by ``order`` within each ``group``, and ``n``, the group's rows.

    Rows are dealt out by ranges of (group, order), so a group with a third of all rows lies in
    many ranges. Each range numbers its own rows; the ranges before it add what they hold.
    ``group`` must not be null. Rows equal in group and order are numbered in any order.
    """
    ranged = rows.repartitionByRange(group, *order).withColumn("range", F.spark_partition_id())
    placed = written(spark, ranged, "ranges")
    held = placed.groupBy(group, "range").agg(F.count("*").alias("held"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.select(
        group, "range", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("start"), F.sum("held").over(whole).alias("n")
    )
    place = F.row_number().over(Window.partitionBy(group, "range").orderBy(*order)) - 1
    return (
        placed.withColumn("place", place).join(starts, [group, "range"])
        .select(*rows.columns, (F.col("start") + F.col("place")).alias("position"), "n")
    )
