"""Connected components of a graph of links, by joins on tables that stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.shared import written


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node in ``links`` (a, b).

    Each pass takes the smallest label among a node's neighbours, then the label of that
    label, which halves long chains. Passes end when no label changes. Neighbours are only
    aggregated to a minimum, so a node with very many links needs no list of them.
    """
    both = written(
        spark,
        links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(),
        "links",
    )
    labels = written(
        spark, both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
        .select("node", F.least("node", "m").alias("component")), "labels",
    )
    while True:
        near = (
            both.join(labels, both["b"] == labels["node"])
            .groupBy(both["a"].alias("node")).agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select(
            "node", F.least("component", "near").alias("component"), F.col("component").alias("before")
        )
        up = lower.select(F.col("node").alias("component"), F.col("component").alias("above"))
        labels = written(
            spark, lower.join(up, "component").select("node", F.col("above").alias("component"), "before"), "labels"
        )
        done = labels.where("component != before").isEmpty()
        labels = labels.select("node", "component")
        if done:
            return labels
