"""Merging an update set into a keyed table.

Parquet tables have no ``MERGE INTO``: the merged table is computed as a frame (rows whose
key has no update, plus the updates) and written as a new version.  For an update set that is
already written, an anti-join is the only shuffle; when the set is small, adaptive execution turns it
into a broadcast join at run time from the measured size, and it stays a sort-merge join when it is
not.  An update set that is still to be computed is merged in one pass, so it is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.schemas import KEY


def upsert_by_key(target: DataFrame, updates: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Inserts new keys, replaces whole rows of matching keys (NULLs included), keeps the rest.

    ``updates`` must hold each key once.  Target rows without an update are kept as they
    are, repeats included.
    """
    kept = target.join(updates.select(*key), key, "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def upsert_computed(
    target: DataFrame, updates: DataFrame, key: list[str] = KEY, arrange_by: list[str] | None = None
) -> DataFrame:
    """The result of :func:`upsert_by_key` for updates that the same plan computes.

    Both sets pass through one window per key, so the updates are neither computed twice nor
    written before the merge. With ``arrange_by`` (the key's columns, and others that follow from them)
    the rows come out range-partitioned in that order: one shuffle serves the merge and a write.
    """
    old, new = target.withColumn("__new", F.lit(0)), updates.select(*target.columns).withColumn("__new", F.lit(1))
    both = old.unionByName(new)
    if arrange_by:
        both = both.repartitionByRange(*arrange_by)
    newest = F.max("__new").over(Window.partitionBy(*(arrange_by or key)))
    return both.withColumn("__newest", newest).where("__new = __newest").select(*target.columns)


def first_registered_names(registry: DataFrame) -> DataFrame:
    """Each registered symbol with the name of its earliest entry, exactly as typed."""
    return registry.groupBy("stock_symbol").agg(
        F.min_by("company_name", "entry_no").alias("company_name")
    )


def latest_registered_names(registry: DataFrame) -> DataFrame:
    """Each registered symbol with the name of its latest entry."""
    return registry.groupBy("stock_symbol").agg(
        F.max_by("company_name", "entry_no").alias("latest_name")
    )


def insert_if_absent(dimension: DataFrame, candidates: DataFrame, key: str = "stock_symbol") -> DataFrame:
    """Candidate rows whose key the dimension lacks; existing rows never change."""
    return candidates.join(dimension.select(key), key, "left_anti")
