"""Data-quality reports over the dimension, the layers and the landing area.

Each report is a set-based aggregate.  Reports over several tables tag each table's
per-symbol aggregate and combine them with one union and one grouping, rather than a chain
of outer joins, so each report costs one shuffle of already-combined partial results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.operators.clean import dedupe_keep_last, nan_as_null
from quotelake.operators.indicators import DEFAULT_PARAMS, IndicatorParams, gold_rows
from quotelake.operators.ingest import high_water_marks, latest_landed, with_trading_date
from quotelake.operators.merge import latest_registered_names
from quotelake.schemas import KEY, PRICE_COLUMNS

FACT_TABLES = ["raw_stock_data", "processed_stock_prices", "stock_analytics"]

_BREACH_COLUMNS = ["check", "table_name", "stock_symbol", "date", "n"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def integrity_checks(
    stocks: DataFrame, bronze: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Breaches of the declared constraints, one row each: check, table_name, stock_symbol,
    date, n.  A clean database gives no rows.

    * duplicate_key: a ``(date, stock_symbol)`` held more than once by a layer.
    * orphan_symbol: a layer's symbol missing from ``stocks`` (n = its rows).
    * null_name: a ``stocks`` row without company name.
    * null_silver_value: a silver symbol with rows missing a price or the volume.
    """
    facts = {"raw_stock_data": bronze, "processed_stock_prices": silver, "stock_analytics": gold}
    null_date = F.lit(None).cast(T.DateType())
    parts = []
    for name, df in facts.items():
        # Per-key counts feed both checks; the shared subtree reuses one exchange.
        per_key = df.groupBy("date", "stock_symbol").agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_key.where(F.col("n") > 1).select(
                F.lit("duplicate_key").alias("check"), F.lit(name).alias("table_name"), "stock_symbol", "date", "n"
            )
        )
        parts.append(
            per_key.groupBy("stock_symbol")
            .agg(F.sum("n").alias("n"))
            .join(stocks.select("stock_symbol"), "stock_symbol", "left_anti")
            .select(F.lit("orphan_symbol").alias("check"), F.lit(name).alias("table_name"), "stock_symbol", null_date.alias("date"), "n")
        )
    parts.append(
        stocks.where(F.col("company_name").isNull()).select(
            F.lit("null_name").alias("check"),
            F.lit("stocks").alias("table_name"),
            "stock_symbol",
            null_date.alias("date"),
            F.lit(1).cast("long").alias("n"),
        )
    )
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in PRICE_COLUMNS + ["volume"]])
    parts.append(
        silver.groupBy("stock_symbol")
        .agg(F.count_if(missing).alias("n"))
        .where(F.col("n") > 0)
        .select(F.lit("null_silver_value").alias("check"), F.lit("processed_stock_prices").alias("table_name"), "stock_symbol", null_date.alias("date"), "n")
    )
    return _union(parts).select(*_BREACH_COLUMNS)


def layer_coverage(bronze: DataFrame, silver: DataFrame, gold: DataFrame, warmup: int = 199) -> DataFrame:
    """Row counts per symbol across layers and whether they reconcile."""
    zero = F.lit(0).cast("long")
    b = bronze.groupBy("stock_symbol").agg(F.count_distinct("date").alias("bronze_keys"))
    s = silver.groupBy("stock_symbol").agg(F.count(F.lit(1)).alias("silver_rows"))
    g = gold.groupBy("stock_symbol").agg(F.count(F.lit(1)).alias("gold_rows"))
    tagged = _union(
        [
            b.select("stock_symbol", "bronze_keys", zero.alias("silver_rows"), zero.alias("gold_rows")),
            s.select("stock_symbol", zero.alias("bronze_keys"), "silver_rows", zero.alias("gold_rows")),
            g.select("stock_symbol", zero.alias("bronze_keys"), zero.alias("silver_rows"), "gold_rows"),
        ]
    )
    out = tagged.groupBy("stock_symbol").agg(
        F.sum("bronze_keys").alias("bronze_keys"),
        F.sum("silver_rows").alias("silver_rows"),
        F.sum("gold_rows").alias("gold_rows"),
    )
    expected = F.greatest(F.col("silver_rows") - F.lit(warmup), zero)
    return out.select(
        "stock_symbol",
        "bronze_keys",
        "silver_rows",
        "gold_rows",
        expected.alias("expected_gold"),
        ((F.col("silver_rows") == F.col("bronze_keys")) & (F.col("gold_rows") == expected)).alias("consistent"),
    )


def symbol_freshness(
    registry: DataFrame, stocks: DataFrame, bronze: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Latest date per symbol in each layer, and whether the symbol is registered."""
    nd = F.lit(None).cast(T.DateType())
    no = F.lit(False)
    parts = [
        registry.select("stock_symbol", F.lit(True).alias("registered"), nd.alias("b"), nd.alias("s"), nd.alias("g")),
        stocks.select("stock_symbol", no.alias("registered"), nd.alias("b"), nd.alias("s"), nd.alias("g")),
        bronze.select("stock_symbol", no.alias("registered"), F.col("date").alias("b"), nd.alias("s"), nd.alias("g")),
        silver.select("stock_symbol", no.alias("registered"), nd.alias("b"), F.col("date").alias("s"), nd.alias("g")),
        gold.select("stock_symbol", no.alias("registered"), nd.alias("b"), nd.alias("s"), F.col("date").alias("g")),
    ]
    return _union(parts).groupBy("stock_symbol").agg(
        F.bool_or("registered").alias("registered"),
        F.max("b").alias("bronze_last"),
        F.max("s").alias("silver_last"),
        F.max("g").alias("gold_last"),
    )


def fill_report(bronze: DataFrame, columns: list[str] = PRICE_COLUMNS) -> DataFrame:
    """Per symbol and price column: NULL cells after deduplication, and how cleaning treats
    them (filled forward, filled backward, or left NULL because the column is NULL
    throughout the symbol)."""
    latest = nan_as_null(dedupe_keep_last(bronze), columns).select("date", "stock_symbol", *columns)
    whole = Window.partitionBy("stock_symbol")
    first_known = {c: F.min(F.when(F.col(c).isNotNull(), F.col("date"))).over(whole) for c in columns}
    marked = latest.withColumns({f"__first_{c}": e for c, e in first_known.items()})
    aggs = []
    for c in columns:
        isnull = F.col(c).isNull()
        first = F.col(f"__first_{c}")
        aggs += [
            F.count_if(isnull).alias(f"{c}__null"),
            F.count_if(isnull & (F.col("date") > first)).alias(f"{c}__fwd"),
            F.count_if(isnull & (F.col("date") < first)).alias(f"{c}__bwd"),
            F.count_if(isnull & first.isNull()).alias(f"{c}__left"),
        ]
    per_symbol = marked.groupBy("stock_symbol").agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__null").alias("null_cells"),
                    F.col(f"{c}__fwd").alias("filled_forward"),
                    F.col(f"{c}__bwd").alias("filled_backward"),
                    F.col(f"{c}__left").alias("left_null"),
                )
                for c in columns
            ]
        )
    )
    return (
        per_symbol.select("stock_symbol", rows.alias("r"))
        .select("stock_symbol", "r.*")
        .where(F.col("null_cells") > 0)
    )


def name_drift(registry: DataFrame, stocks: DataFrame) -> DataFrame:
    """Symbols whose latest registered name differs (exactly) from the stored name."""
    latest = latest_registered_names(registry)
    return (
        latest.join(stocks.select("stock_symbol", F.col("company_name").alias("stored_name")), "stock_symbol")
        .where(~F.col("latest_name").eqNullSafe(F.col("stored_name")))
        .select("stock_symbol", "stored_name", "latest_name")
    )


def late_rows(vendor: DataFrame, bronze: DataFrame) -> DataFrame:
    """Landed rows dated before the symbol's latest bronze date, which an incremental load
    never applies: symbol, late_rows, first_date, last_date."""
    dated = with_trading_date(vendor.select("symbol", "vendor_date")).where(F.col("trading_date").isNotNull())
    marks = high_water_marks(bronze)
    return (
        dated.join(marks, "symbol")
        .where(F.col("trading_date") < F.col("latest_date"))
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("late_rows"),
            F.min("trading_date").alias("first_date"),
            F.max("trading_date").alias("last_date"),
        )
    )


def corporate_action_days(vendor: DataFrame) -> DataFrame:
    """Dividend and split days, from the latest landed copy of each bar."""
    dated = with_trading_date(vendor).where(F.col("trading_date").isNotNull())
    latest = latest_landed(
        dated.select("symbol", "trading_date", "dividends", "stock_splits", "landed_at", "source_file", "line_no")
    )
    return latest.where((F.col("dividends") > 0) | (F.col("stock_splits") > 0)).select(
        "symbol", "trading_date", "dividends", F.col("stock_splits").alias("split_ratio")
    )


INDICATOR_COLUMNS = ["daily_return", "ma50", "ma200", "volatility", "rsi", "macd"]


def differs(a: F.Column, b: F.Column, tolerance: float = 1e-9) -> F.Column:
    """True when one side is NULL and the other not, or the values differ beyond a relative
    tolerance (absolute near zero)."""
    both = F.abs(a - b) > F.lit(tolerance) * F.greatest(F.lit(1.0), F.abs(a), F.abs(b))
    return F.coalesce(both, F.lit(False)) | (a.isNull() != b.isNull())


def gold_drift(
    silver: DataFrame, gold: DataFrame, params: IndicatorParams = DEFAULT_PARAMS, tolerance: float = 1e-9
) -> DataFrame:
    """Per symbol: stored gold against indicators recomputed from current silver.

    Columns: stock_symbol, gold_rows, recomputed_rows, missing_rows (recomputed keys gold
    lacks), extra_rows (gold keys without a recomputed row), differing_rows (keys in both
    with an indicator differing) and first_difference (earliest date of any of these).
    """
    fresh = gold_rows(silver, params).select(*KEY, *[F.col(c).alias(f"new_{c}") for c in INDICATOR_COLUMNS])
    stored = gold.select(*KEY, *INDICATOR_COLUMNS).withColumn("__stored", F.lit(True))
    both = stored.join(fresh.withColumn("__fresh", F.lit(True)), KEY, "full_outer")
    in_gold, in_new = F.col("__stored").isNotNull(), F.col("__fresh").isNotNull()
    changed = in_gold & in_new & reduce(
        lambda a, b: a | b, [differs(F.col(c), F.col(f"new_{c}"), tolerance) for c in INDICATOR_COLUMNS]
    )
    odd = (in_gold != in_new) | changed
    return both.groupBy("stock_symbol").agg(
        F.count_if(in_gold).alias("gold_rows"),
        F.count_if(in_new).alias("recomputed_rows"),
        F.count_if(in_new & ~in_gold).alias("missing_rows"),
        F.count_if(in_gold & ~in_new).alias("extra_rows"),
        F.count_if(changed).alias("differing_rows"),
        F.min(F.when(odd, F.col("date"))).alias("first_difference"),
    )
