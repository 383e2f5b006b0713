"""Computing the indicator layer over the full silver history of registered symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotelake.operators.indicators import DEFAULT_PARAMS, IndicatorParams, gold_rows
from quotelake.operators.merge import upsert_computed
from quotelake.schemas import GOLD_SCHEMA, KEY, SILVER_SCHEMA
from quotelake.sources.store import Commit, TableStore

GOLD = "stock_analytics"


def gold_updates(
    silver: DataFrame, registry: DataFrame, params: IndicatorParams = DEFAULT_PARAMS
) -> DataFrame:
    """Gold rows of registered symbols: indicators over all silver rows, warm-up trimmed.

    A symbol with fewer silver rows than the long window gives no rows, so no separate
    minimum-history check is needed.
    """
    registered = silver.join(registry.select("stock_symbol"), "stock_symbol", "left_semi")
    return gold_rows(registered, params)


def refresh_gold_frame(
    silver: DataFrame,
    registry: DataFrame,
    gold: DataFrame,
    params: IndicatorParams = DEFAULT_PARAMS,
) -> DataFrame:
    """New gold: current rows whose key is not recomputed, plus the recomputed rows."""
    return upsert_computed(gold, gold_updates(silver, registry, params), KEY)


def refresh_gold(
    store: TableStore,
    registry: DataFrame,
    params: IndicatorParams = DEFAULT_PARAMS,
    *,
    run_id: str | None = None,
) -> Commit:
    silver = store.read("processed_stock_prices", SILVER_SCHEMA)
    gold = store.read(GOLD, GOLD_SCHEMA)
    new = refresh_gold_frame(silver, registry, gold, params)
    return store.write(GOLD, new, run_id=run_id, step="gold", cluster_by=["stock_symbol"], sort_by=KEY[::-1])
