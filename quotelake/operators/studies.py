"""Studies on stored closes: what trend signals earned, country indexes, and faulty single prices."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.clean import dedupe_keep_last
from quotelake.operators.indicators import ROW, series_window, with_moving_mean, with_row_index
from quotelake.operators.signals import spread_events
from quotelake.schemas import PRICE_COLUMNS


def is_positive(x: Column | str) -> Column:
    """Whether a number is finite and above 0."""
    x = F.col(x) if isinstance(x, str) else x
    return F.coalesce((x > 0) & (x < float("inf")) & ~F.isnan(x), F.lit(False))


def signal_backtest(silver: DataFrame, short: int = 50, long: int = 200) -> DataFrame:
    """One trade per golden cross, held until the symbol's next death cross.

    A golden cross within a trade starts no other one; a trade without a death cross is open and ends
    at the symbol's last row. Entries and exits are paired on the few days with a cross: after
    repeated crosses of one kind are dropped the two kinds alternate, so an entry's exit is the
    next row.
    """
    rows = with_row_index(silver.where(is_positive("close_price")).select("stock_symbol", "date", "close_price"))
    means = with_moving_mean(with_moving_mean(rows, "close_price", short, "fast"), "close_price", long, "slow")
    series = series_window()
    spread = F.col("fast") - F.col("slow")
    day = F.struct("date", "close_price", F.col(ROW).alias("row"))
    last = F.max(day).over(Window.partitionBy("stock_symbol"))
    crosses = means.select(
        "stock_symbol", "date", day.alias("day"), last.alias("last"), spread_events(spread, F.lag(spread).over(series)).alias("event")
    ).where("event is not null")
    turns = crosses.withColumn("before", F.coalesce(F.lag("event").over(series), F.lit("death"))).where("event != before")
    trades = turns.withColumn("exit", F.lead("day").over(series)).where("event = 'golden'")
    end = F.coalesce("exit", "last")
    return trades.select(
        "stock_symbol",
        F.col("day.date").alias("entry_date"), F.col("day.close_price").alias("entry_price"),
        end["date"].alias("exit_date"), end["close_price"].alias("exit_price"),
        F.col("exit").isNull().alias("is_open"),
        (end["row"] - F.col("day.row")).cast("long").alias("rows_held"),
        (end["close_price"] / F.col("day.close_price") - 1).alias("trade_return"),
    )


def split_free_returns(silver: DataFrame, splits: DataFrame) -> DataFrame:
    """Returns from close to close (stock_symbol, date, change), with splits since the last close undone.

    ``splits`` has symbol, trading_date and split_ratio. Split days are set between the closes in date
    order; those between two closes fall to the later one.
    """
    closes = silver.where(is_positive("close_price")).select("stock_symbol", "date", "close_price", F.lit(1).alias("is_close"), F.lit(1.0).alias("ratio"))
    events = splits.where(is_positive("split_ratio")).select(
        F.col("symbol").alias("stock_symbol"), F.col("trading_date").alias("date"),
        F.lit(None).cast("double").alias("close_price"), F.lit(0).alias("is_close"), F.col("split_ratio").alias("ratio"),
    )
    in_order = Window.partitionBy("stock_symbol").orderBy("date", "is_close")
    closes_before = F.coalesce(F.sum("is_close").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = closes.unionByName(events).withColumn("step", closes_before)
    ratio = F.product("ratio").over(Window.partitionBy("stock_symbol", "step"))
    steps = rows.withColumn("ratio", ratio).where("is_close = 1")
    change = F.col("ratio") * F.col("close_price") / F.lag("close_price").over(series_window()) - 1
    return steps.withColumn("change", change).where("change is not null").select("stock_symbol", "date", "change")


def sector_index(returns: DataFrame, stocks: DataFrame) -> DataFrame:
    """Daily index and breadth of each country's banks: the plain mean of their returns, chained from 100."""
    countries = stocks.where("country is not null").select("stock_symbol", "country")
    days = returns.join(countries, "stock_symbol").groupBy("country", "date").agg(
        F.count("*").alias("members"),
        F.count_if(F.col("change") > 1e-12).alias("advancers"),
        F.count_if(F.col("change") < -1e-12).alias("decliners"),
        F.avg("change").alias("index_return"),
    )
    so_far = Window.partitionBy("country").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("index_level", 100 * F.product(1 + F.col("index_return")).over(so_far))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once per row, however often ``use`` reads it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _median(values: Column) -> Column:
    low, high = (F.floor((F.size(values) - k) / 2).cast("int") for k in (1, 0))
    return _once(F.array_sort(values), lambda in_order: (F.get(in_order, low) + F.get(in_order, high)) / 2)


def suspect_prices(bronze: DataFrame, around: int = 5, spread: float = 3 * 1.4826, share: float = 0.1) -> DataFrame:
    """Single prices far from their neighbours: off the median of the ``around`` prices before, itself and
    those after by more than ``spread`` median deviations and by more than ``share`` of the median.

    After a real jump most neighbours on one side share the new level, so its prices stay near the
    median. ``confirmed`` is false at either end of a series, where later prices may prove a new level.
    """
    prices = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("price")) for c in PRICE_COLUMNS]))
    cells = dedupe_keep_last(bronze).select("stock_symbol", "date", prices.alias("cell")).select("stock_symbol", "date", "cell.*")
    known = cells.where(F.col("price").isNotNull() & ~F.isnan("price") & (F.abs("price") < float("inf")))
    series = Window.partitionBy("stock_symbol", "column_name").orderBy("date")
    near = F.collect_list("price").over(series.rowsBetween(-around, around))
    both = F.lag("price", around).over(series).isNotNull() & F.lead("price", around).over(series).isNotNull()
    judged = known.withColumns({"near": near, "confirmed": both}).withColumn("expected_price", _median(F.col("near")))
    middle = F.col("expected_price")
    deviation = _once(middle, lambda m: _median(F.transform("near", lambda x: F.abs(x - m))))
    deviations = judged.withColumn("deviation", deviation)
    off = F.abs(F.col("price") - middle)
    return deviations.where((off > spread * F.col("deviation")) & (off > share * middle)).select(
        "stock_symbol", "date", "column_name", "price", "expected_price", "confirmed"
    )
