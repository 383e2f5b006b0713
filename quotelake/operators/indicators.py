"""Technical indicators over each symbol's daily series, as Spark window expressions.

Every indicator is computed per symbol over rows in date order.  Windows count rows, not
calendar days, and every frame is a trailing ``ROWS`` frame, so one hash partitioning by
symbol serves all of them: Spark plans a single exchange for the whole gold computation,
and the windows run in three phases of in-partition sorts (see :func:`with_indicators`).
A daily series holds at most one row per trading day, so the rows of one symbol (about 252
a year) always fit one task; scale comes from the number of symbols.

Rules kept exactly:

* ``daily_return`` is ``x_t / x_(t-1) - 1``, NULL on the first row, on a NULL close and after
  a zero close (never an error or infinity).
* Moving means and the volatility need a full window: NULL until ``n`` non-NULL values exist.
  The long means use block sums, linear in the rows (:func:`block_mean`).
* RSI uses simple means of gains and losses (not Wilder smoothing); a missing change counts
  as zero gain and zero loss; ``rsi = 100 * G / (G + L)``, NULL for a flat window.
* The EMA is the recursive form ``e_1 = x_1, e_t = (1 - a) e_(t-1) + a x_t``,
  ``a = 2 / (span + 1)``, over the whole history.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from quotelake.schemas import GOLD_COLUMNS


@dataclass(frozen=True)
class IndicatorParams:
    """Window lengths and spans of the gold indicators."""

    short: int = 50
    long: int = 200
    vol_n: int = 20
    periods: int = 252
    rsi_n: int = 14
    fast: float = 12
    slow: float = 26

    def __post_init__(self) -> None:
        for name in ("short", "long", "vol_n", "rsi_n"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        if self.vol_n < 2:
            raise ValueError("vol_n must be at least 2 for a sample standard deviation")
        if self.fast < 1 or self.slow < 1:
            raise ValueError("EMA spans must be at least 1")


DEFAULT_PARAMS = IndicatorParams()


def series_window(symbol: str = "stock_symbol", order: str = "date") -> WindowSpec:
    """Rows of one symbol in date order."""
    return Window.partitionBy(symbol).orderBy(order)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return w.rowsBetween(-(n - 1), Window.currentRow)


def full_window(agg, x: Column, w: WindowSpec, n: int) -> Column:
    """``agg(x)`` over the last ``n`` rows, NULL unless all ``n`` values are present."""
    frame = trailing(w, n)
    return F.when(F.count(x).over(frame) == n, agg(x).over(frame))


def row_number(w: WindowSpec) -> Column:
    """1-based position of the row in its symbol's date order."""
    return F.row_number().over(w)


def previous(x: Column, w: WindowSpec) -> Column:
    return F.lag(x).over(w)


def daily_return(x: Column, w: WindowSpec) -> Column:
    """Close over previous close, minus one; NULL on a first row, NULL close or zero divisor."""
    return F.try_divide(x, previous(x, w)) - F.lit(1.0)


def price_delta(x: Column, w: WindowSpec) -> Column:
    """Close minus previous close; NULL on the first row or a NULL close."""
    return x - previous(x, w)


def gain_of(delta: Column) -> Column:
    """Non-negative part of a change; a missing change gives 0."""
    return F.greatest(delta, F.lit(0.0))


def loss_of(delta: Column) -> Column:
    """Non-negative part of a fall; a missing change gives 0."""
    return F.greatest(F.lit(0.0) - delta, F.lit(0.0))


def simple_mean(x: Column, w: WindowSpec, n: int) -> Column:
    """Plain mean of the last ``n`` values, NULL while fewer than ``n`` rows exist."""
    frame = trailing(w, n)
    return F.when(F.count(F.lit(1)).over(frame) >= n, F.avg(x).over(frame))


def moving_mean(x: Column, w: WindowSpec, n: int) -> Column:
    """Mean of the last ``n`` values, only when all ``n`` exist (never a partial mean)."""
    return full_window(F.avg, x, w, n)


ROW = "__row"  # 0-based position of a row in its symbol's date order


def with_row_index(df: DataFrame, symbol: str = "stock_symbol", order: str = "date", row: str = ROW) -> DataFrame:
    """Adds the 0-based position of each row among its symbol's rows in date order."""
    return df.withColumn(row, F.row_number().over(series_window(symbol, order)) - 1)


def _mean_columns(n: int) -> tuple[str, str, str, str, str]:
    # Column names are matched without regard to case, so no two helpers differ by case only.
    prefix = f"__mm{n}"
    return f"{prefix}_block", f"{prefix}_head", f"{prefix}_head_n", f"{prefix}_total", f"{prefix}_total_n"


def add_block_sums(df: DataFrame, value: str, n: int, symbol: str = "stock_symbol", row: str = ROW) -> DataFrame:
    """Per block of ``n`` rows: running sum and count of ``value`` up to each row, and the
    block's totals (the inputs of :func:`block_mean`)."""
    block, head, head_n, total, total_n = _mean_columns(n)
    if block in df.columns:
        return df
    x = F.col(value)
    df = df.withColumn(block, F.floor(F.col(row) / F.lit(n)))
    in_block = Window.partitionBy(symbol, block).orderBy(row)
    upto = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = in_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.withColumns(
        {head: F.sum(x).over(upto), head_n: F.count(x).over(upto), total: F.sum(x).over(whole), total_n: F.count(x).over(whole)}
    )


def block_mean(n: int, symbol: str = "stock_symbol", row: str = ROW) -> Column:
    """Mean of the last ``n`` values, NULL unless all ``n`` exist, from :func:`add_block_sums`.

    A sliding frame aggregate re-adds its whole frame on every row (``n`` additions per
    row).  With rows cut into blocks of ``n``, an ``n``-row window covers the head of the
    current block up to the row and the tail of the previous block after the same offset,
    so its sum is ``P(t) + T(prev) - P(t - n)`` with ``P`` the running sum within a block
    and ``T`` a block total.  The cost per row does not grow with ``n``, and every term is a
    sum of at most ``n`` values, as precise as summing the frame directly.
    """
    _, head, head_n, total, total_n = _mean_columns(n)
    back = Window.partitionBy(symbol).orderBy(row)
    s = F.col(head) + F.coalesce(F.lag(total, n).over(back), F.lit(0.0)) - F.coalesce(F.lag(head, n).over(back), F.lit(0.0))
    c = F.col(head_n) + F.coalesce(F.lag(total_n, n).over(back), F.lit(0)) - F.coalesce(F.lag(head_n, n).over(back), F.lit(0))
    return F.when(c == n, s / F.lit(float(n)))


def _drop_helpers(df: DataFrame, keep: list[str]) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("__") and c not in keep])


def with_moving_mean(
    df: DataFrame,
    value: str,
    n: int,
    out: str,
    symbol: str = "stock_symbol",
    order: str = "date",
) -> DataFrame:
    """Adds the mean of the last ``n`` values of ``value`` as ``out``, only when all ``n``
    exist, in time linear in the rows (see :func:`block_mean`)."""
    keep = [c for c in df.columns if c.startswith("__")]
    indexed = add_block_sums(with_row_index(df, symbol, order), value, n, symbol)
    return _drop_helpers(indexed.withColumn(out, block_mean(n, symbol)), keep)


def volatility(returns: Column, w: WindowSpec, n: int = 20, periods: int = 252) -> Column:
    """Sample standard deviation of the last ``n`` returns, annualised by ``sqrt(periods)``."""
    return full_window(F.stddev_samp, returns, w, n) * F.lit(math.sqrt(periods))


def rsi_from_means(avg_gain: Column, avg_loss: Column) -> Column:
    """``100 * G / (G + L)``: equal to ``100 - 100 / (1 + G / L)`` and safe when ``L`` is 0."""
    return F.lit(100.0) * F.try_divide(avg_gain, avg_gain + avg_loss)


# ----------------------------------------------------------------------------------------
# Exponential moving average as a blocked running sum.
#
# With r = 1 - a, u_1 = x_1 and u_k = a x_k, the recurrence unrolls to
#     e_t = sum_{k<=t} u_k r^(t-k).
# A running sum of u_k r^-k would overflow on long series, so rows are cut into blocks of
# B rows.  Inside block b (first row s, offset j = t - s):
#     p_t = r^j * sum_{k=s..t} u_k r^-(k-s)          (a running window sum)
#     e_t = p_t + r^(j+1) * e_(s-1)
# and e_(s-1) is replaced by p at the previous block's last row.  The dropped term weighs
# r^B * e, below 5e-18 of e because B is chosen so that r^B < e^-40.  Everything stays in
# built-in window functions: no Python runs per row and no extra shuffle is needed, as the
# block windows refine the symbol partitioning.
# ----------------------------------------------------------------------------------------

_DECAY_EXPONENT = 40.0  # r^B <= e^-40 ~ 4e-18
_MAX_EXPONENT = 600.0  # keeps r^-B far below the double range (e^709)


def _decay(span: float) -> tuple[float, float]:
    a = 2.0 / (span + 1.0)
    return a, 1.0 - a


def _block_size(span: float) -> int:
    _, r = _decay(span)
    return max(1, math.ceil(_DECAY_EXPONENT / -math.log(r)))


def _shared_block_size(spans: list[float]) -> int | None:
    """One block size valid for all spans, or None when the spans are too far apart."""
    size = max(_block_size(s) for s in spans)
    if all(-math.log(_decay(s)[1]) * size <= _MAX_EXPONENT for s in spans):
        return size
    return None


def _ema_columns(name: str) -> tuple[str, str]:
    return f"__ema_{name}_sum", f"__ema_{name}_gaps"


def _ema_sizes(spans: dict[str, float]) -> dict[str, int]:
    recursive = {name: span for name, span in spans.items() if span != 1}
    shared = _shared_block_size(list(recursive.values())) if recursive else None
    return {name: shared or _block_size(span) for name, span in recursive.items()}


def add_ema_blocks(
    df: DataFrame, value: str, spans: dict[str, float], symbol: str = "stock_symbol", row: str = ROW
) -> DataFrame:
    """Per EMA (column name -> span): the block running sums of :func:`ema_value`."""
    x = F.col(value)
    for name, size in _ema_sizes(spans).items():
        a, r = _decay(spans[name])
        block = f"__ema_block_{size}"
        if block not in df.columns:
            df = df.withColumn(block, F.floor(F.col(row) / F.lit(size)))
        j = (F.col(row) % F.lit(size)).cast("double")
        u = F.when(F.col(row) == 0, x).otherwise(F.lit(a) * x)
        inner = Window.partitionBy(symbol, block).orderBy(row).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        head, _ = _ema_columns(name)
        df = df.withColumn(head, F.pow(F.lit(r), j) * F.sum(u * F.pow(F.lit(r), -j)).over(inner))
    return df


def ema_value(
    name: str,
    span: float,
    value: str,
    spans: dict[str, float],
    symbol: str = "stock_symbol",
    row: str = ROW,
    resumed: bool = False,
) -> Column:
    """The EMA of ``value`` with ``span`` from :func:`add_ema_blocks`, NULL from the first
    NULL value of the symbol onward (the recursion is broken there).

    With ``resumed`` the rows start in mid-history: the average is carried over from the stored
    state of :func:`ema_states` into the block that begins at row ``block_row``."""
    back = Window.partitionBy(symbol).orderBy(row)
    counted = F.col(row) >= F.col("block_row") if resumed else F.lit(True)
    gaps = F.sum(F.when(F.col(value).isNull() & counted, 1).otherwise(0)).over(
        back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    if resumed:
        gaps = gaps + F.col("broken").cast("int")
    if span == 1:
        return F.when(gaps == 0, F.col(value))
    size = _ema_sizes(spans)[name]
    _, r = _decay(span)
    head, _ = _ema_columns(name)
    j = (F.col(row) % F.lit(size)).cast("double")
    block_end = F.when((F.col(row) % F.lit(size) == size - 1) & counted, F.col(head))
    carry = F.last(block_end, ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, -1))
    if resumed:
        carry = F.coalesce(carry, F.col(name.strip("_")))
    return F.when(gaps == 0, F.col(head) + F.pow(F.lit(r), j + 1) * F.coalesce(carry, F.lit(0.0)))


def with_ema(
    df: DataFrame,
    value: str,
    spans: dict[str, float],
    symbol: str = "stock_symbol",
    order: str = "date",
) -> DataFrame:
    """Adds one recursive EMA column of ``value`` per entry of ``spans`` (column -> span).

    The EMA is defined while the series has no NULL; from the first NULL value of a symbol
    onward the recursion is broken and the EMA is NULL.  Span 1 returns the value itself.
    """
    keep = [c for c in df.columns if c.startswith("__")]
    out = add_ema_blocks(with_row_index(df, symbol, order), value, spans, symbol)
    out = out.withColumns({name: ema_value(name, span, value, spans, symbol) for name, span in spans.items()})
    return _drop_helpers(out, keep + list(spans))


# ----------------------------------------------------------------------------------------
# Whole indicator sets.
# ----------------------------------------------------------------------------------------


def with_indicators(
    silver: DataFrame,
    params: IndicatorParams = DEFAULT_PARAMS,
    value: str = "close_price",
    symbol: str = "stock_symbol",
    order: str = "date",
    resumed: bool = False,
) -> DataFrame:
    """Silver rows with the six gold indicators, computed over the whole history, untrimmed.

    With ``resumed`` the rows are those of :func:`rows_to_resume`; their first ones only lead in.

    The plan has one exchange (by symbol) and three phases of windows: the row position and
    the close-to-close changes in date order; the block sums of the long means and the EMA,
    one sort per block length; then every trailing window and look-back, all in the same
    row order.
    """
    w = series_window(symbol, order)
    x = F.col(value)
    state = STATE_COLUMNS if resumed else []
    df = silver.select(order, symbol, value, *state).withColumns(
        {
            ROW: F.row_number().over(w) - 1 + (F.col("context_row") if resumed else F.lit(0)),
            "daily_return": daily_return(x, w),
            "__delta": price_delta(x, w),
        }
    )
    df = df.withColumns({"__gain": gain_of(F.col("__delta")), "__loss": loss_of(F.col("__delta"))})
    df = add_block_sums(add_block_sums(df, value, params.short, symbol), value, params.long, symbol)
    spans = {"__fast": params.fast, "__slow": params.slow}
    df = add_ema_blocks(df, value, spans, symbol)
    back = Window.partitionBy(symbol).orderBy(ROW)
    return df.select(
        order,
        symbol,
        "daily_return",
        block_mean(params.short, symbol).alias("ma50"),
        block_mean(params.long, symbol).alias("ma200"),
        volatility(F.col("daily_return"), back, params.vol_n, params.periods).alias("volatility"),
        rsi_from_means(
            simple_mean(F.col("__gain"), back, params.rsi_n), simple_mean(F.col("__loss"), back, params.rsi_n)
        ).alias("rsi"),
        (
            ema_value("__fast", params.fast, value, spans, symbol, resumed=resumed)
            - ema_value("__slow", params.slow, value, spans, symbol, resumed=resumed)
        ).alias("macd"),
    ).select(*GOLD_COLUMNS)


def trim_warmup(df: DataFrame, column: str = "ma200") -> DataFrame:
    """Drops the warm-up rows that have no long moving average."""
    return df.where(F.col(column).isNotNull())


def gold_rows(silver: DataFrame, params: IndicatorParams = DEFAULT_PARAMS) -> DataFrame:
    """The gold rows of a silver history: indicators over all rows, then the warm-up trimmed.

    The trim comes after the windows because the averages and the EMA depend on every
    earlier row; a date filter before them would change the results.
    """
    return trim_warmup(with_indicators(silver, params))


# ----------------------------------------------------------------------------------------
# Going on from a stored state.
#
# The averages of a block of rows depend on earlier rows only through the value carried into the
# block. That value is stored per symbol and block, with the place of the rows that the longest
# mean looks back on. A later run starts at the last block that no change has reached, adds the
# same numbers in the same order as a run over the whole history, and so gives the same bits.
# ----------------------------------------------------------------------------------------

STATE_COLUMNS = ["context_row", "block_row", "fast", "slow", "broken"]


def can_resume(params: IndicatorParams) -> bool:
    """Whether both averages use blocks of one size, which the stored state needs."""
    return params.fast != 1 and params.slow != 1 and _shared_block_size([params.fast, params.slow]) is not None


def ema_states(silver: DataFrame, params: IndicatorParams = DEFAULT_PARAMS, resumed: bool = False) -> DataFrame:
    """One row per symbol and complete block of rows: what the next block takes over.

    stock_symbol; last_date, of the block; context_date and context_row, the first row that later means
    look back on; block_row, the next block's first; fast and slow, the averages; broken, whether a
    NULL close came before.
    """
    spans = {"__fast": params.fast, "__slow": params.slow}
    size = _shared_block_size([params.fast, params.slow])
    w, x = series_window("stock_symbol", "date"), F.col("close_price")
    before = STATE_COLUMNS if resumed else []
    first = F.col("context_row") if resumed else F.lit(0)
    rows = silver.select("date", "stock_symbol", "close_price", *before).withColumn(ROW, F.row_number().over(w) - 1 + first)
    back = 2 * max(params.long, params.short, params.vol_n, params.rsi_n)
    counted = F.col(ROW) >= F.col("block_row") if resumed else F.lit(True)
    gaps = F.count_if(x.isNull() & counted).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumns(
        {"__gaps": gaps + (F.col("broken").cast("int") if resumed else F.lit(0)), "__context": F.lag("date", back - 1).over(w)}
    )
    ends = add_ema_blocks(rows, "close_price", spans).where((F.col(ROW) % size == size - 1) & counted)
    heads = [F.col(_ema_columns(name)[0]).alias(name.strip("_")) for name in spans]
    return ends.select(
        "stock_symbol", F.col("date").alias("last_date"), F.col("__context").alias("context_date"),
        F.greatest(F.col(ROW) + 1 - back, F.lit(0)).cast("long").alias("context_row"), (F.col(ROW) + 1).cast("long").alias("block_row"),
        *heads, (F.col("__gaps") > 0).alias("broken"),
    )


def rows_to_resume(silver: DataFrame, changed: DataFrame, states: DataFrame) -> DataFrame:
    """The silver rows that indicators from each symbol's ``first_date`` on need, with their state.

    ``changed`` has stock_symbol and first_date; a symbol without a state before that date starts
    from its first row.
    """
    known = changed.join(states, "stock_symbol").where("last_date < first_date")
    latest = known.groupBy("stock_symbol").agg(F.max_by(F.struct("context_date", *STATE_COLUMNS), "block_row").alias("s"))
    start = changed.join(latest, "stock_symbol", "left").select(
        "stock_symbol", "first_date", "s.context_date",
        F.coalesce("s.context_row", F.lit(0)).alias("context_row"), F.coalesce("s.block_row", F.lit(0)).alias("block_row"),
        "s.fast", "s.slow", F.coalesce("s.broken", F.lit(False)).alias("broken"),
    )
    return silver.join(start, "stock_symbol").where("context_date is null or date >= context_date")
