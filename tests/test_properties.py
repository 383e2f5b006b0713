"""Property tests of the window operators against brute-force versions on random series."""

from datetime import date, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.operators import indicators as ind
from quotelake.operators.clean import fill_gaps

START = date(2020, 1, 1)

values = st.one_of(st.none(), st.floats(min_value=0.01, max_value=5000, allow_nan=False))


def frame(spark, xs):
    rows = [(START + timedelta(days=i), "S", x) for i, x in enumerate(xs)]
    return spark.createDataFrame(rows, "date date, stock_symbol string, close_price double")


def brute_mean(xs, n):
    out = []
    for i in range(len(xs)):
        win = xs[max(0, i - n + 1) : i + 1]
        out.append(sum(win) / n if len(win) == n and all(v is not None for v in win) else None)
    return out


@settings(max_examples=15, deadline=None)
@given(xs=st.lists(values, min_size=1, max_size=60), n=st.integers(min_value=1, max_value=12))
def test_block_mean_equals_brute_force(spark, xs, n):
    got = [r.m for r in ind.with_moving_mean(frame(spark, xs), "close_price", n, "m").orderBy("date").collect()]
    want = brute_mean(xs, n)
    assert [g is None for g in got] == [w is None for w in want]
    for g, w in zip(got, want):
        if w is not None:
            assert abs(g - w) <= 1e-9 * max(1.0, abs(w))


def brute_fill(xs):
    out = []
    for i, x in enumerate(xs):
        if x is not None:
            out.append(x)
            continue
        before = [v for v in xs[:i] if v is not None]
        after = [v for v in xs[i + 1 :] if v is not None]
        out.append(before[-1] if before else (after[0] if after else None))
    return out


@settings(max_examples=15, deadline=None)
@given(xs=st.lists(values, min_size=1, max_size=40))
def test_gap_fill_equals_brute_force(spark, xs):
    got = [r.close_price for r in fill_gaps(frame(spark, xs), ["close_price"]).orderBy("date").collect()]
    assert got == brute_fill(xs)


@settings(max_examples=10, deadline=None)
@given(
    xs=st.lists(st.floats(min_value=0.01, max_value=5000, allow_nan=False), min_size=1, max_size=80),
    span=st.sampled_from([1, 2, 3, 12, 26, 50]),
)
def test_ema_equals_recurrence(spark, xs, span):
    got = [r.e for r in ind.with_ema(frame(spark, xs), "close_price", {"e": span}).orderBy("date").collect()]
    a = 2.0 / (span + 1.0)
    e = None
    for g, x in zip(got, xs):
        e = x if e is None else (1 - a) * e + a * x
        assert abs(g - e) <= 1e-9 * max(1.0, abs(e))


def brute_silver(rows):
    """Cleaning by hand: latest arrival per key, NaN as NULL, fill forward then backward
    per symbol and column, NULL volume as 0."""
    latest = {}
    for d, sym, o, c, v, ts in rows:
        key = (d, sym)
        if key not in latest or ts > latest[key][5]:
            latest[key] = (d, sym, o, c, v, ts)
    out = {}
    for sym in {k[1] for k in latest}:
        series = sorted(r for k, r in latest.items() if k[1] == sym)
        cols = []
        for i in (2, 3):
            cols.append(brute_fill([None if (r[i] is None or r[i] != r[i]) else r[i] for r in series]))
        for j, r in enumerate(series):
            out[(r[0], sym)] = (cols[0][j], cols[1][j], 0 if r[4] is None else r[4])
    return out


bronze_rows_strategy = st.lists(
    st.tuples(
        st.integers(min_value=0, max_value=12),
        st.sampled_from(["A", "B", "c"]),
        st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=1, max_value=100, allow_nan=False)),
        st.one_of(st.none(), st.floats(min_value=1, max_value=100, allow_nan=False)),
        st.one_of(st.none(), st.integers(min_value=0, max_value=1000)),
        st.integers(min_value=0, max_value=5),
    ),
    min_size=1,
    max_size=40,
    unique_by=lambda r: (r[0], r[1], r[5]),
)


@settings(max_examples=15, deadline=None)
@given(raw=bronze_rows_strategy)
def test_clean_bronze_equals_brute_force(spark, raw):
    from datetime import datetime

    from quotelake.operators.clean import clean_bronze
    from quotelake.schemas import BRONZE_SCHEMA

    rows = [
        (START + timedelta(days=d), sym, o, None, None, c, None, v, datetime(2024, 1, 1, ts))
        for d, sym, o, c, v, ts in raw
    ]
    df = spark.createDataFrame(rows, BRONZE_SCHEMA)
    got = {(r.date, r.stock_symbol): (r.open_price, r.close_price, r.volume) for r in clean_bronze(df).collect()}
    want = brute_silver([(START + timedelta(days=d), sym, o, c, v, ts) for d, sym, o, c, v, ts in raw])
    assert got == want


keyed_rows = st.lists(
    st.tuples(st.integers(min_value=0, max_value=8), st.sampled_from(["A", "B"]), st.one_of(st.none(), st.integers(0, 50))),
    max_size=25,
)


@settings(max_examples=15, deadline=None)
@given(target=keyed_rows, updates=keyed_rows)
def test_upsert_equals_brute_force(spark, target, updates):
    from quotelake.operators.merge import upsert_by_key

    unique_updates = list({(d, s): (d, s, v) for d, s, v in updates}.values())
    schema = "date date, stock_symbol string, v long"

    def frame_of(rows):
        return spark.createDataFrame([(START + timedelta(days=d), s, v) for d, s, v in rows], schema)

    got = sorted(map(tuple, upsert_by_key(frame_of(target), frame_of(unique_updates)).collect()), key=str)
    keys = {(d, s) for d, s, _ in unique_updates}
    want = [r for r in target if (r[0], r[1]) not in keys] + unique_updates
    want = sorted(((START + timedelta(days=d), s, v) for d, s, v in want), key=str)
    assert got == want


@settings(max_examples=15, deadline=None)
@given(spreads=st.lists(st.one_of(st.none(), st.sampled_from([-2.0, -1.0, 0.0, 1.0, 3.0])), min_size=1, max_size=30))
def test_crossovers_equal_brute_force(spark, spreads):
    from quotelake.operators.signals import crossovers
    from quotelake.schemas import GOLD_SCHEMA

    rows = [
        (START + timedelta(days=i), "S", None, None if s is None else 10.0 + s, 10.0, None, None, None)
        for i, s in enumerate(spreads)
    ]
    got = sorted((r.date, r.event) for r in crossovers(spark.createDataFrame(rows, GOLD_SCHEMA)).collect())
    want = []
    for i in range(1, len(spreads)):
        prev, cur = spreads[i - 1], spreads[i]
        if prev is None or cur is None:
            continue
        if prev <= 0 < cur:
            want.append((START + timedelta(days=i), "golden"))
        elif prev >= 0 > cur:
            want.append((START + timedelta(days=i), "death"))
    assert got == want


@settings(max_examples=15, deadline=None)
@given(
    days=st.lists(st.integers(min_value=0, max_value=20), min_size=1, max_size=15, unique=True),
    splits=st.lists(st.tuples(st.integers(min_value=0, max_value=22), st.sampled_from([0.0, 2.0, 3.0, 0.5])), max_size=5, unique_by=lambda s: s[0]),
)
def test_split_adjustment_equals_brute_force(spark, days, splits):
    from quotelake.operators.adjustments import split_adjusted

    prices = spark.createDataFrame(
        [(START + timedelta(days=d), "S", 100.0 + d) for d in days], "date date, stock_symbol string, close_price double"
    )
    events = spark.createDataFrame(
        [("S", START + timedelta(days=d), r) for d, r in splits], "symbol string, trading_date date, split_ratio double"
    )
    got = {r.date: (r.split_factor, r.adjusted_close) for r in split_adjusted(prices, events).collect()}
    for d in days:
        factor = 1.0
        for sd, ratio in splits:
            if sd > d and ratio > 0:
                factor *= ratio
        f, adj = got[START + timedelta(days=d)]
        assert abs(f - factor) <= 1e-12 * factor and abs(adj - (100.0 + d) / factor) <= 1e-9
