"""Series operators on small series the tests build, including awkward cases."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from harrow.operators import series
from tests.conftest import rows

D0 = dt.date(2020, 1, 1)


def day(i):
    return D0 + dt.timedelta(days=i)


def closes(spark, values, symbol="S", volumes=None):
    volumes = volumes or [100] * len(values)
    data = [(symbol, day(i), float(c), int(v)) for i, (c, v) in enumerate(zip(values, volumes))]
    return spark.createDataFrame(data, "symbol string, trade_date date, close double, volume bigint")


def test_moving_average_full_windows_only(spark):
    out = series.moving_average(closes(spark, [1, 2, 3, 4]), size=3)
    assert rows(out, "trade_date", "average") == [(day(2), 2.0), (day(3), 3.0)]
    assert series.moving_average(closes(spark, [1, 2]), size=3).count() == 0


def test_moving_average_matches_model_per_symbol(spark):
    rng = random.Random(3)
    data = []
    expected = []
    for sym in ("A", "b", "B"):
        vals = [round(rng.uniform(1, 100), 2) for _ in range(rng.randint(0, 40))]
        data += [(sym, day(i), v) for i, v in enumerate(vals)]
        for i in range(4, len(vals)):
            expected.append((sym, day(i), round(sum(vals[i - 4:i + 1]) / 5, 9)))
    rng.shuffle(data)
    df = spark.createDataFrame(data, "symbol string, trade_date date, close double").repartition(3)
    got = [(s, d, round(a, 9)) for s, d, a in rows(series.moving_average(df, size=5))]
    assert got == sorted(expected)


def test_on_balance_volume_example(spark):
    out = series.on_balance_volume(closes(spark, [10, 11, 11, 9], volumes=[100, 200, 300, 50]))
    assert [r[1] for r in sorted(rows(out, "trade_date", "obv"))] == [100, 300, 300, 250]


def test_on_balance_volume_negative_first_close(spark):
    out = series.on_balance_volume(closes(spark, [-1, -1, 2], volumes=[5, 6, 7]))
    assert [r[1] for r in sorted(rows(out, "trade_date", "obv"))] == [-5, -5, 2]


def test_peak_window_examples(spark):
    def peak(values, size):
        out = series.peak_window(closes(spark, values), size)
        return [(p, (d - D0).days + 1) for p, d in sorted(rows(out, "position", "trade_date"))]

    assert peak([5, 9, 7, 9, 3, 8], 4) == [(1, 2), (2, 3), (3, 4), (4, 5)]
    assert peak([1, 2, 3], 4) == [(1, 3)]
    assert peak([-3, -1, -2], 2) == [(1, 1), (2, 2)]
    assert peak([0, 0], 0) == [(1, 1)]


def test_record_close_earliest_of_equal_maxima(spark):
    df = closes(spark, [5, 9, 7, 9])
    assert rows(series.record_close(df)) == [("S", 9.0, day(1))]
    neg = closes(spark, [-5, -2, -3], symbol="N")
    assert rows(series.record_close(neg)) == [("N", -2.0, day(1))]


def test_money_flow_example(spark):
    df = spark.createDataFrame([("S", D0, 12.0, 9.0, 9.0, 100)],
                               "symbol string, trade_date date, high double, low double, close double, volume bigint")
    assert rows(series.money_flow(df), "money_flow") == [(1000.0,)]


def test_current_bars_sparse_restatement_and_ties(spark):
    t1, t2 = dt.datetime(2020, 1, 2, 1), dt.datetime(2020, 1, 3, 1)
    # Made-up loads of two bars for the test: a sparse restatement, a repeat and a tie.
    data = [
        ("X", "S", D0, 1.0, 5.0, 1.0, 4.0, 10, 4.0, t1),
        ("X", "S", D0, None, None, None, 6.0, None, None, t2),
        ("X", "S", D0, None, None, None, 6.0, None, None, t2),  # exact repeat
        ("X", "T", D0, 1.0, 1.0, 1.0, 2.0, 1, 1.0, t1),
        ("X", "T", D0, 1.0, 1.0, 1.0, 3.0, 1, 1.0, t1),  # same load time, larger close wins
    ]
    schema = ("exchange string, symbol string, trade_date date, open double, high double, low double, "
              "close double, volume bigint, adj_close double, loaded_at timestamp")
    bars = series.current_bars(spark.createDataFrame(data, schema))
    got = {r["symbol"]: r for r in bars.collect()}
    assert (got["S"]["high"], got["S"]["close"], got["S"]["volume"]) == (5.0, 6.0, 10)
    assert got["T"]["close"] == 3.0


def _model_changes(values, eps=1e-6):
    level, out = 0.0, []
    for i, v in enumerate(values):
        if abs(v - level) > eps:
            out.append((i, v - level))
            level = v
    return out


def test_dividend_changes_examples(spark):
    def changes(values):
        df = spark.createDataFrame([("S", day(i), float(v)) for i, v in enumerate(values)],
                                   "symbol string, ex_date date, dividend double")
        return [((d - D0).days, round(c, 9)) for _, d, c in rows(series.dividend_changes(df))]

    assert changes([0.5, 0.5, 0.75, 0.25]) == [(0, 0.5), (2, 0.25), (3, -0.5)]
    assert changes([1.0, 1.0000006, 1.0000012]) == [(0, 1.0), (2, round(1.0000012 - 1.0, 9))]


def test_dividend_changes_match_recurrence(spark):
    rng = random.Random(11)
    data, expected = [], []
    for s in range(6):
        sym = f"S{s}"
        vals, v = [], 1.0
        for _ in range(rng.randint(1, 25)):
            v += rng.choice([0.0, 0.0, 4e-7, -3e-7, 0.01, -0.02, 1e-6])
            vals.append(v)
        data += [(sym, day(i), x) for i, x in enumerate(vals)]
        expected += [(sym, day(i), round(c, 12)) for i, c in _model_changes(vals)]
    df = spark.createDataFrame(data, "symbol string, ex_date date, dividend double")
    got = [(s, d, round(c, 12)) for s, d, c in rows(series.dividend_changes(df))]
    assert got == sorted(expected)


def test_latest_dividend_last_non_null_wins(spark):
    data = [(1, "S", D0, 0.1), (2, "S", D0, 0.2), (3, "S", D0, None), (4, "T", D0, None)]
    df = spark.createDataFrame(data, "pay_id bigint, symbol string, ex_date date, dividend double")
    assert rows(series.latest_dividends(df)) == [("S", D0, 0.2)]


def test_signal_panel_average_starts_at_size(spark):
    panel = series.signal_panel(
        closes(spark, list(range(1, 6))).withColumn("high", F.col("close")).withColumn("low", F.col("close")), size=3
    )
    got = sorted(rows(panel, "trade_date", "average50"))
    assert [a for _, a in got] == [None, None, 2.0, 3.0, 4.0]


def test_total_return_matches_a_plain_loop(spark):
    rng = random.Random(8)
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    closes = [(f"S{s}", day(d), rng.choice([0.0, 5.0, 10.0, 11.0, 12.5])) for s in range(20) for d in range(40) if rng.random() < 0.6]
    paid = [(f"S{s}", day(d), rng.choice([0.0, 0.5, 1.0])) for s in range(22) for d in range(-2, 45) if rng.random() < 0.3]
    expected = []
    for symbol in {c[0] for c in closes}:
        line, value = sorted((d, c) for s, d, c in closes if s == symbol and c > 0), 1.0
        for i, (d, c) in enumerate(line):
            if i:
                before, close = line[i - 1]
                value *= (c + sum(x for s, e, x in paid if s == symbol and before < e <= d)) / close
            expected.append((symbol, d, pytest.approx(value)))
    closes = spark.createDataFrame(closes, "symbol string, trade_date date, close double")
    paid = spark.createDataFrame(paid, "symbol string, ex_date date, dividend double")
    assert rows(series.total_return(closes, paid)) == sorted(expected, key=lambda r: r[:2])


def test_total_return_of_the_third_day(spark):
    closes = spark.createDataFrame([("A", dt.date(2024, 1, d), c) for d, c in ((1, 10.0), (2, 11.0), (5, 11.0))], "symbol string, trade_date date, close double")
    paid = spark.createDataFrame([("A", dt.date(2024, 1, 3), 1.0)], "symbol string, ex_date date, dividend double")
    assert [r[2] for r in rows(series.total_return(closes, paid))] == pytest.approx([1.0, 1.1, 1.2])
