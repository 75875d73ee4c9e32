"""Signals renewed drop by drop equal those computed from all bars. Prices are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from harrow.plans import ingest, signals
from tests.conftest import rows

QUOTES = "symbol string, trade_date date, high double, low double, close double, volume bigint, loaded_at timestamp_ntz"
LINES = "line_id bigint, file_name string, line string"


def latest(bars):
    """(symbol, last day, close, average, obv, money flow), by a plain loop over (symbol, day) -> (high, low, close, volume)."""
    days = defaultdict(list)
    for (symbol, day), bar in sorted(bars.items()):
        if bar[2] is not None and bar[3] is not None:
            days[symbol].append((day, *bar))
    found = []
    for symbol, series in days.items():
        before = total = 0
        for _, _, _, close, volume in series:
            total += volume * ((close > before) - (close < before))
            before = close
        day, high, low, close, volume = series[-1]
        average = sum(bar[3] for bar in series[-50:]) / 50 if len(series) >= 50 else None
        flow = None if high is None or low is None else (high + low + close) / 3 * volume
        found.append((symbol, day, close, average, total, flow))
    return sorted(found)


def close_to(expected):
    return [tuple(pytest.approx(v) if isinstance(v, float) else v for v in row) for row in expected]


def drop(rng, first, symbols, bars):
    """Price lines from number ``first`` on, applied to ``bars``, and some that are no prices."""
    lines = [(first, "f", "exchange,symbol,date,open,high,low,close,volume,adj_close"), (first + 1, "f", ""), (first + 2, "f", "X,S1,2024-01-01,1")]
    for i in range(first + 3, first + 60):
        symbol, day = rng.choice(symbols), dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 90))
        high, low, close, volume = (float(rng.randint(5, 9)), 1.5, float(rng.randint(2, 5)), rng.randint(1, 99))
        bars[symbol, day] = (high, low, close, volume)
        lines.append((i, "f", f"X,{symbol},{day},2,{high},{low},{close},{volume},1" + "\r" * (i % 2)))
    rng.shuffle(lines)
    return lines


def test_drops_renew_the_signals_of_their_symbols(spark, tmp_out):
    rng, path = random.Random(12), f"{tmp_out}/signals"
    bars = {(f"S{s}", dt.date(2024, 1, 1) + dt.timedelta(days=d)): (2.0, None if s == 3 else 1.0, float(rng.randint(1, 4)), rng.choice([None, 5, 7]))
            for s in range(8) for d in range(60)}
    quotes = [(*key, *bar, dt.datetime(2024, 6, 1)) for key, bar in bars.items()]
    signals.start_signals(spark.createDataFrame(quotes, QUOTES), path)
    assert rows(signals.read_signals(spark, path)) == close_to(latest(bars))
    for run, symbols in ((1, ["S1", "S2", "NEW"]), (2, ["S2"])):
        lines = spark.createDataFrame(drop(rng, 1000 * run, symbols, bars), LINES)
        signals.apply_drops(lines, path, run)
        assert rows(signals.read_signals(spark, path)) == close_to(latest(bars))
    signals.apply_drops(lines, path, 3)
    assert rows(signals.read_signals(spark, path)) == close_to(latest(bars))
    assert sorted(set(rows(signals.read_rejected_lines(spark, path), "line_id"))) == [(1002,), (2002,)]
    # The last drops were about one symbol: only its bucket is read, and only its signals are written.
    read = signals.touched_bars(spark, path, spark.createDataFrame([("S2",)], "symbol string"))
    assert "PartitionFilters: [isnotnull(bucket" in read._jdf.queryExecution().executedPlan().toString()
    assert signals.read_batches(spark, f"{path}/signals").where("batch >= 2").select("symbol").distinct().count() == 1


def test_signals_equal_those_of_the_merged_price_table(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    merged = ingest.quote_drop_merge(spark, root, "merged_for_signals").collect()
    bars = {(b.symbol, b.trade_date): (b.high, b.low, b.close, b.volume) for b in merged}
    got = rows(signals.signals_after_drops(spark, root))
    assert got == close_to(latest(bars))
