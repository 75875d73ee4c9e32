"""Property tests: operators against sequential models on generated, shuffled inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from harrow.operators import series, text
from tests.conftest import rows
from tests.test_text import model_tokens

D0 = dt.date(2020, 1, 1)
closes_strategy = st.lists(st.integers(min_value=-5, max_value=20), min_size=0, max_size=30)
series_strategy = st.dictionaries(st.sampled_from(["A", "B", "a", "C D"]), closes_strategy, max_size=3)


def _frame(spark, data, parts):
    flat = [(sym, D0 + dt.timedelta(days=i), float(c), abs(c) * 10 + 1)
            for sym, values in data.items() for i, c in enumerate(values)]
    flat.reverse()
    df = spark.createDataFrame(flat, "symbol string, trade_date date, close double, volume bigint")
    return df.repartition(parts)


def model_obv(values, volumes):
    prev, total, out = 0.0, 0, []
    for c, v in zip(values, volumes):
        total += v if c > prev else -v if c < prev else 0
        prev = c
        out.append(total)
    return out


def model_peak(values, size):
    size = max(size, 1)
    positive = [c for c in values if c > 0]
    anchor = values.index(max(positive)) if positive else 0
    return list(range(anchor, min(anchor + size, len(values))))


@settings(max_examples=12, deadline=None)
@given(data=series_strategy, parts=st.integers(min_value=1, max_value=4), size=st.integers(min_value=-1, max_value=5))
def test_series_operators_match_models(spark, data, parts, size):
    df = _frame(spark, data, parts)
    got_obv = rows(series.on_balance_volume(df), "symbol", "trade_date", "obv")
    got_peak = rows(series.peak_window(df, size), "symbol", "position", "trade_date")
    got_avg = rows(series.moving_average(df, size=max(size, 1)), "symbol", "trade_date", "average")
    exp_obv, exp_peak, exp_avg = [], [], []
    w = max(size, 1)
    for sym, values in data.items():
        vols = [abs(c) * 10 + 1 for c in values]
        exp_obv += [(sym, D0 + dt.timedelta(days=i), o) for i, o in enumerate(model_obv([float(c) for c in values], vols))]
        if values:
            exp_peak += [(sym, p + 1, D0 + dt.timedelta(days=i)) for p, i in enumerate(model_peak(values, size))]
        exp_avg += [(sym, D0 + dt.timedelta(days=i), sum(values[i - w + 1:i + 1]) / w) for i in range(w - 1, len(values))]
    assert got_obv == sorted(exp_obv)
    assert got_peak == sorted(exp_peak)
    assert [(s, d, round(a, 9)) for s, d, a in got_avg] == sorted((s, d, round(a, 9)) for s, d, a in exp_avg)


line_strategy = st.text(alphabet=st.sampled_from([" ", "a", "b", "\\", "\t", "\r", " ", "é"]), max_size=12)


@settings(max_examples=10, deadline=None)
@given(lines=st.lists(line_strategy, min_size=1, max_size=25), parts=st.integers(min_value=1, max_value=3))
def test_splitters_match_models(spark, lines, parts):
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string").repartition(parts)
    for mode in ("collapse", "plain", "escaped"):
        got = rows(text.tokenize(df, mode), "line_id", "position", "token")
        expected = [(i, p, t) for i, line in enumerate(lines) for p, t in enumerate(model_tokens(line, mode))]
        assert got == sorted(expected), mode
