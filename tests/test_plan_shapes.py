"""Physical plans keep the shapes that make the jobs scale: few exchanges, map-side
combining, no single-partition windows, no Python in the hot path."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from harrow.operators import bloom, logs, series, terms, text
from harrow.plans import market
from harrow.session import settings


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(plan: str) -> list[str]:
    return re.findall(r"Exchange (hashpartitioning\([^)]*\)|rangepartitioning|SinglePartition|RoundRobin\w*)", plan)


@pytest.fixture
def quotes(spark):
    t = dt.datetime(2020, 1, 2)
    data = [("X", f"S{i % 5}", dt.date(2020, 1, 1) + dt.timedelta(days=i), 1.0, 2.0, 0.5, float(i), 10, 1.0, t)
            for i in range(200)]
    schema = ("exchange string, symbol string, trade_date date, open double, high double, low double, "
              "close double, volume bigint, adj_close double, loaded_at timestamp")
    return spark.createDataFrame(data, schema)


def test_series_windows_shuffle_per_load_per_bar_then_per_symbol(spark, quotes):
    bars = series.current_bars(quotes)
    for df in (series.moving_average(series.closing_prices(bars)), series.on_balance_volume(bars),
               series.signal_panel(bars), series.peak_window(series.closing_prices(bars))):
        plan = plan_of(df)
        # The plan string lists the topmost exchange first; read them bottom-up. Loads
        # collapse on (symbol, day, load time), bars on (symbol, day), and one exchange
        # on symbol serves every window of the job.
        ex = exchanges(plan)[::-1]
        assert len(ex) == 3, ex
        assert all(e.startswith("hashpartitioning(symbol") for e in ex)
        assert "trade_date" in ex[0] and "loaded_at" in ex[0]
        assert "trade_date" in ex[1] and "loaded_at" not in ex[1]
        assert "trade_date" not in ex[2]
        assert plan.count("partial_max") >= 1
        assert "SinglePartition" not in plan


def test_counts_combine_map_side(spark):
    lines = spark.createDataFrame([(i, "h", f"2020-01-01 00:00:00,000 ERROR a: disk {i}") for i in range(50)],
                                  "log_id bigint, host string, line string")
    for df in (text.word_count(lines), logs.error_host_days(lines), logs.level_counts(lines)):
        plan = plan_of(df)
        assert "partial_count" in plan
        assert len(exchanges(plan)) == 1


def test_no_python_in_term_extraction(spark):
    corpus = spark.createDataFrame([("a", b"The cat")], "filename string, contents binary")
    plan = plan_of(terms.tf_idf(corpus))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_tasks_that_extract_terms_keep_none(spark):
    corpus = spark.createDataFrame([("a", b"The cat")], "filename string, contents binary")
    # A plan is printed from its result down to its scans. Only terms of repeated names are grouped.
    plan = plan_of(terms.term_frequencies(corpus))
    assert "keys=[term" not in plan[: plan.index("LeftAnti")]
    postings = plan_of(terms.term_postings(corpus))
    assert "Aggregate" not in postings[postings.rindex("hashpartitioning(term") :]


def test_bloom_probe_does_not_shuffle_probed_side(spark):
    keys = spark.range(100).select(F.col("id").cast("string").alias("k"))
    probe = spark.range(1000).select(F.col("id").cast("string").alias("k"))
    f = bloom.bloom_build(keys, ["k"], 1024, 3)
    plan = plan_of(bloom.bloom_probe(probe, f, ["k"]))
    assert plan.count("BroadcastHashJoin") == 1
    assert "SortMergeJoin" not in plan


def test_large_bloom_filter_is_not_broadcast(spark):
    keys = spark.range(100)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(bloom.bloom_probe(keys, bloom.bloom_build(keys, ["id"], 1024, 3), ["id"]))
    assert plan.count("SortMergeJoin") == 1 and "Broadcast" not in plan


def test_loads_are_probed_before_bars_are_resolved(spark, data_dir):
    plan = plan_of(market.bloom_probe_closes(spark, f"{data_dir}/sf0.001"))
    assert plan.count("hashpartitioning") == 2
    # A plan is printed from its result down to its scans.
    assert plan.index("BroadcastHashJoin") > plan.rindex("hashpartitioning")


def test_top_terms_sort_scores_only_after_the_exchange_by_file(spark):
    scores = spark.createDataFrame([("a", "f", 1.0), ("b", "f", 2.0), ("c", "f", 2.0)], "term string, filename string, tf_idf double")
    top = terms.top_terms(scores, 2)
    plan = plan_of(top)
    assert len(exchanges(plan)) == 1 and plan.rindex("Sort [") < plan.index("Exchange hashpartitioning(filename")
    assert sorted((r.rank, r.term) for r in top.collect()) == [(1, "b"), (2, "c")]
