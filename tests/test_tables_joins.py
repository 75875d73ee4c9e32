"""Grouped tables, joins, cogroups, Bloom filters and global numbering."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from harrow.operators import bloom, joins
from tests.conftest import rows

D1, D2 = dt.date(2020, 1, 1), dt.date(2020, 1, 2)


def test_cogroup_keeps_one_sided_ids(spark):
    names = spark.createDataFrame([("1", "Ann"), ("2", "Bo"), ("2", None)], "id string, value string")
    states = spark.createDataFrame([("1", "NY"), ("1", "CA"), ("3", "TX")], "id string, value string")
    got = rows(joins.cogroup({"names": names, "states": states}, "id", "value"))
    assert [(i, list(n), list(s)) for i, n, s in got] == [("1", ["Ann"], ["CA", "NY"]), ("2", ["Bo"], []), ("3", [], ["TX"])]


def test_union_sources_tags_rows(spark):
    a = spark.createDataFrame([("1", "x"), ("1", "x")], "id string, value string")
    b = spark.createDataFrame([("2", None)], "id string, value string")
    assert rows(joins.union_sources({"names": a, "states": b})) == [("names", "1", "x"), ("names", "1", "x"), ("states", "2", None)]


def _prices_and_dividends(spark):
    closes = spark.createDataFrame([("S", D1, 10.0), ("S", D2, 11.0), ("T", D1, 5.0)], "symbol string, trade_date date, close double")
    divs = spark.createDataFrame([("S", D1, 0.2), ("U", D1, 1.0)], "symbol string, ex_date date, dividend double")
    payouts = spark.createDataFrame([("S", D1), ("S", D1), ("U", D1)], "symbol string, ex_date date")
    return closes, divs, payouts


def test_dividend_joins(spark):
    closes, divs, payouts = _prices_and_dividends(spark)
    assert rows(joins.dividend_price_join(closes, divs)) == [("S", D1, 0.2, 10.0)]
    assert rows(joins.dividend_day_closes(closes, payouts)) == [("S", D1, 10.0)]
    assert rows(joins.dividend_day_closes(closes, payouts, symbol="T")) == []


def test_bloom_no_false_negatives_and_exact_semi_join(spark):
    keys = spark.range(0, 2000).select(F.concat(F.lit("K"), F.col("id").cast("string")).alias("symbol"),
                                       F.date_add(F.lit(D1), (F.col("id") % 30).cast("int")).alias("ex_date"))
    probe = spark.range(0, 6000).select(F.concat(F.lit("K"), F.col("id").cast("string")).alias("symbol"),
                                        F.date_add(F.lit(D1), (F.col("id") % 30).cast("int")).alias("trade_date"))
    m, k = bloom.bloom_size(2000, 0.01)
    f = bloom.bloom_build(keys, ["symbol", "ex_date"], m, k)
    passed = bloom.bloom_probe(probe, f, ["symbol", "trade_date"])
    members = probe.join(keys.withColumnRenamed("ex_date", "trade_date"), ["symbol", "trade_date"], "left_semi")
    assert members.exceptAll(passed).count() == 0
    extra = passed.count() - members.count()
    assert extra <= 0.02 * (6000 - 2000)
    # An undersized filter lets many keys through, but the semi join stays exact.
    tiny = bloom.bloom_build(keys, ["symbol", "ex_date"], 64, 1)
    exact = bloom.bloom_semi_join(probe, keys, ["symbol", "trade_date"], ["symbol", "ex_date"], tiny)
    assert rows(exact) == rows(members)
    fp = bloom.bloom_false_positives(probe, keys, ["symbol", "trade_date"], ["symbol", "ex_date"], f)
    assert fp.count() == extra


def test_bloom_merge_equals_whole(spark):
    df = spark.range(0, 500).select(F.col("id").cast("string").alias("k"))
    whole = bloom.bloom_build(df, ["k"], 1024, 3)
    a = bloom.bloom_build(df.where("id < 200"), ["k"], 1024, 3)
    b = bloom.bloom_build(df.where("id >= 200"), ["k"], 1024, 3)
    merged = bloom.bloom_merge(a, b)
    assert rows(merged.blocks) == rows(whole.blocks)
    assert bloom.differing_bits(merged, whole).first()["differing_bits"] == 0
    part = bloom.differing_bits(a, whole).first()
    assert part["set_bits"] + part["differing_bits"] == bloom.differing_bits(whole, a).first()["set_bits"]


@pytest.mark.parametrize("fpp", [0.1, 0.01, 0.001])
def test_bloom_filter_keeps_its_false_positive_rate(spark, fpp):
    keys = spark.range(50_000).withColumn("none", F.lit(None).cast("bigint"))
    m, k = bloom.bloom_size(50_000, fpp)
    passing = lambda ids: bloom.bloom_probe(ids, bloom.bloom_build(keys, ["id"], m, k), ["id"]).count()
    assert passing(keys) == 50_000
    assert passing(spark.range(1_000_000, 1_200_000)) <= 1.15 * fpp * 200_000
    assert bloom.bloom_probe(keys, bloom.bloom_build(keys, ["none"], m, k), ["id"]).count() == 0


def test_bloom_filters_have_no_largest_size():
    m, k = bloom.bloom_size(10**12, 0.01)
    assert 9 * 10**12 < m < 13 * 10**12
