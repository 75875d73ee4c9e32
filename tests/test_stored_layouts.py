"""Stored term indexes, shared key ranges and price histories. All data is made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import math
import random
from collections import Counter

import pytest

from harrow.functions.text import STOP_WORDS
from harrow.operators import series
from harrow.plans import market, restatements
from harrow.session import settings
from harrow.sources import ranges, termindex
from tests.conftest import rows


def test_search_scores_files_by_tf_idf_and_reads_few_buckets(spark, tmp_out):
    rng, path = random.Random(13), f"{tmp_out}/index"
    words = [f"w{i}" for i in range(80)] + ["the", "note"]
    files = [(f"f{i}", " ".join(rng.choices(words, k=rng.randint(0, 40)))) for i in range(60)] + [("odd", "9x a_b")]
    termindex.write_term_index(spark.createDataFrame([(f, t.encode()) for f, t in files], "filename string, contents binary"), path)
    kept = {f: Counter(w for w in t.split() if w not in STOP_WORDS and w.isalnum() and w[0].isalpha()) for f, t in files}
    wanted = ("w3", "note", "w7")
    frequency = {w: sum(w in c for c in kept.values()) for w in wanted}
    score = lambda c: sum(c[w] / c.total() * math.log10(len(files) / frequency[w]) for w in wanted if w in c)
    expected = sorted((f, sum(w in c for w in wanted), pytest.approx(score(c))) for f, c in kept.items() if any(w in c for w in wanted))
    assert rows(termindex.search_terms(spark, path, "W3 note  w7 the w3 unheard")) == expected
    assert termindex.search_terms(spark, path, " ").count() == 0
    postings = termindex.read_postings(spark, path, ["w3"])
    assert "PartitionFilters: [isnotnull(bucket" in postings._jdf.queryExecution().executedPlan().toString()


def test_a_common_term_is_sorted_by_more_tasks_where_shuffles_have_more_partitions(spark, tmp_out):
    corpus = spark.createDataFrame([(f"f{i}", b"note") for i in range(200)], "filename string, contents binary")
    with settings(spark, {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        termindex.write_term_index(corpus, f"{tmp_out}/index")
    assert len(glob.glob(f"{tmp_out}/index/postings/bucket=*/*.parquet")) > 4
    assert termindex.read_postings(spark, f"{tmp_out}/index", ["note"]).count() == 200


def test_tables_written_by_saved_bounds_line_up(spark, tmp_out):
    rng, schema = random.Random(14), "k string, n int"
    first = [(f"k{min(int(rng.expovariate(0.1)), 40):02}", i) for i in range(500)]
    second = [(f"k{rng.randint(0, 60):02}", i) for i in range(90)] + [("", 1), ("é", 2)]
    ranges.save_bounds(spark.createDataFrame(first, schema), "k", f"{tmp_out}/bounds", 4)
    bounds, found = ranges.load_bounds(spark, f"{tmp_out}/bounds"), []
    for name, data in (("a", first), ("b", second)):
        ranges.write_ranges(spark.createDataFrame(data, schema), "k", bounds, f"{tmp_out}/{name}", ["n"])
        stored = rows(ranges.read_ranges(spark, f"{tmp_out}/{name}", schema), "range", "k", "n")
        assert sorted(r[1:] for r in stored) == sorted(data)
        assert len(glob.glob(f"{tmp_out}/{name}/range=*/*.parquet")) == len({r[0] for r in stored})
        found += stored
    placed = {k: r for r, k, _ in found}
    assert all(placed[k] == r for r, k, _ in found)
    assert [placed[k] for k in sorted(placed)] == sorted(placed[k] for k in placed)
    keys = Counter(k for k, _ in first)
    assert max(Counter(placed[k] for k, _ in first).values()) <= 500 / 3 + max(keys.values())


def test_shared_symbol_ranges_keep_every_row(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    found = rows(market.shared_symbol_ranges(spark, root), "symbol", "range", "quote_rows", "payout_rows")
    assert len({r[0] for r in found}) == len(found) and [r[1] for r in found] == sorted(r[1] for r in found)
    for i, table in ((2, "quotes"), (3, "payouts")):
        assert {r[0]: r[i] for r in found if r[i]} == Counter(r[0] for r in spark.read.parquet(f"{root}/{table}.parquet").select("symbol").collect())
    sizes = Counter()
    for _, part, n, _ in found:
        sizes[part] += n
    assert set(sizes) <= set(range(1, 6)) and max(sizes.values()) <= sizes.total() / 4 + max(r[2] for r in found)


def test_changes_and_past_states_of_a_close(spark):
    day, at = dt.date(2024, 1, 2), lambda n: dt.datetime(2024, 1, n)
    loads = [("A", day, at(3), 5.0), ("A", day, at(4), 5.0), ("A", day, at(5), None), ("A", day, at(6), 6.0), ("A", day, at(6), 4.0), ("A", day, at(7), 5.0)]
    quotes = spark.createDataFrame(loads, "symbol string, trade_date date, loaded_at timestamp_ntz, close double")
    assert rows(restatements.value_changes(quotes)) == [("A", day, at(6), 5.0, 6.0), ("A", day, at(7), 6.0, 5.0)]
    close = lambda moment: rows(series.current_bars(restatements.loads_as_of(quotes, moment), measures=("close",), carry=()), "close")
    assert (close(at(2)), close(at(5)), close(at(6)), close(at(9))) == ([], [(5.0,)], [(6.0,)], [(5.0,)])
