"""CSV price-line checks, keyed tables, file layout and sources, on inputs the tests build."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import io
import os
import random
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from harrow.functions.csvline import parse_price_lines
from harrow.operators import ingest
from harrow.sources import corpus, keyed, sinks
from harrow.sources.exchange import read_sequence_file, write_sequence_file
from harrow.sources.files import read_small_files, small_file_splits
from tests.conftest import rows

# Made-up CSV price lines for the tests, including broken ones.
LINES = [
    "exchange,symbol,date,open,high,low,close,volume,adj_close",
    "EXA,ABCD,2024-10-01,1.10,1.20,1.00,1.15,1000,1.1",
    'EXA,"ABCD",2024-10-02,1.10,1.20,1.00,1.15,1000,1.1\r',
    "",
    "\r",
    "exchange,symbol,date,open,high,low,close,volume,adj_close\r",
    "EXA,ABCD,2024-10-03,1.10,1.20,1.00,N/A,1000,1.1",
    "EXA,ABCD,2024-10-04,1.10,1.20",
    "EXA,ABCD,2024/10/05,1.10,1.20,1.00,1.15,1000,1.1",
    "EXA,ABCD,2024-10-06,1.10,1.20,1.00,1.15,1.5e6x,1.1",
    "EXA,ABCD,2024-10-07,1.10,1.20,1.00,1.15,1000,1.1,extra",
    "EXA,ABCD,2024-02-30,1.10,1.20,1.00,1.15,1000,1.1",
    "Exchange,x",
]


def model_kind(line: str) -> str:
    line = line[:-1] if line.endswith("\r") else line
    if line == "":
        return "blank"
    if line.split(",")[0] == "exchange":
        return "header"
    fields = next(csv.reader(io.StringIO(line)))
    if len(fields) != 9:
        return "invalid"
    dec = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
    try:
        dt.date.fromisoformat(fields[2]) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", fields[2]) else 1 / 0
    except (ValueError, ZeroDivisionError):
        return "invalid"
    if not all(dec.fullmatch(fields[i]) for i in (3, 4, 5, 6, 8)) or not re.fullmatch(r"[+-]?[0-9]+", fields[7]):
        return "invalid"
    return "valid"


def _lines(spark, values):
    return spark.createDataFrame([(i, "f.csv", v) for i, v in enumerate(values)], "line_id bigint, file_name string, line string")


def test_price_line_kinds_match_model(spark):
    got = {r["line_id"]: r["kind"] for r in parse_price_lines(_lines(spark, LINES)).collect()}
    assert got == {i: model_kind(v) for i, v in enumerate(LINES)}


def test_price_line_kinds_match_model_on_drops(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.01/quote_lines.parquet")
    got = {r["line_id"]: r["kind"] for r in parse_price_lines(lines).collect()}
    assert got == {r["line_id"]: model_kind(r["line"]) for r in lines.collect()}


def test_counts_sum_and_quoted_symbol(spark):
    df = _lines(spark, LINES)
    (counts,) = ingest.load_counts(df).collect()
    assert counts["lines_read"] == counts["header_lines"] + counts["blank_lines"] + counts["valid_lines"] + counts["invalid_lines"]
    assert rows(ingest.valid_bars(df), "symbol", "trade_date") == [("ABCD", dt.date(2024, 10, 1)), ("ABCD", dt.date(2024, 10, 2))]
    assert len(rows(ingest.rejected_lines(df))) == counts["invalid_lines"]


def test_drop_header_rows_keeps_blank_lines(spark):
    kept = rows(ingest.drop_header_rows(_lines(spark, LINES)), "line_id")
    assert [i for (i,) in kept] == [i for i, v in enumerate(LINES) if v.rstrip("\r").split(",")[0] != "exchange"]


def test_keyed_upsert_sparse_put_and_idempotence(spark, tmp_out):
    path = f"{tmp_out}/keyed"
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)
    schema = "row_key string, v timestamp, high double, close double"
    keyed.upsert_keyed(spark.createDataFrame([("k", t1, 5.0, 4.0)], schema), path, "row_key", "v", ("high", "close"))
    puts2 = spark.createDataFrame([("k", t2, None, 6.0)], schema)
    keyed.upsert_keyed(puts2, path, "row_key", "v", ("high", "close"))
    assert rows(keyed.scan_keyed(spark, path, ("high", "close"))) == [("k", 5.0, 6.0)]
    files_before = _part_files(path)
    assert files_before
    assert keyed.upsert_keyed(puts2, path, "row_key", "v", ("high", "close")) == 0
    assert _part_files(path) == files_before
    older = spark.createDataFrame([("k", t1, 9.0, 9.0)], schema)
    keyed.upsert_keyed(older, path, "row_key", "v", ("high", "close"))
    assert rows(keyed.scan_keyed(spark, path, ("high", "close"))) == [("k", 9.0, 6.0)]
    unfilled = spark.createDataFrame([("empty", t1, None, None)], schema)
    assert keyed.upsert_keyed(unfilled, path, "row_key", "v", ("high", "close")) == 1
    assert keyed.upsert_keyed(unfilled, path, "row_key", "v", ("high", "close")) == 0
    assert rows(keyed.scan_keyed(spark, path, ("high", "close"))) == [("empty", None, None), ("k", 9.0, 6.0)]


def test_keyed_puts_match_a_plain_table(spark, tmp_out):
    rng, cells, path = random.Random(11), {}, f"{tmp_out}/keyed"
    schema = "row_key string, v timestamp_ntz, high double, low double"
    for _ in range(4):
        puts = [(f"k{rng.randint(0, 30)}", dt.datetime(2020, 1, rng.randint(1, 9)), *rng.choices([None, 1.0, 2.0, 3.0], k=2)) for _ in range(60)]
        for key, version, *values in puts:
            row = cells.setdefault(key, [(dt.datetime.min, None)] * 2)
            for i, value in enumerate(values):
                if value is not None:
                    row[i] = max(row[i], (version, value)) if row[i][1] is not None else (version, value)
        batch = spark.createDataFrame(puts, schema)
        keyed.upsert_keyed(batch, path, "row_key", "v", ("high", "low"), buckets=3)
        assert keyed.upsert_keyed(batch, path, "row_key", "v", ("high", "low")) == 0
    expected = sorted((key, row[0][1], row[1][1]) for key, row in cells.items())
    assert rows(keyed.scan_keyed(spark, path, ("high", "low"))) == expected
    assert rows(keyed.scan_keyed(spark, path, ("low",))) == [(key, low) for key, _, low in expected]
    keyed.compact_keyed(spark, path, f"{tmp_out}/compact", ("high", "low"), buckets=2)
    assert rows(keyed.scan_keyed(spark, f"{tmp_out}/compact", ("high", "low"))) == expected


def test_keyed_upsert_reads_touched_buckets_only(spark, tmp_out, monkeypatch):
    path, plans = f"{tmp_out}/keyed", []
    puts = spark.range(200).selectExpr("cast(id as string) AS k", "timestamp_ntz'2020-01-01' AS v", "1.0 AS c")
    keyed.upsert_keyed(puts, path, "k", "v", ("c",))
    unstored = keyed.unstored
    monkeypatch.setattr(keyed, "unstored", lambda new, stored, cells: plans.append(stored) or unstored(new, stored, cells))
    keyed.upsert_keyed(puts.where("k = '7'").withColumn("c", F.lit(2.0)), path, "k", "v", ("c",))
    assert plans[0].select("_metadata.file_path").distinct().count() == 1
    assert "PartitionFilters: [isnotnull(of16" in plans[0]._jdf.queryExecution().executedPlan().toString()


def _part_files(path):
    return sorted(glob.glob(f"{path}/**/part-*.parquet", recursive=True))


def test_routed_and_sharded_folders_not_empty(spark, tmp_out):
    df = spark.createDataFrame([("pos", 1.0), ("neg", -1.0), ("pos", 2.0)], "route string, change double")
    sinks.write_routed(df, "route", f"{tmp_out}/r")
    assert sorted(n for n in os.listdir(f"{tmp_out}/r") if not n.startswith(".")) == ["_SUCCESS", "route=neg", "route=pos"]
    for d in ("route=neg", "route=pos"):
        assert all(pq.read_table(f).num_rows > 0 for f in _part_files(f"{tmp_out}/r/{d}"))


def test_sequence_file_round_trip(spark, tmp_out):
    df = spark.createDataFrame([("S\t2020-01-01", 1.5), ("T\t2020-01-02", -0.1)], "key string, value double")
    write_sequence_file(df, f"{tmp_out}/seq")
    assert rows(read_sequence_file(spark, f"{tmp_out}/seq")) == rows(df)


def test_corpus_round_trip_and_count(spark, tmp_out):
    # Made-up files, including an empty one and a byte copy.
    data = [("a", b"x\x00\xff"), ("b", b""), ("c", b"x\x00\xff")]
    files = spark.createDataFrame(data, "filename string, contents binary")
    assert corpus.pack_corpus(files, f"{tmp_out}/corp") == 3
    back = corpus.read_corpus(spark, f"{tmp_out}/corp")
    assert rows(back) == sorted(data)
    assert rows(corpus.corpus_count(spark, f"{tmp_out}/corp")) == [(3,)]


def test_small_files_packed_into_few_splits(spark, tmp_out):
    for i in range(40):
        with open(f"{tmp_out}/f{i}.txt", "w") as fh:
            fh.write("a b\\ c\n" * 50)
    with small_file_splits(spark, 50_000):
        df = read_small_files(spark, tmp_out)
        assert df.rdd.getNumPartitions() < 40
        assert df.count() == 2000


def test_checked_lines_stored_once_by_kind(spark, tmp_out):
    valid, rejected = ingest.store_checked_lines(_lines(spark, LINES), f"{tmp_out}/lines")
    kinds = {i: model_kind(v) for i, v in enumerate(LINES)}
    assert sorted(r["line_id"] for r in valid.collect()) == [i for i, k in kinds.items() if k == "valid"]
    assert sorted(r["line_id"] for r in rejected.collect()) == [i for i, k in kinds.items() if k == "invalid"]
    quarantine = spark.read.parquet(f"{tmp_out}/lines/kind=invalid")
    assert quarantine.count() == rejected.count()
    assert not os.path.exists(f"{tmp_out}/lines/kind=header")


def test_checked_lines_with_no_valid_line(spark, tmp_out):
    valid, rejected = ingest.store_checked_lines(_lines(spark, ["exchange,x", "bad,line"]), f"{tmp_out}/lines")
    assert valid.count() == 0 and rejected.count() == 1
