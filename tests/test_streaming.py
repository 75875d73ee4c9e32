"""Streaming jobs stopped and restarted midway give the same final rows as the batch operators."""

from __future__ import annotations

import datetime as dt
import random

from harrow.operators import logs, series, text
from harrow.streaming import jobs
from tests.conftest import rows


def _append(spark, data, schema, folder):
    spark.createDataFrame(data, schema).coalesce(1).write.mode("append").parquet(folder)


def test_word_count_stream_survives_restart(spark, tmp_out):
    src, ckpt, out = f"{tmp_out}/src", f"{tmp_out}/ckpt", f"{tmp_out}/out"
    lines = [(i, "f", f"w{i % 7} w{i % 3}  x\r") for i in range(60)]
    _append(spark, lines[:30], jobs.PROSE_SCHEMA, src)
    jobs.count_words(spark, src, out, ckpt).awaitTermination()
    # A second start with nothing new must not count anything twice.
    jobs.count_words(spark, src, out, ckpt).awaitTermination()
    _append(spark, lines[30:], jobs.PROSE_SCHEMA, src)
    jobs.count_words(spark, src, out, ckpt).awaitTermination()
    batch = text.word_count(spark.createDataFrame(lines, jobs.PROSE_SCHEMA))
    assert rows(jobs.read_latest(spark, out, ["word"], ["n"])) == rows(batch)


def test_error_windows_count_late_lines(spark, tmp_out):
    src, ckpt, out = f"{tmp_out}/src", f"{tmp_out}/ckpt", f"{tmp_out}/out"
    # Made-up log lines for the test; the second file holds a late line.
    first = [(1, "h1", "f", "2024-10-01 10:05:00,000 ERROR a: b"), (2, "h1", "f", "2024-10-01 10:19:59,999 FATAL a: b")]
    late = [(3, "h1", "f", "2024-10-01 10:01:00,000 ERROR a: b"), (4, "h2", "f", "2024-10-01 10:10:00,000 INFO a: b")]
    _append(spark, first, jobs.LOG_SCHEMA, src)
    jobs.count_error_windows(spark, src, out, ckpt).awaitTermination()
    _append(spark, late, jobs.LOG_SCHEMA, src)
    jobs.count_error_windows(spark, src, out, ckpt).awaitTermination()
    got = rows(jobs.read_latest(spark, out, ["host", "window_start"], ["errors"]))
    assert got == [("h1", dt.datetime(2024, 10, 1, 10, 0), 2), ("h1", dt.datetime(2024, 10, 1, 10, 10), 1)]
    batch = logs.error_windows(spark.createDataFrame(first + late, jobs.LOG_SCHEMA))
    assert rows(batch) == got


def test_dividend_changes_stream_handles_restatement(spark, tmp_out):
    src, ckpt, state = f"{tmp_out}/src", f"{tmp_out}/ckpt", f"{tmp_out}/state"
    d = dt.date(2020, 1, 1)
    t = dt.datetime(2020, 1, 1)
    # Made-up payouts for the test.
    rows1 = [(1, "X", "S", d, 0.5, t), (2, "X", "S", d + dt.timedelta(days=90), 0.5, t)]
    rows2 = [(3, "X", "S", d + dt.timedelta(days=90), 0.75, t)]  # restates the second dividend
    _append(spark, rows1, jobs.PAYOUT_SCHEMA, src)
    jobs.track_dividend_changes(spark, src, state, ckpt).awaitTermination()
    _append(spark, rows2, jobs.PAYOUT_SCHEMA, src)
    jobs.track_dividend_changes(spark, src, state, ckpt).awaitTermination()
    got = [(s, e, round(c, 9)) for s, e, c in rows(jobs.read_dividend_changes(spark, state))]
    assert got == [("S", d, 0.5), ("S", d + dt.timedelta(days=90), 0.25)]


def test_dividend_changes_stream_equals_batch(spark, tmp_out):
    src, ckpt, out = f"{tmp_out}/src", f"{tmp_out}/ckpt", f"{tmp_out}/out"
    rng, t = random.Random(9), dt.datetime(2020, 1, 1)
    # Made-up payouts: days out of order, restated days, steps below the threshold, dividends of 0 and NULL.
    payouts = [(i, "X", f"S{rng.randint(1, 12)}", dt.date(2020, 1, rng.randint(1, 28)), rng.choice([None, 0.0, 1.0, 1.0000006, 1.0000012, 2.0]), t)
               for i in range(400)]
    for part in (payouts[:150], payouts[150:390], payouts[390:]):
        _append(spark, part, jobs.PAYOUT_SCHEMA, src)
        jobs.track_dividend_changes(spark, src, out, ckpt, state_partitions=2).awaitTermination()
    batch = series.dividend_changes(series.latest_dividends(spark.createDataFrame(payouts, jobs.PAYOUT_SCHEMA)))
    exact = lambda df: [(s, d, round(c, 9)) for s, d, c in rows(df)]
    assert exact(jobs.read_dividend_changes(spark, out)) == exact(batch)


def test_rerun_batch_attempts_count_once(spark, tmp_out):
    out = f"{tmp_out}/counts"
    write = jobs.batch_writer(out)
    batch0 = spark.createDataFrame([("a", 2), ("b", 1)], "word string, n bigint")
    batch1 = spark.createDataFrame([("a", 5)], "word string, n bigint")
    write(batch0, 0)
    write(batch1, 1)
    write(batch1, 1)  # the same batch written again, as after a restart
    assert rows(jobs.read_latest(spark, out, ["word"], ["n"])) == [("a", 5), ("b", 1)]
    assert jobs.read_batches(spark, out).count() == 3


def test_event_time_keeps_wall_clock_in_any_session_zone(spark):
    # Made-up log lines for the test; 02:30 on 2024-03-10 does not exist in New York time.
    data = [(1, "h", "f", "2024-03-10 02:30:00,000 ERROR a: b"), (2, "h", "f", "2024-02-30 01:00:00,000 ERROR a: b")]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = rows(logs.error_windows(spark.createDataFrame(data, jobs.LOG_SCHEMA)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [("h", dt.datetime(2024, 3, 10, 2, 30), 1)]


def test_price_drop_stream_splits_table_and_quarantine(spark, tmp_out):
    src, ckpt, out = f"{tmp_out}/src", f"{tmp_out}/ckpt", f"{tmp_out}/out"
    # Made-up CSV drop lines for the test: a header, valid lines and broken ones.
    first = [(0, "f", "exchange,symbol,date,open,high,low,close,volume,adj_close"),
             (1, "f", "EXA,ABCD,2024-10-01,1.1,1.2,1.0,1.15,100,1.1"), (2, "f", "EXA,ABCD,2024-10-02,1.1")]
    second = [(3, "f", "EXA,ABCD,2024-10-03,1.1,1.2,1.0,N/A,100,1.1\r"), (4, "f", "EXA,ABCD,2024-10-04,1.1,1.2,1.0,1.15,300,1.1\r")]
    _append(spark, first, jobs.LINE_SCHEMA, src)
    jobs.ingest_price_drops(spark, src, out, ckpt).awaitTermination()
    _append(spark, second, jobs.LINE_SCHEMA, src)
    jobs.ingest_price_drops(spark, src, out, ckpt).awaitTermination()
    assert rows(jobs.read_price_table(spark, out), "trade_date", "volume") == [
        (dt.date(2024, 10, 1), 100), (dt.date(2024, 10, 4), 300)]
    assert rows(jobs.read_quarantine(spark, out), "line_id") == [(2,), (3,)]
