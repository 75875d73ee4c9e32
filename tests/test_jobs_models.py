"""Named jobs without an SQL statement, checked against sequential Python models on the tables."""

from __future__ import annotations

import csv
import io
import math
import re
from collections import Counter, defaultdict

import pytest

from harrow.plans import ingest as ingest_jobs
from harrow.plans import mail as mail_jobs
from harrow.plans import market as market_jobs
from harrow.plans import text as text_jobs
from tests.test_ingest_io import model_kind
from tests.test_text import model_terms, model_tokens


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def table(spark, root, name):
    return [r.asDict() for r in spark.read.parquet(f"{root}/{name}.parquet").collect()]


def test_moneyflow_sql_function_rows_come_from_quotes(spark, root):
    quotes = table(spark, root, "quotes")

    def flow(q):
        if None in (q["high"], q["low"], q["close"], q["volume"]):
            return None
        return round((q["high"] + q["low"] + q["close"]) / 3 * q["volume"], 4)

    pool = Counter((q["symbol"], q["trade_date"], flow(q)) for q in quotes)
    got = Counter((r[0], r[1], None if r[2] is None else round(r[2], 4))
                  for r in market_jobs.money_flow_sql_limited(spark, root).collect())
    assert sum(got.values()) == min(10000, len(quotes))
    assert all(pool[k] >= n for k, n in got.items())


def _current_closes(quotes):
    best = {}
    for q in quotes:
        if q["close"] is None:
            continue
        k = (q["symbol"], q["trade_date"])
        cand = (q["loaded_at"], q["close"])
        if k not in best or cand > best[k]:
            best[k] = cand
    return {k: v[1] for k, v in best.items()}


def test_bloom_queries_keep_members_and_few_extras(spark, root):
    closes = _current_closes(table(spark, root, "quotes"))
    payout_keys = {(p["symbol"], p["ex_date"]) for p in table(spark, root, "payouts")}
    members = {k for k in closes if k in payout_keys}
    probed = [(r[0], r[1]) for r in market_jobs.bloom_probe_closes(spark, root).collect()]
    assert len(probed) == len(set(probed))
    assert members <= set(probed)
    extras = set(probed) - members
    assert len(extras) <= 0.02 * (len(closes) - len(members))
    fp = {(r[0], r[1]) for r in market_jobs.bloom_false_positive_keys(spark, root).collect()}
    assert fp == extras
    exact = {(r[0], r[1]) for r in market_jobs.dividend_day_closes_bloom(spark, root).collect()}
    assert exact == members


def test_bloom_filter_holds_every_payout_key(spark, root):
    from harrow.operators import bloom

    blocks = market_jobs.bloom_filter_build(spark, root)
    (m, k) = blocks.select("m", "k").first()
    keys = spark.read.parquet(f"{root}/payouts.parquet").select("symbol", "ex_date").distinct()
    f = bloom.BloomFilter(blocks.select("block", "words"), m, k)
    assert bloom.bloom_probe(keys, f, ["symbol", "ex_date"], types=["string", "date"]).count() == keys.count()


def test_merged_halves_equal_the_whole_filter(spark, root):
    (row,) = market_jobs.bloom_filter_merge(spark, root).collect()
    assert row["keys"] == spark.read.parquet(f"{root}/payouts.parquet").select("symbol", "ex_date").distinct().count()
    assert row["first_keys"] + row["second_keys"] == row["keys"] and min(row["first_keys"], row["second_keys"]) > 0
    assert 0 < row["set_bits"] <= row["filter_bits"] * 2 / 3
    assert (row["differing_bits"], row["missed_keys"]) == (0, 0)


def _model_lines(lines):
    kinds = {r["line_id"]: model_kind(r["line"]) for r in lines}
    valid = []
    for r in lines:
        if kinds[r["line_id"]] == "valid":
            line = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
            f = next(csv.reader(io.StringIO(line)))
            valid.append((r["line_id"], f[0], f[1], f[2], float(f[3]), float(f[4]), float(f[5]), float(f[6]),
                          int(f[7]), float(f[8])))
    return kinds, valid


def test_price_table_quarantine_and_counts(spark, root):
    lines = table(spark, root, "quote_lines")
    kinds, valid = _model_lines(lines)
    loaded = sorted((r[0], r[1], str(r[2]), *r[3:]) for r in ingest_jobs.load_quotes_table(spark, root).collect())
    assert loaded == sorted(v[1:] for v in valid)
    rejected = {r["line_id"] for r in ingest_jobs.quote_csv_quarantine(spark, root).collect()}
    assert rejected == {i for i, k in kinds.items() if k == "invalid"}
    (counts,) = ingest_jobs.quote_load_counts(spark, root).collect()
    c = Counter(kinds.values())
    assert tuple(counts) == (len(lines), c["header"], c["blank"], c["valid"], c["invalid"])


def test_drop_merge_matches_model(spark, root):
    quotes = table(spark, root, "quotes")
    cols = ["exchange", "open", "high", "low", "close", "volume", "adj_close"]
    bars = {}
    for q in sorted(quotes, key=lambda q: q["loaded_at"]):
        bar = bars.setdefault((q["symbol"], q["trade_date"]), {c: None for c in cols})
        for c in cols:
            if q[c] is not None:
                prev = bar.get(f"_{c}")
                if prev is None or (q["loaded_at"], q[c]) >= prev:
                    bar[c], bar[f"_{c}"] = q[c], (q["loaded_at"], q[c])
    _, valid = _model_lines(table(spark, root, "quote_lines"))
    import datetime as dt

    for v in sorted(valid):
        key = (v[2], dt.date.fromisoformat(v[3]))
        bars[key] = dict(zip(cols, (v[1], v[4], v[5], v[6], v[7], v[8], v[9])))
    expected = sorted((b["exchange"], s, d, *(b[c] for c in cols[1:])) for (s, d), b in bars.items())
    got = sorted(tuple(r) for r in ingest_jobs.quote_drop_merge(spark, root).collect())
    assert got == expected


def test_grep_token_count_matches_model(spark, root):
    lines = table(spark, root, "prose_lines")
    expected = Counter(t for r in lines for t in model_tokens(r["line"], "escaped") if "ka" in t)
    assert dict(text_jobs.grep_token_count(spark, root).collect()) == dict(expected)


def test_mail_lines_match_model(spark, root):
    files = table(spark, root, "mail_files")
    expected = []
    for f in files:
        text = bytes(f["contents"]).decode("utf-8", "replace")
        parts = re.split(r"\r\n|\r|\n", text)
        if parts and parts[-1] == "":
            parts.pop()
        expected += [(f["filename"], i, line) for i, line in enumerate(parts)]
    assert sorted(tuple(r) for r in mail_jobs.mail_lines(spark, root).collect()) == sorted(expected)


def test_top_terms_and_postings_match_model(spark, root):
    files = table(spark, root, "mail_files")
    counts = {f["filename"]: Counter(model_terms(bytes(f["contents"]))) for f in files}
    holders = defaultdict(set)
    for name, c in counts.items():
        for t in c:
            holders[t].add(name)
    n_docs = len(files)
    expected_top = []
    for name, c in counts.items():
        total = sum(c.values())
        scored = sorted(((-(n / total * math.log10(n_docs / len(holders[t]))), t) for t, n in c.items()))
        expected_top += [(name, rank, t, round(-s, 9)) for rank, (s, t) in enumerate(scored[:5], start=1)]
    got_top = sorted((r[0], r[1], r[2], round(r[3], 9)) for r in mail_jobs.top_terms_per_document(spark, root).collect())
    assert got_top == sorted(expected_top)
    got_post = {r[0]: (list(r[1]), r[2]) for r in mail_jobs.mail_inverted_index(spark, root).collect()}
    assert got_post == {t: (sorted(h), len(h)) for t, h in holders.items()}
