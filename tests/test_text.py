"""Tokenizers, word counts, log search and TF-IDF against small inputs and Python models."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import Counter

import pytest

from harrow.operators import logs, terms, text
from tests.conftest import rows


def _lines(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "line_id bigint, line string")


def _split(spark, line, mode):
    out = text.tokenize(_lines(spark, [line]), mode)
    return [t for _, _, t in sorted(rows(out, "line_id", "position", "token"))]


@pytest.mark.parametrize(
    "line, mode, expected",
    [
        (" a  b ", "collapse", ["a", "b"]),
        (" a  b ", "plain", ["", "a", "", "b"]),
        (" a  b ", "escaped", ["", "a", "", "b"]),
        ("a\\ b c", "escaped", ["a\\ b", "c"]),
        ("a\\ b c", "plain", ["a\\", "b", "c"]),
        ("a\\ b c", "collapse", ["a\\", "b", "c"]),
        ("", "plain", [""]),
        ("", "escaped", []),
        ("   ", "plain", []),
        ("   ", "escaped", []),
        ("tab\there nbsp\r", "collapse", ["tab\there nbsp"]),
        ("x\\ ", "escaped", ["x\\ "]),
    ],
)
def test_split_modes(spark, line, mode, expected):
    assert _split(spark, line, mode) == expected


def model_tokens(line: str, mode: str) -> list[str]:
    """Sequential models of the three splitters."""
    line = line[:-1] if line.endswith("\r") else line
    if mode == "collapse":
        return [t for t in line.split(" ") if t]
    if mode == "plain":
        if " " not in line:
            return [line]
        toks = line.split(" ")
    else:
        toks, cur = [], ""
        for i, ch in enumerate(line):
            if ch == " " and not (i > 0 and line[i - 1] == "\\"):
                toks.append(cur)
                cur = ""
            else:
                cur += ch
        toks.append(cur)
    while toks and toks[-1] == "":
        toks.pop()
    return toks


@pytest.mark.parametrize("mode", ["collapse", "plain", "escaped"])
def test_tokenize_matches_model_on_prose(spark, data_dir, mode):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/prose_lines.parquet")
    got = rows(text.tokenize(lines, mode), "line_id", "position", "token")
    expected = [
        (r["line_id"], i, t) for r in lines.collect() for i, t in enumerate(model_tokens(r["line"], mode))
    ]
    assert got == sorted(expected)


def test_word_count_keeps_case_and_punctuation(spark):
    out = text.word_count(_lines(spark, ["a A a, a", "  a\r"]))
    assert rows(out) == [("A", 1), ("a", 3), ("a,", 1)]


def test_grep_counts_tokens_not_lines(spark):
    out = text.grep_count(_lines(spark, ["cat concat Cat cat"]), "cat")
    assert rows(out) == [("cat", 2), ("concat", 1)]


def test_top_words_ties_by_word(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "word string, n bigint")
    assert rows(text.top_words(counts, k=3)) == [(1, "c", 5), (2, "a", 2), (3, "b", 2)]


def test_inverted_index_keeps_repeats(spark):
    recs = spark.createDataFrame([("u1,x,y",), ("u2,x",), ("u1,x",), ("u3",), ("u4,,z,",)], "record string")
    got = {t: list(u) for t, u in rows(text.inverted_index(recs))}
    assert got == {"x": ["u1", "u1", "u2"], "y": ["u1"], "": ["u4"], "z": ["u4"]}


def test_log_search_line_twice_and_short_lines(spark):
    # Made-up log lines for the test.
    data = [(1, "2020-01-01 00:00:00,000 WARN disk disks"), (2, "disk"), (3, "no match"), (4, "a b")]
    df = spark.createDataFrame(data, "log_id bigint, line string")
    got = rows(logs.log_search(df, "disk"))
    assert got == [(1, "2020-01-01", "WARN", data[0][1]), (1, "2020-01-01", "WARN", data[0][1]), (2, "disk", None, "disk")]
    assert logs.log_search(df, "disk probe").count() == 0


def test_level_counts_only_stamped_lines(spark):
    # Made-up log lines for the test, one with a wrongly cased level.
    data = [
        (1, "h", "2020-01-01 00:00:00,000 INFO x: y"),
        (2, "h", "2020-01-01 00:00:01,000 ERROR x: y"),
        (3, "h", "\tat trace"),
        (4, "h", "2020-01-01 00:00:01,000 Error x: y"),
        (5, "h", "2020-01-01 00:00:01,000 FATAL"),
    ]
    df = spark.createDataFrame(data, "log_id bigint, host string, line string")
    assert rows(logs.level_counts(df)) == [("2020-01-01", "ERROR", 1), ("2020-01-01", "FATAL", 1), ("2020-01-01", "INFO", 1)]
    assert rows(logs.error_host_days(df)) == [("h", "2020-01-01", 2)]


# Made-up mail documents for the tests.
DOCS = [("d1", b"The cat cat I"), ("d2", b"cat 9x a_b"), ("d3", b"the")]


def test_tf_idf_worked_example(spark):
    corpus = spark.createDataFrame(DOCS, "filename string, contents binary")
    got = {(t, f): round(s, 8) for t, f, s in rows(terms.tf_idf(corpus))}
    assert got[("cat", "d1")] == 0.11739417
    assert got[("i", "d1")] == 0.15904042
    assert got[("cat", "d2")] == 0.17609126


STOP = set("a about an are as at be by com de en for from how in is it la of on or that the this to was what "
           "when where who will with and www".split())


def model_terms(contents: bytes) -> list[str]:
    words = re.findall(r"[A-Za-z0-9_]+", contents.decode("utf-8", "replace"))
    return [w.lower() for w in words if re.fullmatch(r"[a-z][a-z0-9]*", w.lower()) and w.lower() not in STOP]


def test_mail_terms_and_tf_idf_match_model(spark, data_dir):
    files = spark.read.parquet(f"{data_dir}/sf0.001/mail_files.parquet").select("filename", "contents")
    docs = [(r["filename"], bytes(r["contents"])) for r in files.collect()]
    expected_terms = sorted((f, t) for f, c in docs for t in model_terms(c))
    assert rows(terms.extract_terms(files)) == expected_terms

    counts = {f: Counter(model_terms(c)) for f, c in docs}
    df = Counter(t for c in counts.values() for t in c)
    n_docs = len(docs)
    expected = sorted(
        (t, f, round(n / sum(c.values()) * math.log10(n_docs / df[t]), 9)) for f, c in counts.items() for t, n in c.items()
    )
    got = [(t, f, round(s, 9)) for t, f, s in rows(terms.tf_idf(files))]
    assert got == expected


def test_mail_lines_any_line_ending(spark):
    # Made-up file contents, including a byte that is not valid UTF-8.
    data = [("a", b"x\r\ny\rz\n"), ("b", b""), ("c", b"one\n\ntwo"), ("d", b"bad\xff\n")]
    corpus = spark.createDataFrame(data, "filename string, contents binary")
    got = rows(terms.mail_lines(corpus))
    assert got == [("a", 0, "x"), ("a", 1, "y"), ("a", 2, "z"), ("c", 0, "one"), ("c", 1, ""), ("c", 2, "two"),
                   ("d", 0, "bad�")]


def test_duplicate_files_point_to_first_copy(spark):
    data = [("m/2", b"same"), ("m/1", b"same"), ("m/3", b"other"), ("m/4", b""), ("m/5", b""), ("m/6", b"same")]
    corpus = spark.createDataFrame(data, "filename string, contents binary")
    assert rows(terms.duplicate_files(corpus)) == [("m/1", "m/1", 3), ("m/2", "m/1", 3), ("m/6", "m/1", 3)]


def test_term_postings_sorted_distinct(spark):
    corpus = spark.createDataFrame(DOCS + [("d0", b"cat")], "filename string, contents binary")
    got = {t: (list(f), d) for t, f, d in rows(terms.term_postings(corpus, salt=3))}
    assert got["cat"] == (["d0", "d1", "d2"], 3)
    assert got["i"] == (["d1"], 1)


def test_silences_match_a_plain_loop(spark):
    rng = random.Random(6)
    start, made = dt.datetime(2024, 3, 30, 22), []  # invented log lines over a change to summer time
    for host in ("a", "b", "c"):
        at = start
        for _ in range(300):
            at += dt.timedelta(milliseconds=rng.choice([1, 59_999, 3_599_999, 3_600_000, 3_600_001, 9_000_000]))
            made += [(host, f"{at:%Y-%m-%d %H:%M:%S},{at.microsecond // 1000:03} {rng.choice(['INFO', 'WARN'])} x: y", at)] * rng.choice([1, 1, 2])
    lines = [m[:2] for m in made] + [("a", "2024-02-30 10:00:00,000 INFO x"), ("a", "2024-09-01 10:00:00,000 info x"), ("a", ""), ("d", made[0][1])]
    expected = []
    for host in ("a", "b", "c"):
        times = sorted({at for h, _, at in made if h == host})
        expected += [(host, a, b) for a, b in zip(times, times[1:]) if b - a > dt.timedelta(hours=1)]
    rng.shuffle(lines)
    frame = spark.createDataFrame(lines, "host string, line string").repartition(5)
    assert rows(logs.host_silences(frame)) == expected


def test_terms_of_files_with_the_same_name_are_added_up(spark):
    files = [("a", b"cat dog cat"), ("a", b"Dog dog owl"), ("a", b"cat"), (None, b"cat"), (None, b"cat"), ("b", b"x2 x2 9y the"), ("c", b"")]
    corpus = spark.createDataFrame(files, "filename string, contents binary")
    assert rows(terms.term_frequencies(corpus)) == [
        ("cat", None, 2, 1), ("cat", "a", 1, 1), ("cat", "a", 2, 3), ("dog", "a", 3, 3), ("owl", "a", 1, 3), ("x2", "b", 2, 2),
    ]
    assert rows(terms.term_postings(corpus)) == [("cat", ["a"], 1), ("dog", ["a"], 1), ("owl", ["a"], 1), ("x2", ["b"], 1)]
