"""Readers and connectors on small files and tables the tests write themselves."""

from __future__ import annotations

import datetime as dt
import uuid

from harrow.sources import catalog, corpus
from harrow.sources.files import PRICE_SCHEMA, read_delimited, read_key_value, read_lines
from tests.conftest import rows


def _write(path, data: bytes):
    with open(path, "wb") as fh:
        fh.write(data)


def test_read_lines_any_line_ending(spark, tmp_out):
    _write(f"{tmp_out}/a.txt", b"a\r\nb\rc\nd")
    assert [r[1] for r in sorted(rows(read_lines(spark, tmp_out), "file_name", "line"), key=lambda t: t[1])] == ["a", "b", "c", "d"]


def test_read_delimited_drops_headers_anywhere(spark, tmp_out):
    # Made-up price file for the test: a header at the top and again in the middle, a blank line.
    text = (
        "exchange,symbol,date,open,high,low,close,volume,adj_close\n"
        "EXA,ABCD,2024-10-01,1.1,1.2,1.0,1.15,100,1.1\n"
        "\n"
        "exchange,symbol,date,open,high,low,close,volume,adj_close\n"
        'EXA,"AB,CD",2024-10-02,1.1,1.2,1.0,1.15,200,1.1\n'
    )
    _write(f"{tmp_out}/prices.csv", text.encode())
    got = rows(read_delimited(spark, f"{tmp_out}/prices.csv", PRICE_SCHEMA, header_marker="exchange"), "symbol", "trade_date", "volume")
    assert got == [("AB,CD", dt.date(2024, 10, 2), 200), ("ABCD", dt.date(2024, 10, 1), 100)]


def test_read_key_value_splits_at_first_tab(spark, tmp_out):
    _write(f"{tmp_out}/kv.txt", b"k1\tv\tw\nalone\n")
    assert rows(read_key_value(spark, tmp_out)) == [("alone", ""), ("k1", "v\tw")]


def test_pack_folder_keeps_every_file(spark, tmp_out):
    src = f"{tmp_out}/mail"
    import os

    os.makedirs(src)
    # Made-up mail files for the test, one empty and one a byte copy of another.
    _write(f"{src}/1.", b"Subject: a\n\nbody")
    _write(f"{src}/2.", b"")
    _write(f"{src}/3.", b"Subject: a\n\nbody")
    assert corpus.pack_files(spark, src, f"{tmp_out}/packed") == 3
    back = corpus.read_corpus(spark, f"{tmp_out}/packed")
    assert sorted(bytes(r["contents"]) for r in back.collect()) == [b"", b"Subject: a\n\nbody", b"Subject: a\n\nbody"]


def test_load_table_replaces_content(spark, tmp_out):
    name = f"t_{uuid.uuid4().hex[:8]}"
    first = spark.createDataFrame([(1, "a")], "id bigint, v string")
    second = spark.createDataFrame([(2, "b"), (3, "c")], "id bigint, v string")
    catalog.load_table(spark, first, name, f"{tmp_out}/table", "id bigint, v string")
    table = catalog.load_table(spark, second, name, f"{tmp_out}/table", "id bigint, v string")
    assert rows(table) == [(2, "b"), (3, "c")]


def test_delimited_line_keeps_null_fields_in_place(spark):
    from harrow.sources.sinks import delimited_line

    df = spark.createDataFrame([(None, 1.5), ("HR", None)], "department string, total double")
    assert sorted(r[0] for r in df.select(delimited_line(df.columns)).collect()) == ["\t1.5", "HR\t"]
