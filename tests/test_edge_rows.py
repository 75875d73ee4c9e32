"""Empty tables and awkward rows: jobs return what they promise instead of failing."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from harrow.functions.csvline import parse_price_lines
from harrow.plans import  text
from tests.conftest import rows
HELPERS = {"dividend_changes_frame", "moving_average_frame"}


@pytest.fixture(scope="module")
def empty_tables(data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in os.listdir(f"{data_dir}/sf0.001"):
        if name.endswith(".parquet"):
            pq.write_table(pq.read_schema(f"{data_dir}/sf0.001/{name}").empty_table(), folder / name)
    return str(folder)


def test_a_second_carriage_return_makes_a_price_line_invalid(spark):
    line = 'NYSE,ABCD,2024-10-01,1.0,1.0,1.0,1.0,5,"1.0"'
    lines = spark.createDataFrame([(1, line), (2, line + "\r"), (3, line + "\r\r")], "line_id int, line string")
    assert rows(parse_price_lines(lines), "line_id", "kind") == [(1, "valid"), (2, "valid"), (3, "invalid")]
