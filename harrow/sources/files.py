"""Readers for tables and text files."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.session import settings

# Fixed schemas of the delimited inputs, by field position.
PRICE_SCHEMA = (
    "exchange string, symbol string, trade_date date, open double, high double, low double, close double, "
    "volume bigint, adj_close double"
)
DIVIDEND_SCHEMA = "exchange string, symbol string, ex_date date, dividend double"
COUNTY_SCHEMA = ", ".join(f"f{i} string" for i in range(12))


def read_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read the Parquet table ``name`` from folder ``root``, keeping only ``columns``."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per line of the text files under ``paths``: (file_name, line).

    LF, CRLF and bare CR all end a line.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


@contextmanager
def small_file_splits(spark: SparkSession, split_bytes: int = 50_000):
    """Within the block, pack many small files into input splits of about ``split_bytes``.

    File splits are planned when a scan runs, from the session's
    ``spark.sql.files.maxPartitionBytes`` and ``spark.sql.files.openCostInBytes``; the
    job's action must run inside the block. The previous values come back afterwards.
    """
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes), "spark.sql.files.openCostInBytes": "0"}):
        yield


def read_small_files(spark: SparkSession, paths: str | Sequence[str], line_sep: str | None = None) -> DataFrame:
    """(file_name, line) of every file under ``paths``, recursively; run it inside ``small_file_splits``.

    With ``line_sep`` only that separator ends a line.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.option("recursiveFileLookup", "true")
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    return reader.text(paths).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def read_delimited(
    spark: SparkSession, paths: str | Sequence[str], schema: str, sep: str = ",", header_marker: str | None = None,
    mode: str = "FAILFAST",
) -> DataFrame:
    """Typed positional scan of delimited text with a fixed schema.

    Header rows (first field equal to ``header_marker``) are dropped wherever they occur;
    fields are then typed by ``from_csv`` with the given parse ``mode``.
    """
    lines = spark.read.text(paths)
    if header_marker is not None:
        lines = lines.where(F.substring_index("value", sep, 1) != F.lit(header_marker))
    lines = lines.where(F.col("value") != "")
    parsed = F.from_csv(F.col("value"), schema, {"sep": sep, "mode": mode, "dateFormat": "yyyy-MM-dd"})
    return lines.select(parsed.alias("r")).select("r.*")


def read_key_value(spark: SparkSession, paths: str | Sequence[str], sep: str = "\t") -> DataFrame:
    """(key, value) per line of the text files: split at the first ``sep``; no separator gives ''."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    parts = F.split(F.col("value"), sep, 2)
    return spark.read.text(paths).select(
        F.get(parts, 0).alias("key"), F.coalesce(F.get(parts, 1), F.lit("")).alias("value")
    )
