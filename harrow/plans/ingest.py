"""Price-drop ingest jobs over ``quote_lines`` (line_id, file_name, line) and ``quotes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harrow.functions.csvline import BAR_SCHEMA
from harrow.operators import ingest
from harrow.session import scratch
from harrow.sources.catalog import load_table
from harrow.sources.files import read_table

QUOTE_LINES_WITHOUT_HEADERS_SQL = """
SELECT line_id, file_name, line FROM quote_lines
WHERE split_part(regexp_replace(line, '\\r$', ''), ',', 1) IS DISTINCT FROM 'exchange'"""


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quote_lines", ["line_id", "file_name", "line"])


def quote_lines_without_headers(spark: SparkSession, root: str, marker: str = "exchange") -> DataFrame:
    """Raw price lines with header lines dropped wherever they occur; blank lines kept."""
    return ingest.drop_header_rows(_lines(spark, root), "line", marker)


def quote_load_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row: lines read, header, blank, valid and invalid lines."""
    return ingest.load_counts(_lines(spark, root))


def quote_csv_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines with a reason, from the quarantine folder the parse writes."""
    _, rejected = ingest.store_checked_lines(_lines(spark, root), f"{scratch(spark, 'quote_lines')}/lines")
    return rejected


def load_quotes_table(spark: SparkSession, root: str, name: str = "harrow_price_table") -> DataFrame:
    """Create the price table if absent and overwrite it with the valid typed drop lines.

    Lines are parsed once: valid and invalid ones are stored by kind, the invalid folder
    being the quarantine, and the table is loaded from the valid folder.
    """
    base = scratch(spark, "price_table")
    valid, _ = ingest.store_checked_lines(_lines(spark, root), f"{base}/lines")
    return load_table(spark, valid.drop("line_id"), name, f"{base}/table", BAR_SCHEMA)


def quote_drop_merge(spark: SparkSession, root: str, name: str = "harrow_merged_prices") -> DataFrame:
    """Current bars upserted with the valid drop lines, written back as a catalog price table.

    The merged bars overwrite table ``name`` (created if absent); invalid drop lines stay
    in the quarantine folder written by the single parse. Returns the table.
    """
    base = scratch(spark, "merged_prices")
    valid, _ = ingest.store_checked_lines(_lines(spark, root), f"{base}/lines")
    merged = ingest.merge_valid_drops(read_table(spark, root, "quotes"), valid)
    return load_table(spark, merged, name, f"{base}/bars", BAR_SCHEMA)
