"""Loading raw CSV price drops: header removal, validation, quarantine, counts and merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harrow.functions.csvline import BAR_SCHEMA, first_field, parse_price_lines
from harrow.functions.text import strip_cr
from harrow.operators.series import current_bars

BAR_COLUMNS = [c.split()[0] for c in BAR_SCHEMA.split(", ")]


def drop_header_rows(lines: DataFrame, line: str = "line", marker: str = "exchange") -> DataFrame:
    """Rows whose first comma field (after one trailing CR is removed) differs from ``marker``."""
    return lines.where(first_field(strip_cr(F.col(line))) != F.lit(marker))


def valid_bars(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed price rows of the valid lines, repeats kept."""
    return parse_price_lines(lines, line).where(F.col("kind") == "valid").select(*keep, *BAR_COLUMNS)


def rejected_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Lines that are neither header, blank nor valid, unchanged, with a reason."""
    return parse_price_lines(lines, line).where(F.col("kind") == "invalid").select(*lines.columns, "reason")


STORED_LINE_SCHEMA = (
    "line_id bigint, file_name string, line string, reason string, " + BAR_SCHEMA + ", kind string"
)


def write_checked_lines(lines: DataFrame, path: str) -> None:
    """Parse the lines once and write valid and invalid ones under ``path/kind=<kind>``.

    Header and blank lines are dropped; the ``kind=invalid`` folder is the quarantine.
    """
    cols = [c.split()[0] for c in STORED_LINE_SCHEMA.split(", ")]
    parsed = parse_price_lines(lines).where(F.col("kind").isin("valid", "invalid"))
    parsed.select(*cols).write.partitionBy("kind").parquet(path)


def store_checked_lines(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the checked lines by kind (``write_checked_lines``) and read both kinds back.

    Returns (valid lines with their typed bar columns and ``line_id``, rejected lines
    with their reason).
    """
    spark = lines.sparkSession
    write_checked_lines(lines, path)
    stored = spark.read.schema(STORED_LINE_SCHEMA).parquet(path)
    valid = stored.where(F.col("kind") == "valid").select("line_id", *BAR_COLUMNS)
    rejected = stored.where(F.col("kind") == "invalid").select("line_id", "file_name", "line", "reason")
    return valid, rejected


def load_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row counting lines read, header, blank, valid and invalid lines."""
    kinds = parse_price_lines(lines, line).select("kind")

    def n(kind):
        return F.count(F.when(F.col("kind") == kind, F.lit(1))).alias(f"{kind}_lines")

    return kinds.agg(F.count(F.lit(1)).alias("lines_read"), n("header"), n("blank"), n("valid"), n("invalid"))


def merge_drops(quotes: DataFrame, lines: DataFrame, line: str = "line", seq: str = "line_id") -> DataFrame:
    """Current bars updated by valid drop lines, one row per (symbol, trade_date) in either."""
    return merge_valid_drops(quotes, valid_bars(lines, line, keep=(seq,)), seq)


def merge_valid_drops(quotes: DataFrame, drops: DataFrame, seq: str = "line_id") -> DataFrame:
    """Current bars updated by already validated drop rows (bar columns plus ``seq``).

    Drop rows count as loaded after every existing row; among drop rows for the same
    bar the greatest ``seq`` wins and replaces every column. Both sources are unioned
    with a rank (existing bars 0, drops 1 + seq) and resolved by one aggregate.
    """
    bars = current_bars(quotes).select(*BAR_COLUMNS, F.lit(0).cast("bigint").alias("_rank"))
    drops = drops.select(*BAR_COLUMNS, (F.col(seq) + 1).cast("bigint").alias("_rank"))
    others = [c for c in BAR_COLUMNS if c not in ("symbol", "trade_date")]
    return (
        bars.unionByName(drops)
        .groupBy("symbol", "trade_date")
        .agg(*[F.max_by(c, "_rank").alias(c) for c in others])
        .select(*BAR_COLUMNS)
    )

