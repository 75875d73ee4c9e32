"""Column expressions that classify and type raw CSV price lines.

A line is first cleaned of one trailing carriage return. It is then one of:

``header``   its first comma field equals the marker (``exchange`` by default)
``blank``    it is empty
``valid``    it has exactly 9 comma fields (double quotes honoured) with a
             yyyy-MM-dd date, five decimal prices and a whole-number volume
``invalid``  anything else; the reason names the first failed check
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harrow.functions.text import strip_cr

PRICE_FIELDS = ("exchange", "symbol", "date", "open", "high", "low", "close", "volume", "adj_close")
BAR_SCHEMA = (
    "exchange string, symbol string, trade_date date, open double, high double, low double, "
    "close double, volume bigint, adj_close double"
)

_COMMA_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_WHOLE = r"^[+-]?[0-9]+\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def first_field(line) -> Column:
    """Text before the first comma, or the whole line when it has none."""
    return F.substring_index(line, ",", 1)


def is_header(clean_line, marker: str = "exchange") -> Column:
    return first_field(clean_line) == F.lit(marker)


def _unquote(f: Column) -> Column:
    """A field wrapped in double quotes loses them; doubled quotes inside become one."""
    inner = F.regexp_extract(f, r'^"(.*)"\z', 1)
    return F.when(f.rlike(r'^".*"\z'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)


def parse_price_lines(lines: DataFrame, line_col: str = "line", marker: str = "exchange") -> DataFrame:
    """Add ``kind`` (header, blank, valid, invalid), ``reason`` and the typed bar columns.

    The typed columns are NULL unless the line is valid. Everything stays in JVM
    expressions, so the whole check runs inside one code-generated stage.
    """
    clean = strip_cr(F.col(line_col))
    # Telling commas apart takes longer the more follow each one; most lines have no quotes.
    split = F.when(F.contains(clean, F.lit('"')), F.split(clean, _COMMA_OUTSIDE_QUOTES, -1)).otherwise(F.split(clean, ",", -1))
    fields = F.transform(split, _unquote)
    f = [F.get(F.col("_f"), i) for i in range(9)]
    prices = [f[3], f[4], f[5], f[6], f[8]]
    bad_price = F.lit(False)
    for p in prices:
        bad_price = bad_price | ~p.rlike(_DECIMAL)
    parsed_date = F.try_to_date(f[2], "yyyy-MM-dd")
    reason = (
        F.when(F.size("_f") != 9, F.concat(F.lit("expected 9 fields, found "), F.size("_f").cast("string")))
        .when(~f[2].rlike(_DATE) | parsed_date.isNull(), F.lit("date is not yyyy-MM-dd"))
        .when(bad_price, F.lit("price is not a decimal number"))
        .when(~f[7].rlike(_WHOLE) | f[7].try_cast("bigint").isNull(), F.lit("volume is not a whole number"))
    )
    kind = (
        F.when(F.col("_clean") == F.lit(""), F.lit("blank"))
        .when(is_header(F.col("_clean"), marker), F.lit("header"))
        .when(F.col("_reason").isNull(), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )
    valid = F.col("kind") == F.lit("valid")
    typed = [
        F.when(valid, f[0]).alias("exchange"),
        F.when(valid, f[1]).alias("symbol"),
        F.when(valid, parsed_date).alias("trade_date"),
        *[F.when(valid, f[i].try_cast("double")).alias(PRICE_FIELDS[i]) for i in (3, 4, 5, 6)],
        F.when(valid, f[7].try_cast("bigint")).alias("volume"),
        F.when(valid, f[8].try_cast("double")).alias("adj_close"),
    ]
    return (
        lines.withColumn("_clean", clean)
        .withColumn("_f", fields)
        .withColumn("_reason", reason)
        .withColumn("kind", kind)
        .withColumn("reason", F.when(F.col("kind") == F.lit("invalid"), F.col("_reason")))
        .select(*lines.columns, "kind", "reason", *typed)
    )
