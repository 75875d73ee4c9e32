"""Column expressions for price bars."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_flow(high="high", low="low", close="close", volume="volume") -> Column:
    """Typical price times volume, in double precision; NULL when any input is NULL."""
    h, l, c, v = (_col(x).cast("double") for x in (high, low, close, volume))
    return (h + l + c) / F.lit(3.0) * v


# SQL body of the named function ``moneyflow``; it is inlined into the plan like any
# built-in expression, so calls from SQL stay inside whole-stage code generation.
MONEYFLOW_SQL_FUNCTION = (
    "CREATE OR REPLACE TEMPORARY FUNCTION moneyflow("
    "high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE) "
    "RETURNS DOUBLE RETURN (high + low + close) / 3 * volume"
)


def register_moneyflow(spark) -> None:
    """Register the SQL function ``moneyflow(high, low, close, volume)`` in the session."""
    spark.sql(MONEYFLOW_SQL_FUNCTION)


def row_key(date="trade_date", symbol="symbol") -> Column:
    """Row key: the date as yyyy-MM-dd immediately followed by the symbol."""
    return F.concat(F.date_format(_col(date), "yyyy-MM-dd"), _col(symbol))


def key_date(key="row_key") -> Column:
    """The date part of a row key."""
    return F.to_date(F.substring(_col(key), 1, 10), "yyyy-MM-dd")


def key_symbol(key="row_key") -> Column:
    """The symbol part of a row key."""
    return F.substring(_col(key), 11, 1 << 30)


def first_letter_shard(key, n: int, base: int = 0) -> Column:
    """(code point of the key's first character, spaces trimmed, minus base) mod n, non-negative."""
    return F.pmod(F.ascii(F.trim(_col(key))) - F.lit(base), F.lit(n)).cast("int")
