"""Jobs over the load history of prices: what was corrected later, and which results that changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harrow.operators import series
from harrow.sources import sinks
from harrow.sources.files import read_table

BAR, FIRST_MOMENT = ["symbol", "trade_date"], dt.datetime(2024, 1, 1)


def loads_as_of(quotes: DataFrame, moment: dt.datetime) -> DataFrame:
    """The loads that were there at ``moment``, wall-clock time; bars resolved from them are the bars as they were then."""
    return quotes.where(_known(moment))


def _known(moment: dt.datetime) -> Column:
    return F.col("loaded_at") <= F.lit(moment.isoformat(" ")).cast("timestamp_ntz")


def value_changes(loads: DataFrame, value: str = "close", version: str = "loaded_at") -> DataFrame:
    """(symbol, trade_date, ``version``, old_``value``, new_``value``) for each load that changes a bar's value.

    Loads without the value say nothing about it. Of several loads with one version the
    largest value counts. Bars are compared each on their own, so no task holds a whole symbol.
    """
    known = loads.where(F.col(value).isNotNull()).groupBy(*BAR, version).agg(F.max(value).alias(f"new_{value}"))
    before = F.lag(f"new_{value}").over(Window.partitionBy(*BAR).orderBy(version))
    changes = known.withColumn(f"old_{value}", before).where(F.col(f"old_{value}") != F.col(f"new_{value}"))
    return changes.select(*BAR, version, f"old_{value}", f"new_{value}")


CLOSE_RESTATEMENTS_SQL = """
WITH loads AS (SELECT symbol, trade_date, loaded_at, max(close) AS close FROM quotes WHERE close IS NOT NULL GROUP BY ALL)
SELECT symbol, trade_date, loaded_at, old_close, close AS new_close
FROM (SELECT *, lag(close) OVER (PARTITION BY symbol, trade_date ORDER BY loaded_at) AS old_close FROM loads) WHERE old_close <> close"""


def close_restatements(spark: SparkSession, root: str) -> DataFrame:
    """(symbol, trade_date, loaded_at, old_close, new_close): every later correction of a published close."""
    return value_changes(read_table(spark, root, "quotes", [*BAR, "loaded_at", "close"]))


def run_close_restatements(spark: SparkSession, root: str, out: str, symbol: str | None = None, mode: str = "errorifexists") -> str:
    """Standalone job: write the columns of ``close_restatements`` as TAB-separated lines to ``out``."""
    sinks.write_delimited(series.filter_symbol(close_restatements(spark, root), symbol), out, "\t", mode)
    return out


_AVERAGES_SQL = """
  SELECT symbol, trade_date, avg(close) OVER w AS average FROM (
    SELECT symbol, trade_date, arg_max(close, (loaded_at, close)) AS close FROM quotes WHERE close IS NOT NULL {known} GROUP BY ALL)
  WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS 49 PRECEDING) QUALIFY count(*) OVER w = 50"""
RESTATED_AVERAGES_SQL = f"""
WITH old AS ({_AVERAGES_SQL.format(known="AND loaded_at <= TIMESTAMP '2024-01-01'")}), new AS ({_AVERAGES_SQL.format(known="")})
SELECT symbol, trade_date, old.average AS old_average, new.average AS new_average
FROM old JOIN new USING (symbol, trade_date) WHERE abs(new.average - old.average) > 1e-9 * abs(old.average)"""


def restated_averages(spark: SparkSession, root: str, moment: dt.datetime = FIRST_MOMENT, size: int = 50) -> DataFrame:
    """(symbol, trade_date, old_average, new_average): averages as of ``moment`` that later loads have changed.

    Only symbols with a later load can have changed, so only theirs are computed.
    """
    loads = read_table(spark, root, "quotes", [*BAR, "loaded_at", "close"]).where("close IS NOT NULL")
    loads = loads.join(loads.where(~_known(moment)).select("symbol").distinct(), "symbol", "left_semi")
    averages = lambda known, name: series.moving_average(series.current_bars(known, measures=("close",), carry=()), size, out=name)
    both = averages(loads_as_of(loads, moment), "old_average").join(averages(loads, "new_average"), BAR)
    return both.where(F.abs(F.col("new_average") - F.col("old_average")) > 1e-9 * F.abs("old_average")).select(*BAR, "old_average", "new_average")
