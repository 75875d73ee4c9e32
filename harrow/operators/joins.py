"""Equi-joins between price series and dividends, and multi-source cogroups.

No join here forces a broadcast. The dividend side grows with the data, so the
plan leaves the choice to Spark: a side whose measured size at run time is under
``spark.sql.adaptive.autoBroadcastJoinThreshold`` is broadcast by adaptive execution,
anything larger runs as a sort-merge join, with skewed partitions split.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harrow.operators.series import filter_symbol


def dividend_price_join(closes: DataFrame, dividends: DataFrame, symbol: str | None = None) -> DataFrame:
    """(symbol, trade_date, dividend, close) for each dividend day that has a close."""
    closes = filter_symbol(closes, symbol)
    dividends = filter_symbol(dividends, symbol).select("symbol", F.col("ex_date").alias("trade_date"), "dividend")
    return closes.join(dividends, ["symbol", "trade_date"]).select("symbol", "trade_date", "dividend", "close")


def dividend_day_closes(closes: DataFrame, payouts: DataFrame, symbol: str | None = None) -> DataFrame:
    """Closes on days that have at least one payout row; each bar once (left semi join)."""
    keys = filter_symbol(payouts, symbol).select("symbol", F.col("ex_date").alias("trade_date"))
    return filter_symbol(closes, symbol).join(keys, ["symbol", "trade_date"], "left_semi")


def changes_with_close(changes: DataFrame, closes: DataFrame) -> DataFrame:
    """Each reported change with the close of its day, NULL when there is none."""
    day_close = closes.select("symbol", F.col("trade_date").alias("ex_date"), "close")
    return changes.join(day_close, ["symbol", "ex_date"], "left").select("symbol", "ex_date", "change", "close")


def union_sources(sources: Mapping[str, DataFrame], tag: str = "source") -> DataFrame:
    """Bag union of inputs with the same columns, each row tagged with its source name."""
    tagged = [df.select(F.lit(name).alias(tag), *df.columns) for name, df in sources.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def cogroup(sources: Mapping[str, DataFrame], key: str = "id", value: str = "value") -> DataFrame:
    """One row per key found in any source, with the sorted non-NULL values of each source.

    A key on one side only gets an empty array for the other. Rows are tagged and
    unioned, then grouped once, so there is no cross product of values.
    """
    union = union_sources({n: df.select(key, F.col(value).alias("value")) for n, df in sources.items()}, "_src")
    return union.groupBy(key).agg(
        *[
            F.sort_array(F.collect_list(F.when(F.col("_src") == F.lit(n), F.col("value")))).alias(n)
            for n in sources
        ]
    )
