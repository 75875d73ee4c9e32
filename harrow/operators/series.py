"""Operators over per-symbol daily series.

Raw price rows arrive as loads: a bar can be loaded late, restated by a later load
whose unchanged cells are NULL, or repeated. ``current_bars`` resolves them to one
row per (symbol, day): each measure takes its non-NULL value from the latest load
(ties: the largest value). Two hash aggregates do it, each combined map-side before
its shuffle: per (symbol, day, load time) to settle ties, then per (symbol, day). Both
shuffle on keys that include the day, so a symbol restated many times is spread over
many tasks. Windows then partition by symbol over the resolved bars; a symbol holds at
most one bar per trading day, so no window partition grows with the size of the data,
only with the length of the calendar. All windows of one job share that one exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harrow.functions.market import money_flow as money_flow_expr

BAR_MEASURES = ("open", "high", "low", "close", "volume", "adj_close")


def current_bars(
    quotes: DataFrame,
    key: Sequence[str] = ("symbol", "trade_date"),
    version: str = "loaded_at",
    measures: Sequence[str] = BAR_MEASURES,
    carry: Sequence[str] = ("exchange",),
) -> DataFrame:
    """One row per key; each measure is its non-NULL value from the latest version.

    Ties between rows of the same version go to the largest value. ``carry`` columns
    come from the latest version. The result is hash-partitioned on the full key, so a
    join on (symbol, day) needs no further exchange on this side.
    """
    key = list(key)
    cols = list(carry) + list(measures)
    per_version = quotes.groupBy(*key, version).agg(*[F.max(c).alias(c) for c in cols])
    return per_version.groupBy(*key).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(version))).alias(c) for c in cols]
    )


def series_window(key: str = "symbol", order: str = "trade_date") -> Window:
    return Window.partitionBy(key).orderBy(order)


def closing_prices(bars: DataFrame, key: str = "symbol", order: str = "trade_date", value: str = "close") -> DataFrame:
    """Narrow bars to (key, order, value) rows with a non-NULL value."""
    return bars.where(F.col(value).isNotNull()).select(key, order, value)


def filter_symbol(df: DataFrame, symbol: str | None, column: str = "symbol") -> DataFrame:
    """Exact, case-sensitive equality on a run-time parameter; ``None`` keeps all rows."""
    return df if symbol is None else df.where(F.col(column) == F.lit(symbol))


def moving_average(
    series: DataFrame, size: int = 50, key: str = "symbol", order: str = "trade_date",
    value: str = "close", out: str = "average",
) -> DataFrame:
    """Trailing mean over ``size`` rows of each series; only full windows are returned."""
    w = series_window(key, order)
    return (
        series.where(F.col(value).isNotNull())
        .select(
            key, order,
            F.avg(value).over(w.rowsBetween(1 - size, 0)).alias(out),
            F.row_number().over(w).alias("_n"),
        )
        .where(F.col("_n") >= size)
        .drop("_n")
    )


def on_balance_volume(
    series: DataFrame, key: str = "symbol", order: str = "trade_date",
    close: str = "close", volume: str = "volume", out: str = "obv",
) -> DataFrame:
    """Running total of volume, added on a higher close and subtracted on a lower one.

    The previous close starts at 0.0, so a positive first close adds its volume.
    """
    w = series_window(key, order)
    prev = F.lag(close, 1, 0.0).over(w)
    signed = (
        F.when(F.col(close) > prev, F.col(volume))
        .when(F.col(close) < prev, -F.col(volume))
        .otherwise(F.lit(0))
        .cast("bigint")
    )
    return (
        series.where(F.col(close).isNotNull() & F.col(volume).isNotNull())
        .withColumn("_signed", signed)
        .select(key, order, F.sum("_signed").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias(out))
    )


def signal_panel(bars: DataFrame, size: int = 50, key: str = "symbol", order: str = "trade_date") -> DataFrame:
    """Close, trailing average, on-balance volume and money flow per day, in one pass.

    The series is the days with a close and a volume. All three windows share one
    partitioning and ordering, so Spark evaluates them in one sort of each symbol.
    """
    w = series_window(key, order)
    prev = F.lag("close", 1, 0.0).over(w)
    signed = (
        F.when(F.col("close") > prev, F.col("volume"))
        .when(F.col("close") < prev, -F.col("volume"))
        .otherwise(F.lit(0))
        .cast("bigint")
    )
    return (
        bars.where(F.col("close").isNotNull() & F.col("volume").isNotNull())
        .select(
            key, order, "close", "high", "low", "volume",
            F.avg("close").over(w.rowsBetween(1 - size, 0)).alias("_avg"),
            F.row_number().over(w).alias("_n"),
            signed.alias("_signed"),
        )
        .select(
            key, order, "close",
            F.when(F.col("_n") >= size, F.col("_avg")).alias("average50"),
            F.sum("_signed").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("obv"),
            money_flow_expr().alias("money_flow"),
        )
    )


def peak_window(
    series: DataFrame, size: int = 4, key: str = "symbol", order: str = "trade_date", value: str = "close",
) -> DataFrame:
    """The day of the highest positive close and the next ``size - 1`` days; not a top-k.

    The earliest of equal peaks wins. When no close is above zero the window starts on
    the first day. A size of 0 or less means 1. Fewer rows come back near the end.
    """
    size = max(int(size), 1)
    w = series_window(key, order)
    whole = Window.partitionBy(key)
    numbered = series.where(F.col(value).isNotNull()).select(
        key, order, value, F.row_number().over(w).alias("_rn")
    )
    peak = F.max(F.when(F.col(value) > 0, F.col(value))).over(whole)
    anchor = F.coalesce(
        F.min(F.when(F.col(value) == F.col("_peak"), F.col("_rn"))).over(whole), F.lit(1)
    )
    return (
        numbered.withColumn("_peak", peak)
        .withColumn("_anchor", anchor)
        .where((F.col("_rn") >= F.col("_anchor")) & (F.col("_rn") < F.col("_anchor") + size))
        .select(key, (F.col("_rn") - F.col("_anchor") + 1).cast("int").alias("position"), order, value)
    )


def record_close(series: DataFrame, key: str = "symbol", order: str = "trade_date", value: str = "close") -> DataFrame:
    """Highest value per key (zero or negative allowed) and the earliest day it occurred."""
    highest_then_earliest = F.struct(-F.col(value), F.col(order))
    return (
        series.where(F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.max(value).alias(value), F.min_by(order, highest_then_earliest).alias(order))
    )


def money_flow(bars: DataFrame, key: str = "symbol", order: str = "trade_date") -> DataFrame:
    """Money flow per bar with high, low, close and volume all present."""
    present = F.col("high").isNotNull() & F.col("low").isNotNull() & F.col("close").isNotNull() & F.col("volume").isNotNull()
    return bars.where(present).select(key, order, money_flow_expr().alias("money_flow"))


def ordered_groups(
    df: DataFrame, key: str = "symbol", order: str = "trade_date", fields: Sequence[str] = ("close",), out: str = "bars",
) -> DataFrame:
    """One row per key with its rows as an array of structs sorted by ``order``.

    A group must fit in one task's memory; a daily series is bounded by the calendar.
    """
    return df.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(order, *fields))).alias(out))


# ---------------------------------------------------------------------------------
# Dividends


def latest_dividends(
    payouts: DataFrame, key: Sequence[str] = ("symbol", "ex_date"), seq: str = "pay_id", value: str = "dividend",
) -> DataFrame:
    """Per key, the non-NULL value of the row with the greatest sequence; keys with none are dropped."""
    return (
        payouts.groupBy(*key)
        .agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(seq))).alias(value))
        .where(F.col(value).isNotNull())
    )


def dividend_changes(
    dividends: DataFrame, eps: float = 1e-6, key: str = "symbol", order: str = "ex_date", value: str = "dividend",
    out: str = "change",
) -> DataFrame:
    """Changes from the last reported level; the level starts at 0.0 and moves only when reported.

    A day is reported when ``abs(value - level) > eps``. When every step between
    consecutive values is 0 or larger than ``eps`` the level always equals the previous
    value, so a ``lag`` window gives the answer. A symbol with any step in (0, eps]
    instead runs the exact recurrence: its values, sorted by day, are folded with
    ``aggregate`` in the JVM. Both paths share one exchange on ``key``.
    """
    w = series_window(key, order)
    stepped = (
        dividends.select(key, order, value)
        .withColumn("_step", F.col(value) - F.lag(value, 1, 0.0).over(w))
        .withColumn("_small", F.abs("_step") <= F.lit(eps))
        .withColumn("_drift", F.max((F.col("_step") != 0) & F.col("_small")).over(Window.partitionBy(key)))
    )
    simple = stepped.where(~F.col("_drift") & ~F.col("_small")).select(key, order, F.col("_step").alias(out))

    init = F.struct(
        F.lit(0.0).alias("level"),
        F.array().cast(f"array<struct<{order}:date,{out}:double>>").alias("rows"),
    )

    def fold(acc, x):
        diff = x[value] - acc["level"]
        return F.when(
            F.abs(diff) > F.lit(eps),
            F.struct(
                x[value].alias("level"),
                F.array_append(acc["rows"], F.struct(x[order].alias(order), diff.alias(out))).alias("rows"),
            ),
        ).otherwise(acc)

    drift = (
        stepped.where(F.col("_drift"))
        .groupBy(key)
        .agg(F.array_sort(F.collect_list(F.struct(order, value))).alias("_vals"))
        .select(key, F.inline(F.aggregate("_vals", init, fold)["rows"]))
    )
    return simple.unionByName(drift)


def total_return(closes: DataFrame, dividends: DataFrame, key: str = "symbol", order: str = "trade_date",
                 paid: str = "ex_date", close: str = "close", dividend: str = "dividend") -> DataFrame:
    """(key, order, total_return): growth of one unit invested on a series' first day, dividends reinvested.

    The series is the days with a value above 0. A dividend is paid on the first series day on
    or after its own day; several paid on one day add up. Those paid on the first day or after
    the last don't count. A payment multiplies the holding by ``1 + dividend / close``, so the
    return is the growth of the close times the product of these factors. Both inputs go into
    one window per series, with the dividends of a day ahead of its close.
    """
    days = closes.where(F.col(close) > 0).select(key, F.col(order).alias("_day"), F.col(close).cast("double").alias("_close"))
    paying = dividends.select(key, F.col(paid).alias("_day"), F.col(dividend).alias("_dividend"))
    events = days.unionByName(paying, allowMissingColumns=True)
    until = Window.partitionBy(key).orderBy("_day", F.col("_close").isNotNull())
    # Dividends and the close that follows them come after the same number of closes.
    counted = events.withColumn("_n", F.count("_close").over(until.rowsBetween(Window.unboundedPreceding, -1)))
    payment = F.coalesce(F.sum("_dividend").over(Window.partitionBy(key, "_n")), F.lit(0.0))
    series = counted.withColumn("_factor", F.when(F.col("_n") > 0, 1 + payment / F.col("_close")).otherwise(1.0)).where("_close IS NOT NULL")
    so_far = Window.partitionBy(key).orderBy("_n").rowsBetween(Window.unboundedPreceding, 0)
    growth = F.col("_close") / F.first("_close").over(so_far) * F.product("_factor").over(so_far)
    return series.select(key, F.col("_day").alias(order), growth.alias("total_return"))
