"""Operators over daemon log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harrow.functions.logs import stamp_day, stamp_level, stamp_millis, stamp_time


def log_search(lines: DataFrame, needle: str = "disk", line: str = "line", keep: tuple[str, ...] = ("log_id",)) -> DataFrame:
    """One row per space-separated token containing ``needle``: day (token 0), level (token 2), line.

    Empty tokens are kept, so the level is NULL only when the line has fewer than
    three tokens. A line with two matching tokens appears twice. A needle holding a
    space cannot be inside a token and matches nothing.
    """
    if " " in needle:
        return lines.where(F.lit(False)).select(*keep, F.lit(None).cast("string").alias("day"),
                                                 F.lit(None).cast("string").alias("level"), line)
    tokens = F.split(F.col(line), " ", -1)
    hits = lines.where(F.col(line).contains(needle))
    return hits.select(
        *keep,
        F.get(tokens, 0).alias("day"),
        F.get(tokens, 2).alias("level"),
        line,
        F.explode(F.filter(tokens, lambda t: t.contains(needle))).alias("_tok"),
    ).drop("_tok")


def stamped(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Stamped lines only, with ``day`` and ``level`` columns."""
    return lines.select(*keep, stamp_day(F.col(line)).alias("day"), stamp_level(F.col(line)).alias("level")).where(
        F.col("day").isNotNull()
    )


def level_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """(day, level, n): stamped lines per day and level."""
    return stamped(lines, line).groupBy("day", "level").agg(F.count(F.lit(1)).alias("n"))


def error_host_days(lines: DataFrame, line: str = "line", host: str = "host", levels=("ERROR", "FATAL")) -> DataFrame:
    """(host, day, errors): stamped lines of the given levels per host and day.

    A host holding a large share of all lines costs one partial count per task,
    because the count is combined map-side before the shuffle.
    """
    return (
        stamped(lines, line, keep=(host,))
        .where(F.col("level").isin(*levels))
        .groupBy(host, "day")
        .agg(F.count(F.lit(1)).alias("errors"))
    )


def error_windows(lines: DataFrame, minutes: int = 10, line: str = "line", host: str = "host",
                  levels=("ERROR", "FATAL")) -> DataFrame:
    """(host, window_start, errors) over event-time windows aligned to whole ``minutes``.

    A stamp whose date or time is not a real calendar instant has no event time and is
    left out rather than counted in a NULL window.
    """
    events = lines.select(host, stamp_time(F.col(line)).alias("event_time"), stamp_level(F.col(line)).alias("level"))
    return (
        events.where(F.col("level").isin(*levels) & F.col("event_time").isNotNull())
        .groupBy(host, F.window("event_time", f"{minutes} minutes").alias("w"))
        .agg(F.count(F.lit(1)).alias("errors"))
        .select(host, F.col("w.start").cast("timestamp_ntz").alias("window_start"), "errors")
    )


def host_silences(lines: DataFrame, minutes: int = 60, line: str = "line", host: str = "host") -> DataFrame:
    """(host, silent_from, silent_until): neighbouring stamp times of a host more than ``minutes`` apart.

    Two lines within the same stretch of ``minutes`` are never that far apart, so only the
    first and last time of each stretch can border a silence. These are found map-side.
    What is compared per host then grows with the calendar, however many lines it writes.
    """
    length = minutes * 60_000
    times = lines.select(host, stamp_millis(F.col(line)).alias("at")).where("at IS NOT NULL")
    stretches = times.groupBy(host, F.floor(F.col("at") / length).alias("stretch")).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    before = F.lag("last").over(Window.partitionBy(host).orderBy("stretch"))
    instant = lambda at: F.timestamp_add("MILLISECOND", F.col(at), F.lit("1970-01-01").cast("timestamp_ntz"))
    gaps = stretches.select(host, before.alias("before"), "first").where(F.col("first") - F.col("before") > length)
    return gaps.select(host, instant("before").alias("silent_from"), instant("first").alias("silent_until"))
