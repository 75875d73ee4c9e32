"""Tables stored in the same ranges of a key, by boundaries saved from one of them.

Boundaries are taken from one table and saved. Any table written by them has its rows of a
range in one folder, sorted, so tables that share a key line up range by range: a later job
reads the matching folders of both and needs no other rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.operators.layout import split_points


def save_bounds(df: DataFrame, key: str, path: str, ranges: int = 5, mode: str = "errorifexists") -> None:
    """Save at ``path`` the keys that split ``df`` into ``ranges`` ranges of similar size.

    A bound (i, bound) starts range i + 1. Where a frequent key would start several ranges,
    the ranges after the first of them stay empty.
    """
    split_points(df, key, ranges).write.mode(mode).parquet(path)


def load_bounds(spark: SparkSession, path: str) -> list[tuple[int, object]]:
    """The saved (i, bound) in order; there are fewer than ranges, so they fit on the driver."""
    return sorted((r["i"], r["bound"]) for r in spark.read.parquet(path).collect())


def range_of(key: str, bounds: Sequence[tuple[int, object]], below: int = 1) -> Column:
    """The range, from 1 on, that a key falls into: a binary search over the bounds, written as nested conditions.

    ``below`` is the range of keys smaller than all bounds. A NULL key falls into that of the largest.
    """
    if not bounds:
        return F.lit(below)
    middle = len(bounds) // 2
    i, bound = bounds[middle]
    return F.when(F.col(key) < F.lit(bound), range_of(key, bounds[:middle], below)).otherwise(range_of(key, bounds[middle + 1 :], i + 1))


def write_ranges(df: DataFrame, key: str, bounds: Sequence[tuple[int, object]], path: str, sort: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Write ``df`` to one folder ``range=<n>`` for each range that it has rows in, one file each, sorted by ``key`` and ``sort``.

    A range is one task's work; take as many ranges as keep that small.
    """
    placed = df.withColumn("range", range_of(key, bounds)).repartition("range").sortWithinPartitions("range", key, *sort)
    placed.write.mode(mode).partitionBy("range").parquet(path)


def read_ranges(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a table written by ranges, with their ``range``; a filter on it reads those folders only."""
    return spark.read.schema(f"{schema}, range int").parquet(path)
