"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.session import remove_folder, scratch, settings

#: Spark then removes the shuffle files of a query when it ends, not when the driver next collects its garbage.
DROP_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

#: What ``stored`` has written in the innermost block of ``passing``.
_steps: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("steps", default=None)

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """The words of a text in order: its runs of characters other than ``SPACES``; NULL counts as empty."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[ \t-\r]+"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, also where ``body`` uses it inside lambdas."""
    return F.transform(F.array(value), body)[0]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared root and read it back.

    Later steps then agree on its rows, and a lost executor costs no recomputation of them.
    """
    spark: SparkSession = df.sparkSession
    path = scratch(spark, name)
    if (steps := _steps.get()) is not None:
        steps.append((spark, path))
    with settings(spark, DROP_SHUFFLES):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing() -> Iterator[list[tuple[SparkSession, str]]]:
    """Within the block, ``stored`` writes tables that are removed at its end; gives their sessions and folders."""
    own: list[tuple[SparkSession, str]] = []
    outer = _steps.set(own)
    try:
        yield own
    finally:
        _steps.reset(outer)
        for spark, path in own:
            remove_folder(spark, path)


def settled(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """``stored(make(), name)``, after which the tables that ``make`` stored on its way are removed.

    Nothing but the result may use those tables.
    """
    with passing() as own:
        result = stored(make(), name)
        last = own.pop()
    if (outer := _steps.get()) is not None:
        outer.append(last)
    return result


def spare(df: DataFrame, name: str) -> str:
    """``name``, prefixed with underscores until no column of ``df`` is called so (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
