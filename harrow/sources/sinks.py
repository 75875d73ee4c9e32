"""Writers: delimited text, routed and sharded folders, compressed output.

Writers take an explicit save ``mode``; the default refuses to replace old output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def delimited_line(cols: Sequence[str | Column], sep: str = "\t") -> Column:
    """One text line of the columns joined by ``sep``; NULL renders as an empty field."""
    fields = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    return F.concat_ws(sep, *[F.coalesce(f, F.lit("")) for f in fields])


def write_delimited(df: DataFrame, path: str, sep: str = "\t", mode: str = "errorifexists",
                    compression: str | None = None) -> None:
    """Write every column of ``df`` as separated text lines."""
    writer = df.select(delimited_line(df.columns, sep).alias("value")).write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_routed(df: DataFrame, route: str, path: str, mode: str = "errorifexists", fmt: str = "parquet") -> None:
    """One pass writing each value of ``route`` to its own folder ``path/<route>=<value>``.

    A partitioned write opens a file only for the route values a task actually holds,
    so a route with no rows gets no folder and no task writes an empty file. The rows
    are not clustered by route first, which would send a whole route to one task.
    """
    df.write.mode(mode).partitionBy(route).format(fmt).save(path)


def write_sharded(df: DataFrame, shard: str, path: str, mode: str = "errorifexists", fmt: str = "parquet",
                  sort: Sequence[str] = (), one_file: bool = False) -> None:
    """One folder per shard value, optionally sorted inside; no empty files.

    With ``one_file`` each shard is gathered into a single task and file; use it only
    for small results (per-state summaries), since a shard then costs one task.
    """
    out = df.repartition(shard) if one_file else df
    if sort:
        out = out.sortWithinPartitions(shard, *sort)
    out.write.mode(mode).partitionBy(shard).format(fmt).save(path)


def write_compressed(df: DataFrame, path: str, codec: str = "snappy", fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write with the given compression codec."""
    df.write.mode(mode).format(fmt).option("compression", codec).save(path)
