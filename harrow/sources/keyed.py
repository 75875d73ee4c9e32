"""Keyed tables: rows of cells under a row key, the newest version of each cell wins.

A keyed table is a folder of Parquet rows ``(row_key, version, <cells>)``, one folder per
hash bucket of the row key. A put is a row; its NULL cells are not written, so a later
sparse put leaves the other cells as they were. Reading a row key takes, for each cell, the
value of its latest version (ties: the largest value), and reads no other cell's column. A
row key whose cells are all NULL is still a row.

``upsert_keyed`` reads only the buckets that its puts fall into, and appends only puts with
a cell that beats the stored one. Loading the same puts again therefore appends nothing and
leaves the table unchanged, which also makes a re-run streaming batch harmless.
``compact_keyed`` writes the newest cells to a new folder.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from harrow.session import KEEP_COUNTERS, path_exists, settings

#: Hash buckets of a new table, for a few GB; a large one should have as many as make a bucket about that size.
#: A table keeps its number, which the names of its folders tell: ``of16=0`` and so on.
BUCKETS = 16


def _newest(puts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per row key: its latest ``version``, and for each cell its newest value and ``_at_<cell>``, the version of that.

    Both aggregates combine map-side before their shuffle, so a row key put many times is
    reduced in every task before it moves.
    """
    per_version = puts.groupBy("row_key", "version").agg(*(F.max(c).alias(c) for c in columns))
    written = lambda c: F.when(F.col(c).isNotNull(), F.col("version"))
    return per_version.groupBy("row_key").agg(
        F.max("version").alias("version"),
        *(F.max_by(c, written(c)).alias(c) for c in columns),
        *(F.max(written(c)).alias(f"_at_{c}") for c in columns),
    )


def _as_puts(newest: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The fewest puts that give the same newest cells: one for each version that some cell has."""
    versions = F.array_distinct(F.array_compact(F.array(*(f"_at_{c}" for c in columns))))
    each = newest.withColumn("_version", F.explode(F.when(F.size(versions) > 0, versions).otherwise(F.array("version"))))
    return each.select("row_key", F.col("_version").alias("version"), *(F.when(F.col(f"_at_{c}") == F.col("_version"), F.col(c)).alias(c) for c in columns))


def _buckets(spark: SparkSession, path: str) -> int | None:
    """The number of buckets of the table at ``path``; None if it has no rows yet."""
    if not path_exists(spark, path):
        return None
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    names = (status.getPath().getName() for status in folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder))
    return next((int(m[1]) for name in names if (m := re.match(r"of([0-9]+)=", name))), None)


def _read(spark: SparkSession, path: str, columns: Sequence[str], buckets: int | None) -> DataFrame:
    """The stored puts; a cell that no put has written is NULL."""
    cells = "".join(f", {c} double" for c in columns)
    return spark.read.schema(f"row_key string, version timestamp_ntz{cells}, of{buckets or BUCKETS} int").parquet(path)


def _append(puts: DataFrame, path: str, buckets: int) -> int:
    """Add ``puts`` to the table, one file for each bucket they fall into; return their number."""
    name, appended = f"of{buckets}", Observation("puts_appended")
    rows = puts.withColumn(name, _bucket(buckets)).observe(appended, F.count(F.lit(1)).alias("n"))
    with settings(puts.sparkSession, KEEP_COUNTERS):
        rows.repartition(name).sortWithinPartitions(name, "row_key").write.mode("append").partitionBy(name).parquet(path)
    return int(appended.get["n"])


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("row_key"), F.lit(buckets)).cast("int")


def unstored(incoming: DataFrame, stored: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The puts of ``incoming`` with a cell that beats the one in ``stored``, or with a new row key."""
    stored = _newest(stored, columns)
    known = stored.select("row_key", *(F.struct(F.col(f"_at_{c}").alias("version"), F.col(c).alias("value")).alias(f"_old_{c}") for c in columns))
    beats = F.lit(False)
    for c in columns:
        put, old = F.struct(F.col("version"), F.col(c).alias("value")), F.col(f"_old_{c}")
        beats = beats | (F.col(c).isNotNull() & (old["version"].isNull() | (put > old)))
    joined = incoming.join(known.withColumn("_known", F.lit(True)), "row_key", "left")
    return joined.where(F.col("_known").isNull() | beats).select("row_key", "version", *columns)


def upsert_keyed(puts: DataFrame, path: str, key: str, version: str, columns: Sequence[str], buckets: int = BUCKETS) -> int:
    """Apply a batch of puts to the keyed table at ``path``; return the number of puts appended.

    ``buckets`` counts for a new table only.
    """
    spark = puts.sparkSession
    cells = [F.col(c).cast("double").alias(c) for c in columns]
    rows = puts.select(F.col(key).alias("row_key"), F.col(version).cast("timestamp_ntz").alias("version"), *cells)
    existing = _buckets(spark, path)
    if existing:
        # The list of touched buckets is short; with it Spark reads their folders only.
        touched = [r[0] for r in rows.select(_bucket(existing)).distinct().collect()]
        stored = _read(spark, path, columns, existing).where(F.col(f"of{existing}").isin(touched))
        rows = unstored(rows, stored, columns)
    return _append(rows, path, existing or buckets)


def scan_keyed(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """One row per row key with the newest value of each chosen column (NULL if never written)."""
    return _newest(_read(spark, path, columns, _buckets(spark, path)), columns).select("row_key", *columns)


def compact_keyed(spark: SparkSession, path: str, dest: str, columns: Sequence[str], buckets: int = BUCKETS) -> None:
    """Write only the newest cells of ``path`` to a new table at ``dest``, which may have another number of buckets."""
    if path_exists(spark, dest):
        raise FileExistsError(dest)
    _append(_as_puts(_newest(_read(spark, path, columns, _buckets(spark, path)), columns), columns), dest, buckets)
