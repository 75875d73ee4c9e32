"""A document corpus packed into Avro container files, one record per file.

Packing reads many small files (or a table of them) and writes ``(filename, contents)``
records with deflate compression. The record count is counted during the write by an
observation and stored beside the records in ``_record_count``, so readers get the
document count without scanning the corpus. Spark skips folders starting with ``_``
when it reads the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from harrow.session import path_exists

# Avro ships with Spark but its short name "avro" needs the external module on the
# classpath; the file format class name is always accepted.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def pack_corpus(files: DataFrame, path: str, level: int = 5, mode: str = "errorifexists",
                name: str = "filename", contents: str = "contents") -> int:
    """Write ``(filename, contents)`` records as deflate Avro; return the record count."""
    spark = files.sparkSession
    level_key = "spark.sql.avro.deflate.level"
    before = spark.conf.get(level_key, None)
    spark.conf.set(level_key, str(level))
    obs = Observation("packed")
    records = files.select(F.col(name).alias("filename"), F.col(contents).cast("binary").alias("contents"))
    try:
        records.observe(obs, F.count(F.lit(1)).alias("records")).write.mode(mode).format(AVRO).option(
            "compression", "deflate"
        ).save(path)
    finally:
        if before is None:
            spark.conf.unset(level_key)
        else:
            spark.conf.set(level_key, before)
    count = int(obs.get["records"])
    sidecar_mode = "overwrite" if mode == "overwrite" else "errorifexists"
    spark.createDataFrame([(count,)], "documents bigint").coalesce(1).write.mode(sidecar_mode).json(f"{path}/_record_count")
    return count


def empty_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the zero-length files directly inside ``folder`` (hidden names skipped).

    File scans skip zero-length files, so these are listed from the folder's metadata,
    the same listing a file scan makes, and carried as names only.
    """
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    return [
        st.getPath().toString()
        for st in fs.listStatus(root)
        if st.isFile() and st.getLen() == 0 and not st.getPath().getName().startswith(("_", "."))
    ]


def pack_files(spark: SparkSession, folder: str, path: str, level: int = 5, mode: str = "errorifexists") -> int:
    """Pack every file directly inside ``folder`` (not sub-folders), empty ones included, into a corpus."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "false").load(folder)
    records = files.select(F.col("path").alias("filename"), F.col("content").alias("contents"))
    empty = empty_files(spark, folder)
    if empty:
        records = records.unionByName(spark.createDataFrame([(p, b"") for p in empty], "filename string, contents binary"))
    return pack_corpus(records, path, level, mode)


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """The corpus records ``(filename, contents)``."""
    return spark.read.format(AVRO).load(path)


def corpus_count(spark: SparkSession, path: str) -> DataFrame:
    """One row ``documents``: the stored record count, or a count of the records if none is stored."""
    if path_exists(spark, f"{path}/_record_count"):
        return spark.read.schema("documents bigint").json(f"{path}/_record_count")
    return read_corpus(spark, path).select(F.count(F.lit(1)).alias("documents"))
