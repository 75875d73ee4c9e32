"""Binary key/value files (Hadoop SequenceFile) with text keys and double values.

SequenceFiles are only reachable through the RDD API, so this is the one place where
rows cross into Python: each partition streams its rows through a pickled map. It
stays partitioned end to end; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TEXT = "org.apache.hadoop.io.Text"
DOUBLE = "org.apache.hadoop.io.DoubleWritable"
SEQUENCE_OUTPUT = "org.apache.hadoop.mapred.SequenceFileOutputFormat"


def write_sequence_file(df: DataFrame, path: str, key: str = "key", value: str = "value") -> None:
    """Write ``(key string, value double)`` rows as Text/DoubleWritable records; no rows give an empty dataset."""
    pairs = df.select(key, value).rdd.map(lambda r: (r[0], float(r[1])))
    pairs.saveAsHadoopFile(path, SEQUENCE_OUTPUT, keyClass=TEXT, valueClass=DOUBLE)


def read_sequence_file(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """Read Text/DoubleWritable records back as ``(key string, value double)``."""
    rdd = spark.sparkContext.sequenceFile(path, TEXT, DOUBLE)
    return spark.createDataFrame(rdd, f"{key} string, {value} double")
