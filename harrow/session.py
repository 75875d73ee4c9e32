"""Where jobs keep the data they write.

Jobs that write output, cut lineage or keep streaming progress need a folder that
every executor can reach. That folder is the one the session names in
``spark.checkpoint.dir``. Only a local session with no such setting gets a fresh
folder of its own; a cluster session without it is an error, because a
machine-local folder would lose data when an executor goes away.
"""

from __future__ import annotations

import tempfile
import uuid

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``, setting the checkpoint dir."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="harrow-")
        spark.conf.set("spark.checkpoint.dir", root)
        sc.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by every executor")


def scratch(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root, one per call."""
    return f"{shared_root(spark)}/harrow/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``scratch`` named and this run wrote, on whatever file system it is."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark._jsc.hadoopConfiguration()).delete(p, True)


#: Spark drops the counters of a stage along with the stage when it finds it empty; with this setting it looks for none.
KEEP_COUNTERS = {
    "spark.sql.adaptive.optimizer.excludedRules": "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Session settings that hold within the block; the previous ones come back afterwards."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def spread(df):
    """Spread rows over all cores when the scan yields fewer partitions than that.

    A CPU-heavy per-row step (term extraction over whole documents) runs one task per
    input partition; a small input stored in one row group would run on one core. On a
    large input the scan already has at least as many partitions and this does nothing.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return the reloaded frame.

    Used where a plan reads the same intermediate twice and both reads must agree,
    even if executors are lost and tasks rerun.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
