"""Structured Streaming jobs over folders of Parquet files that arrive over time.

Every job keeps its progress in a checkpoint folder, so a stopped job restarts where it
left off. Output is exactly-once by construction:

- append-only results go to the Parquet file sink, whose commit log skips a batch
  that was already written;
- other results are written by ``foreachBatch`` into a new folder
  ``<table>/batch=<id>/attempt=<unique>``; a batch that runs again after a failure
  writes the same rows into another attempt, and readers keep one attempt per batch.
  Nothing is ever deleted or overwritten, and a write is only visible once committed.

Running counts use Spark's state store in update mode: each batch writes only the
keys it changed, with their new totals, and readers take each key's row from the
latest batch (``read_latest``). Dividend levels are state of their own kind, kept per symbol. No watermark is set, because no line may be dropped
as late; state therefore grows with the number of distinct keys.
"""

from __future__ import annotations

import uuid

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from harrow.functions.market import row_key
from harrow.operators import ingest, logs, terms, text
from harrow.session import settings
from harrow.sources import keyed
from harrow.streaming.state import ROCKSDB, SERIES_SCHEMA, DividendLevels


def file_stream(spark: SparkSession, folder: str, schema: str, max_files: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files as they appear in ``folder``, oldest file first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def _start(stream: DataFrame, checkpoint: str, once: bool, state_partitions: int | None = None, **sink) -> StreamingQuery:
    """Start ``stream`` with its checkpoint; ``state_partitions`` sets how many state-store
    partitions a new aggregating query gets (kept in its checkpoint for later restarts)."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    spark = stream.sparkSession
    before = spark.conf.get("spark.sql.shuffle.partitions")
    if state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        if "batch" in sink:
            return writer.foreachBatch(sink["batch"]).outputMode(sink.get("mode", "append")).start()
        return writer.format("parquet").option("compression", sink.get("codec", "snappy")).start(sink["path"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def batch_path(path: str, batch_id: int) -> str:
    """A new folder for one attempt at writing batch ``batch_id`` under ``path``."""
    return f"{path}/batch={batch_id}/attempt=a{uuid.uuid4().hex[:16]}"


def batch_writer(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each batch to its own new attempt folder."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.format(fmt).save(batch_path(path, batch_id))

    return write


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows written per batch, with their ``batch`` number, one finished attempt per batch.

    Finished attempts of one batch hold the same rows (a batch reruns on the same input and
    state), so the first in name order stands for the batch. An attempt counts as finished
    when the marker that Spark writes at the end of a committed write is there; a half-written
    one is never read. Tables whose batches are partitioned further need their ``schema``:
    a batch without rows has no file that tells it.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/batch=*/attempt=*/_SUCCESS")
    done = folder.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folder) or []
    first: dict[str, str] = {}
    for attempt in sorted(status.getPath().getParent().toString() for status in done):
        first.setdefault(attempt.rpartition("/")[0], attempt)
    if schema is None:
        return spark.read.option("basePath", path).parquet(*first.values()).drop("attempt")
    if not first:
        return spark.createDataFrame([], f"{schema}, batch int")
    return spark.read.schema(f"{schema}, batch int").option("basePath", path).parquet(*first.values()).drop("attempt")


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the values from the latest batch that wrote the key (update-mode outputs)."""
    rows = read_batches(spark, path)
    return rows.groupBy(*keys).agg(*[F.max_by(v, "batch").alias(v) for v in values])


# ---------------------------------------------------------------------------------
# Price drops

LINE_SCHEMA = "line_id bigint, file_name string, line string"


def ingest_price_drops(spark: SparkSession, source: str, out: str, checkpoint: str,
                       once: bool = True) -> StreamingQuery:
    """Type and validate CSV drop lines as they arrive, parsing each batch once.

    Each batch writes its lines by kind under ``out/batch=<id>/attempt=<unique>``: the
    ``kind=valid`` rows are the price table (``read_price_table``) and the ``kind=invalid``
    rows the quarantine (``read_quarantine``).
    """

    def apply(df: DataFrame, batch_id: int) -> None:
        ingest.write_checked_lines(df, batch_path(out, batch_id))

    return _start(file_stream(spark, source, LINE_SCHEMA), checkpoint, once, batch=apply)


def read_price_table(spark: SparkSession, out: str) -> DataFrame:
    """Typed bars of every valid line ingested so far."""
    rows = read_batches(spark, out, ingest.STORED_LINE_SCHEMA)
    return rows.where(F.col("kind") == "valid").select(*ingest.BAR_COLUMNS)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Rejected lines ingested so far, with their reason."""
    rows = read_batches(spark, out, ingest.STORED_LINE_SCHEMA)
    return rows.where(F.col("kind") == "invalid").select("line_id", "file_name", "line", "reason")


# ---------------------------------------------------------------------------------
# Logs

LOG_SCHEMA = "log_id bigint, host string, file_name string, line string"


def search_logs(spark: SparkSession, source: str, out: str, checkpoint: str, needle: str = "disk",
                once: bool = True) -> StreamingQuery:
    """Append every matching (log_id, day, level, line) to compressed Parquet as lines arrive."""
    found = logs.log_search(file_stream(spark, source, LOG_SCHEMA), needle)
    return _start(found, checkpoint, once, path=out, codec="snappy")


def count_log_levels(spark: SparkSession, source: str, table: str, checkpoint: str, once: bool = True,
                     state_partitions: int | None = None) -> StreamingQuery:
    """Running (day, level, n); each batch writes the keys it changed."""
    counts = logs.level_counts(file_stream(spark, source, LOG_SCHEMA))
    return _start(counts, checkpoint, once, state_partitions, batch=batch_writer(table), mode="update")


def count_error_windows(spark: SparkSession, source: str, table: str, checkpoint: str, minutes: int = 10,
                        once: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Running (host, window_start, errors) over event-time windows; late lines still count."""
    counts = logs.error_windows(file_stream(spark, source, LOG_SCHEMA), minutes)
    return _start(counts, checkpoint, once, state_partitions, batch=batch_writer(table), mode="update")


# ---------------------------------------------------------------------------------
# Text

PROSE_SCHEMA = "line_id bigint, file_name string, line string"
MAIL_SCHEMA = "file_id bigint, filename string, contents binary"


def count_words(spark: SparkSession, source: str, table: str, checkpoint: str, once: bool = True,
                state_partitions: int | None = None) -> StreamingQuery:
    """Running (word, n) over arriving text lines."""
    counts = text.word_count(file_stream(spark, source, PROSE_SCHEMA), "collapse")
    return _start(counts, checkpoint, once, state_partitions, batch=batch_writer(table), mode="update")


def count_mail_terms(spark: SparkSession, source: str, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """(term, filename, n) for mail files as they arrive.

    A file arrives whole in one batch, so its counts are final in that batch and no
    streaming state is kept: each batch is counted on its own.
    """

    def apply(df: DataFrame, batch_id: int) -> None:
        terms.term_counts(df).write.parquet(batch_path(table, batch_id))

    return _start(file_stream(spark, source, MAIL_SCHEMA), checkpoint, once, batch=apply)


# ---------------------------------------------------------------------------------
# Keyed prices and dividends

QUOTE_SCHEMA = (
    "exchange string, symbol string, trade_date date, open double, high double, low double, close double, "
    "volume bigint, adj_close double, loaded_at timestamp_ntz"
)
KEYED_CELLS = ("high", "low", "close", "vol")


def upsert_quotes(spark: SparkSession, source: str, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Merge arriving price rows into the keyed price table; a re-applied batch changes nothing."""

    def apply(df: DataFrame, batch_id: int) -> None:
        puts = df.select(
            row_key("trade_date", "symbol").alias("row_key"), "loaded_at", "high", "low", "close",
            F.col("volume").cast("double").alias("vol"),
        )
        keyed.upsert_keyed(puts, table, "row_key", "loaded_at", KEYED_CELLS)

    return _start(file_stream(spark, source, QUOTE_SCHEMA), checkpoint, once, batch=apply)


PAYOUT_SCHEMA = "pay_id bigint, exchange string, symbol string, ex_date date, dividend double, recorded_at timestamp_ntz"

def track_dividend_changes(spark: SparkSession, source: str, out: str, checkpoint: str, once: bool = True,
                           state_partitions: int | None = None) -> StreamingQuery:
    """Report the dividend changes of the symbols that each batch touches.

    Spark's state store keeps every symbol's latest dividend per day, so a batch reads its own
    rows and the state of their symbols only. A restatement or a late day can change earlier
    reports; each touched symbol's whole series is therefore written anew to ``out``.
    """
    payouts = file_stream(spark, source, PAYOUT_SCHEMA).select("symbol", "ex_date", "pay_id", "dividend")
    series = payouts.groupBy("symbol").transformWithState(DividendLevels(), SERIES_SCHEMA, "Update", "None")
    with settings(spark, {"spark.sql.streaming.stateStore.providerClass": ROCKSDB}):
        return _start(series, checkpoint, once, state_partitions, batch=batch_writer(out), mode="update")


def read_dividend_changes(spark: SparkSession, out: str) -> DataFrame:
    """(symbol, ex_date, change): for each symbol, the series of the latest batch that touched it."""
    return read_latest(spark, out, ["symbol"], ["changes"]).select("symbol", F.inline("changes"))
