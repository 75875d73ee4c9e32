"""The daily run from raw price drops to signals, recomputing only the symbols that a drop touches.

A signal folder holds

``bars``        every bar ever loaded, in hash buckets of the symbol, with its ``rank``: the
                bars known at the start have rank 0, those of drop lines follow in line order
``signals``     one folder per run, with the signals of the symbols it touched
``drops``       one folder per run, with the drop lines by kind; the invalid ones are the quarantine

Nothing is ever rewritten: of several bars for a day the highest rank counts, and of several
signals for a symbol the latest run. Applying a drop again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.operators import ingest, series
from harrow.session import scratch
from harrow.sources import sinks
from harrow.sources.files import read_table
from harrow.streaming.jobs import batch_path, read_batches

MEASURES = ("high", "low", "close", "volume")
BAR_LOG_SCHEMA = "symbol string, trade_date date, high double, low double, close double, volume bigint, rank bigint, bucket int"
SIGNALS = ("trade_date", "close", "average50", "obv", "money_flow")
#: Folders that the symbols' bars are spread over. A run reads those of the symbols it touches.
BUCKETS = 32


def _bucket() -> Column:
    return F.pmod(F.xxhash64("symbol"), F.lit(BUCKETS)).cast("int")


def _log_bars(bars: DataFrame, rank: Column, path: str) -> None:
    rows = bars.select("symbol", "trade_date", *MEASURES, rank.cast("bigint").alias("rank"), _bucket().alias("bucket"))
    rows.repartition("bucket").sortWithinPartitions("bucket", "symbol").write.mode("append").partitionBy("bucket").parquet(f"{path}/bars")


def latest_signals(bars: DataFrame) -> DataFrame:
    """(symbol, trade_date, close, average50, obv, money_flow) of each symbol's last day with a close and a volume."""
    last = series.signal_panel(bars).groupBy("symbol").agg(F.max(F.struct(*SIGNALS)).alias("last"))
    return last.select("symbol", "last.*")


def touched_bars(spark: SparkSession, path: str, symbols: DataFrame) -> DataFrame:
    """The current bars of ``symbols``, read from their buckets only.

    The list of buckets, at most ``BUCKETS`` numbers, is brought to the driver for that.
    """
    buckets = [r[0] for r in symbols.select(_bucket()).distinct().collect()]
    logged = spark.read.schema(BAR_LOG_SCHEMA).parquet(f"{path}/bars").where(F.col("bucket").isin(buckets))
    return logged.join(symbols, "symbol", "left_semi").groupBy("symbol", "trade_date").agg(*(F.max_by(c, "rank").alias(c) for c in MEASURES))


def start_signals(quotes: DataFrame, path: str) -> None:
    """Make a signal folder at ``path`` from all price loads so far."""
    _log_bars(series.current_bars(quotes, measures=MEASURES, carry=()), F.lit(0), path)
    bars = quotes.sparkSession.read.schema(BAR_LOG_SCHEMA).parquet(f"{path}/bars")
    latest_signals(bars).write.parquet(batch_path(f"{path}/signals", 0))


def apply_drops(lines: DataFrame, path: str, run: int) -> None:
    """Check the price lines of a drop, add the valid ones to the bars, and renew the signals of their symbols.

    ``run`` counts the drops from 1. A valid line replaces the whole bar of its day, and the
    greatest ``line_id`` wins; header and blank lines are set aside.
    """
    spark = lines.sparkSession
    valid, _ = ingest.store_checked_lines(lines, batch_path(f"{path}/drops", run))
    _log_bars(valid, F.col("line_id") + 1, path)
    symbols = valid.select("symbol").distinct()
    latest_signals(touched_bars(spark, path, symbols)).write.parquet(batch_path(f"{path}/signals", run))


def read_signals(spark: SparkSession, path: str) -> DataFrame:
    """The current signals of all symbols."""
    rows = read_batches(spark, f"{path}/signals")
    return rows.groupBy("symbol").agg(F.max_by(F.struct(*SIGNALS), "batch").alias("s")).select("symbol", "s.*")


def read_rejected_lines(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine: all drop lines that were not valid, with the reason."""
    rows = read_batches(spark, f"{path}/drops", ingest.STORED_LINE_SCHEMA)
    return rows.where(F.col("kind") == "invalid").select("line_id", "file_name", "line", "reason")


def signals_after_drops(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's latest close, 50-day average, on-balance volume and money flow once its price drops are in."""
    path = scratch(spark, "signals")
    start_signals(read_table(spark, root, "quotes", ["symbol", "trade_date", *MEASURES, "loaded_at"]), path)
    apply_drops(read_table(spark, root, "quote_lines", ["line_id", "file_name", "line"]), path, 1)
    return read_signals(spark, path)


def run_signals_after_drops(spark: SparkSession, root: str, out: str, mode: str = "errorifexists") -> str:
    """Standalone job: write the columns of ``signals_after_drops`` as TAB-separated lines to ``out``."""
    sinks.write_delimited(signals_after_drops(spark, root), out, "\t", mode)
    return out
