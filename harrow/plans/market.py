"""Market-series jobs over the ``quotes`` and ``payouts`` tables of a folder.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame. Jobs whose
result is a written file write it to a fresh folder under the session's shared
checkpoint folder and return the result read back from there. The ``*_SQL`` constants
state the same results in plain SQL over tables registered under their own names; the
tests run them in DuckDB and compare.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.functions.market import first_letter_shard, key_date, key_symbol, register_moneyflow, row_key
from harrow.operators import bloom, joins, layout, series
from harrow.session import scratch
from harrow.sources import keyed, sinks
from harrow.sources.exchange import read_sequence_file, write_sequence_file
from harrow.sources.files import read_delimited, read_table
from harrow.sources.ranges import load_bounds, read_ranges, save_bounds, write_ranges

# ---------------------------------------------------------------------------------
# SQL building blocks: the same results stated in plain SQL

CURRENT_BARS_SQL = """
per_version AS (
  SELECT symbol, trade_date, loaded_at, max(exchange) AS exchange, max(open) AS open, max(high) AS high,
         max(low) AS low, max(close) AS close, max(volume) AS volume, max(adj_close) AS adj_close
  FROM quotes GROUP BY symbol, trade_date, loaded_at
), bars AS (
  SELECT symbol, trade_date,
         arg_max(exchange, loaded_at) FILTER (WHERE exchange IS NOT NULL) AS exchange,
         arg_max(open, loaded_at) FILTER (WHERE open IS NOT NULL) AS open,
         arg_max(high, loaded_at) FILTER (WHERE high IS NOT NULL) AS high,
         arg_max(low, loaded_at) FILTER (WHERE low IS NOT NULL) AS low,
         arg_max(close, loaded_at) FILTER (WHERE close IS NOT NULL) AS close,
         arg_max(volume, loaded_at) FILTER (WHERE volume IS NOT NULL) AS volume,
         arg_max(adj_close, loaded_at) FILTER (WHERE adj_close IS NOT NULL) AS adj_close
  FROM per_version GROUP BY symbol, trade_date
)"""

LATEST_DIVIDENDS_SQL = """
dividends AS (
  SELECT symbol, ex_date, arg_max(dividend, pay_id) FILTER (WHERE dividend IS NOT NULL) AS dividend
  FROM payouts GROUP BY symbol, ex_date HAVING count(dividend) > 0
)"""

# The level recurrence written as a recursive walk over each symbol's days.
DIVIDEND_CHANGES_CTE_SQL = LATEST_DIVIDENDS_SQL + """,
ordered AS (
  SELECT symbol, ex_date, dividend, row_number() OVER (PARTITION BY symbol ORDER BY ex_date) AS rn FROM dividends
), walk AS (
  SELECT symbol, rn, ex_date, dividend,
         CASE WHEN abs(dividend) > 1e-6 THEN dividend ELSE 0.0 END AS level,
         CASE WHEN abs(dividend) > 1e-6 THEN dividend END AS change
  FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.symbol, o.rn, o.ex_date, o.dividend,
         CASE WHEN abs(o.dividend - w.level) > 1e-6 THEN o.dividend ELSE w.level END,
         CASE WHEN abs(o.dividend - w.level) > 1e-6 THEN o.dividend - w.level END
  FROM walk w JOIN ordered o ON o.symbol = w.symbol AND o.rn = w.rn + 1
), changes AS (
  SELECT symbol, ex_date, change FROM walk WHERE change IS NOT NULL
)"""


def _bars(spark: SparkSession, root: str) -> DataFrame:
    return series.current_bars(read_table(spark, root, "quotes"))


def _closes(spark: SparkSession, root: str) -> DataFrame:
    # A row without a close never sets the current close, so for a close-only series
    # it is dropped in the scan; other measures need every row (sparse restatements).
    quotes = read_table(spark, root, "quotes", ["symbol", "trade_date", "close", "loaded_at"])
    bars = series.current_bars(quotes.where(F.col("close").isNotNull()), measures=("close",), carry=())
    return series.closing_prices(bars)


def _changes(spark: SparkSession, root: str) -> DataFrame:
    payouts = read_table(spark, root, "payouts", ["pay_id", "symbol", "ex_date", "dividend"])
    return series.dividend_changes(series.latest_dividends(payouts))


# ---------------------------------------------------------------------------------
# Bars and windows


CLOSING_PRICES_SQL = f"WITH {CURRENT_BARS_SQL} SELECT symbol, trade_date, close FROM bars WHERE close IS NOT NULL"


def closing_prices(spark: SparkSession, root: str) -> DataFrame:
    """(symbol, trade_date, close) of every current bar that has a close."""
    return _closes(spark, root)


DAILY_SIGNAL_PANEL_SQL = f"""WITH {CURRENT_BARS_SQL}, s AS (
  SELECT *, row_number() OVER w AS rn,
         avg(close) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS avg50,
         CASE WHEN close > coalesce(lag(close) OVER w, 0.0) THEN volume
              WHEN close < coalesce(lag(close) OVER w, 0.0) THEN -volume ELSE 0 END AS signed
  FROM bars WHERE close IS NOT NULL AND volume IS NOT NULL
  WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT symbol, trade_date, close, CASE WHEN rn >= 50 THEN avg50 END AS average50,
       CAST(sum(signed) OVER (PARTITION BY symbol ORDER BY trade_date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS obv,
       (high + low + close) / 3 * volume AS money_flow
FROM s"""


def daily_signal_panel(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and day: close, 50-day average, on-balance volume and money flow."""
    return series.signal_panel(_bars(spark, root))


MOVING_AVERAGE_50_SQL = f"""WITH {CURRENT_BARS_SQL}, s AS (
  SELECT symbol, trade_date,
         avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS average,
         row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS rn
  FROM bars WHERE close IS NOT NULL
)
SELECT symbol, trade_date, average FROM s WHERE rn >= 50"""


def moving_average_frame(spark: SparkSession, root: str, size: int = 50) -> DataFrame:
    """(symbol, trade_date, average) over ``size`` rows, computed without writing."""
    return series.moving_average(_closes(spark, root), size)


def run_moving_average(spark: SparkSession, root: str, out: str, size: int = 50, mode: str = "errorifexists") -> str:
    """Standalone job: write ``symbol TAB date TAB average`` lines to ``out``."""
    sinks.write_delimited(moving_average_frame(spark, root, size), out, "\t", mode)
    return out


def moving_average_50(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 50-row mean of each symbol's close, written as text and read back."""
    out = run_moving_average(spark, root, scratch(spark, "moving_average"))
    return read_delimited(spark, out, "symbol string, trade_date date, average double", sep="\t")


ON_BALANCE_VOLUME_SQL = f"""WITH {CURRENT_BARS_SQL}, s AS (
  SELECT symbol, trade_date,
         CASE WHEN close > coalesce(lag(close) OVER w, 0.0) THEN volume
              WHEN close < coalesce(lag(close) OVER w, 0.0) THEN -volume ELSE 0 END AS signed
  FROM bars WHERE close IS NOT NULL AND volume IS NOT NULL
  WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT symbol, trade_date,
       CAST(sum(signed) OVER (PARTITION BY symbol ORDER BY trade_date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS obv
FROM s"""


def on_balance_volume_frame(spark: SparkSession, root: str, symbol: str | None = None) -> DataFrame:
    bars = series.filter_symbol(_bars(spark, root), symbol)
    return series.on_balance_volume(bars)


def run_on_balance_volume(spark: SparkSession, root: str, out: str, symbol: str | None = None,
                          mode: str = "errorifexists") -> str:
    """Standalone job: write ``symbol TAB date TAB obv`` lines to ``out``."""
    sinks.write_delimited(on_balance_volume_frame(spark, root, symbol), out, "\t", mode)
    return out


def on_balance_volume(spark: SparkSession, root: str, symbol: str | None = None) -> DataFrame:
    """Running on-balance volume per symbol (optionally one symbol), written and read back."""
    out = run_on_balance_volume(spark, root, scratch(spark, "on_balance_volume"), symbol)
    return read_delimited(spark, out, "symbol string, trade_date date, obv bigint", sep="\t")


PEAK_CLOSE_WINDOW_SQL = f"""WITH {CURRENT_BARS_SQL}, s AS (
  SELECT symbol, trade_date, close, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS rn
  FROM bars WHERE close IS NOT NULL
), a AS (
  SELECT symbol, coalesce(min(rn) FILTER (WHERE close = pk), 1) AS anchor
  FROM (SELECT *, max(close) FILTER (WHERE close > 0) OVER (PARTITION BY symbol) AS pk FROM s) GROUP BY symbol
)
SELECT s.symbol, CAST(rn - anchor + 1 AS INTEGER) AS position, trade_date, close
FROM s JOIN a USING (symbol) WHERE rn >= anchor AND rn < anchor + 4"""


def peak_close_window_frame(spark: SparkSession, root: str, size: int = 4) -> DataFrame:
    return series.peak_window(_closes(spark, root), size)


def run_peak_close_window(spark: SparkSession, root: str, out: str, size: int = 4, mode: str = "errorifexists") -> str:
    """Standalone job: write ``symbol TAB position TAB date TAB close`` lines to ``out``."""
    sinks.write_delimited(peak_close_window_frame(spark, root, size), out, "\t", mode)
    return out


def peak_close_window(spark: SparkSession, root: str, size: int = 4) -> DataFrame:
    """Day of each symbol's highest close and the following days, written and read back."""
    out = run_peak_close_window(spark, root, scratch(spark, "peak_close_window"), size)
    return read_delimited(spark, out, "symbol string, position int, trade_date date, close double", sep="\t")


MONEY_FLOW_SQL = f"""WITH {CURRENT_BARS_SQL}
SELECT symbol, trade_date, (high + low + close) / 3 * volume AS money_flow FROM bars
WHERE high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL"""


def money_flow(spark: SparkSession, root: str) -> DataFrame:
    """Typical price times volume per current bar."""
    return series.money_flow(_bars(spark, root))


def money_flow_sql_limited(spark: SparkSession, root: str, n: int = 10000) -> DataFrame:
    """Register ``moneyflow`` as a SQL function and call it over raw quotes rows; any ``n`` rows."""
    register_moneyflow(spark)
    read_table(spark, root, "quotes").createOrReplaceTempView("harrow_quotes")
    return spark.sql(
        "SELECT symbol, trade_date, moneyflow(high, low, close, volume) AS money_flow "
        f"FROM harrow_quotes LIMIT {int(n)}"
    )


RECORD_CLOSE_SQL = f"""WITH {CURRENT_BARS_SQL}
SELECT symbol, max(close) AS close, min(trade_date) FILTER (WHERE close = mx) AS trade_date
FROM (SELECT *, max(close) OVER (PARTITION BY symbol) AS mx FROM bars WHERE close IS NOT NULL) GROUP BY symbol"""

KEYED_CELLS = ("high", "low", "close", "vol")


def _keyed_puts(quotes: DataFrame) -> DataFrame:
    return quotes.select(
        row_key("trade_date", "symbol").alias("row_key"), "loaded_at",
        "high", "low", "close", F.col("volume").cast("double").alias("vol"),
    )


def load_keyed_quotes(spark: SparkSession, root: str, path: str) -> str:
    """Put every quotes row into the keyed price table at ``path`` (row key date + symbol)."""
    keyed.upsert_keyed(_keyed_puts(read_table(spark, root, "quotes")), path, "row_key", "loaded_at", KEYED_CELLS)
    return path


def scan_keyed_quotes(spark: SparkSession, path: str, columns=KEYED_CELLS) -> DataFrame:
    cells = keyed.scan_keyed(spark, path, columns)
    return cells.select(
        "row_key", key_symbol("row_key").alias("symbol"), key_date("row_key").alias("trade_date"), *columns
    )


KEYED_QUOTE_UPSERT_SQL = """
WITH cells AS (
  SELECT strftime(trade_date, '%Y-%m-%d') || symbol AS row_key, loaded_at, high, low, close,
         CAST(volume AS DOUBLE) AS vol FROM quotes
), v AS (
  SELECT row_key, loaded_at, max(high) AS high, max(low) AS low, max(close) AS close, max(vol) AS vol
  FROM cells GROUP BY row_key, loaded_at
)
SELECT row_key, substr(row_key, 11) AS symbol, CAST(substr(row_key, 1, 10) AS DATE) AS trade_date,
       arg_max(high, loaded_at) FILTER (WHERE high IS NOT NULL) AS high,
       arg_max(low, loaded_at) FILTER (WHERE low IS NOT NULL) AS low,
       arg_max(close, loaded_at) FILTER (WHERE close IS NOT NULL) AS close,
       arg_max(vol, loaded_at) FILTER (WHERE vol IS NOT NULL) AS vol
FROM v GROUP BY row_key"""


def keyed_quote_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-load quotes as versioned cells into a keyed table and scan its newest cells."""
    path = load_keyed_quotes(spark, root, scratch(spark, "keyed_quotes"))
    return scan_keyed_quotes(spark, path)


def record_close(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's highest close and its first date, read from the keyed price table.

    The result is written back to a keyed table with row key = symbol, the date kept
    as a day number cell, and returned as scanned from there.
    """
    path = load_keyed_quotes(spark, root, scratch(spark, "keyed_quotes"))
    closes = scan_keyed_quotes(spark, path, ("close",)).select("symbol", "trade_date", "close")
    records = series.record_close(closes)
    puts = records.select(
        F.col("symbol").alias("row_key"), F.current_timestamp().alias("version"), "close",
        F.unix_date("trade_date").cast("double").alias("day"),
    )
    out = scratch(spark, "record_close")
    keyed.upsert_keyed(puts, out, "row_key", "version", ("close", "day"))
    return keyed.scan_keyed(spark, out, ("close", "day")).select(
        F.col("row_key").alias("symbol"), "close", F.date_from_unix_date(F.col("day").cast("int")).alias("trade_date")
    )


SYMBOL_BARS_SQL = "SELECT * FROM quotes WHERE symbol = (SELECT min(symbol) FROM quotes)"


def symbol_bars(spark: SparkSession, root: str, symbol: str | None = None) -> DataFrame:
    """All raw rows of one symbol (exact match); by default the first symbol in code-point order."""
    quotes = read_table(spark, root, "quotes")
    if symbol is not None:
        return series.filter_symbol(quotes, symbol)
    first = read_table(spark, root, "quotes", ["symbol"]).select(F.min("symbol")).scalar()
    return quotes.where(F.col("symbol") == first)


QUOTE_SERIES_NESTED_SQL = f"""WITH {CURRENT_BARS_SQL}
SELECT symbol, list({{'trade_date': trade_date, 'close': close}} ORDER BY trade_date) AS bars
FROM bars WHERE close IS NOT NULL GROUP BY symbol"""


def quote_series_nested(spark: SparkSession, root: str) -> DataFrame:
    """One row per symbol with its (trade_date, close) bars as a date-sorted array."""
    return series.ordered_groups(_closes(spark, root), "symbol", "trade_date", ("close",), "bars")


def cluster_quote_series(spark: SparkSession, root: str) -> DataFrame:
    """Store the close series clustered by symbol and sorted by date; return it read back."""
    out = scratch(spark, "clustered_series")
    layout.cluster_series(_closes(spark, root), "symbol", "trade_date").write.parquet(out)
    return spark.read.parquet(out)


def quotes_total_order(spark: SparkSession, root: str, files: int = 5) -> DataFrame:
    """Write the close series globally sorted over ``files`` files; return it read back."""
    out = scratch(spark, "total_order")
    layout.total_order(_closes(spark, root), ["symbol", "trade_date"], files).write.parquet(out)
    return spark.read.parquet(out)


QUOTE_ROW_KEYS_SQL = """
SELECT symbol, trade_date, strftime(trade_date, '%Y-%m-%d') || symbol AS row_key, trade_date AS key_date,
       symbol AS key_symbol
FROM (SELECT DISTINCT symbol, trade_date FROM quotes)"""


def quote_row_keys(spark: SparkSession, root: str) -> DataFrame:
    """Row key (date then symbol) of each distinct bar, and both parts parsed back from it."""
    distinct = read_table(spark, root, "quotes", ["symbol", "trade_date"]).distinct()
    keyed_rows = distinct.withColumn("row_key", row_key("trade_date", "symbol"))
    return keyed_rows.select(
        "symbol", "trade_date", "row_key", key_date("row_key").alias("key_date"), key_symbol("row_key").alias("key_symbol")
    )


def close_series_sequence_file(spark: SparkSession, root: str) -> DataFrame:
    """Write the close series as a Text/DoubleWritable SequenceFile and read it back."""
    out = scratch(spark, "close_series_seq")
    closes = _closes(spark, root).select(
        F.concat_ws("\t", "symbol", F.date_format("trade_date", "yyyy-MM-dd")).alias("key"), F.col("close").alias("value")
    )
    write_sequence_file(closes, out)
    back = read_sequence_file(spark, out)
    parts = F.split("key", "\t", 2)
    return back.select(
        F.get(parts, 0).alias("symbol"), F.to_date(F.get(parts, 1), "yyyy-MM-dd").alias("trade_date"),
        F.col("value").alias("close"),
    )


# ---------------------------------------------------------------------------------
# Dividends


CHANGE_SCHEMA = "symbol string, ex_date date, change double"

DIVIDEND_CHANGES_SQL = f"WITH RECURSIVE {DIVIDEND_CHANGES_CTE_SQL} SELECT symbol, ex_date, change FROM changes"


def dividend_changes_frame(spark: SparkSession, root: str) -> DataFrame:
    return _changes(spark, root)


def run_dividend_changes(spark: SparkSession, root: str, out: str, mode: str = "errorifexists") -> str:
    """Standalone job: write ``symbol TAB ex_date TAB change`` lines to ``out``."""
    sinks.write_delimited(_changes(spark, root), out, "\t", mode)
    return out


def dividend_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each dividend change from the last reported level, written as text and read back."""
    out = run_dividend_changes(spark, root, scratch(spark, "dividend_changes"))
    return read_delimited(spark, out, CHANGE_SCHEMA, sep="\t")


DIVIDEND_CHANGES_WITH_CLOSE_SQL = f"""WITH RECURSIVE {DIVIDEND_CHANGES_CTE_SQL}, {CURRENT_BARS_SQL}
SELECT c.symbol, c.ex_date, c.change, b.close FROM changes c
LEFT JOIN bars b ON b.symbol = c.symbol AND b.trade_date = c.ex_date"""


def dividend_changes_with_close(spark: SparkSession, root: str) -> DataFrame:
    """Each reported dividend change with that day's close, NULL when there is none."""
    return joins.changes_with_close(_changes(spark, root), _closes(spark, root))


DIVIDEND_CHANGE_SHARDS_SQL = f"""WITH RECURSIVE {DIVIDEND_CHANGES_CTE_SQL}
SELECT symbol, ex_date, change, CAST(((ascii(trim(symbol)) - 65) % 3 + 3) % 3 AS INTEGER) AS shard FROM changes"""


def dividend_change_shards(spark: SparkSession, root: str, n: int = 3, base: int = 65) -> DataFrame:
    """Dividend changes written to one folder per first-letter shard; returned read back."""
    out = scratch(spark, "dividend_change_shards")
    sharded = _changes(spark, root).withColumn("shard", first_letter_shard("symbol", n, base))
    sinks.write_sharded(sharded, "shard", out, sort=("symbol", "ex_date"))
    return spark.read.schema(f"{CHANGE_SCHEMA}, shard int").parquet(out)


DIVIDEND_CHANGES_ROUTED_SQL = f"""WITH RECURSIVE {DIVIDEND_CHANGES_CTE_SQL}
SELECT CASE WHEN change > 0 THEN 'pos' ELSE 'neg' END AS route, symbol, ex_date, change FROM changes"""


def dividend_changes_routed(spark: SparkSession, root: str) -> DataFrame:
    """Rises and cuts written in one pass to the ``pos`` and ``neg`` route folders; read back."""
    out = scratch(spark, "dividend_changes_routed")
    changes = _changes(spark, root)
    routed = changes.withColumn("route", F.when(F.col("change") > 0, "pos").when(F.col("change") < 0, "neg"))
    sinks.write_routed(routed, "route", out)
    return spark.read.schema(f"{CHANGE_SCHEMA}, route string").parquet(out).select("route", "symbol", "ex_date", "change")


DIVIDEND_CLOSE_JOIN_SQL = f"""WITH {LATEST_DIVIDENDS_SQL}, {CURRENT_BARS_SQL}
SELECT d.symbol, d.ex_date AS trade_date, d.dividend, b.close FROM dividends d
JOIN bars b ON b.symbol = d.symbol AND b.trade_date = d.ex_date WHERE b.close IS NOT NULL"""


def dividend_close_join(spark: SparkSession, root: str, symbol: str | None = None) -> DataFrame:
    """Each day's latest dividend joined to that day's close; optionally one symbol."""
    payouts = read_table(spark, root, "payouts", ["pay_id", "symbol", "ex_date", "dividend"])
    return joins.dividend_price_join(_closes(spark, root), series.latest_dividends(payouts), symbol)


def run_dividend_close_join(spark: SparkSession, root: str, out: str, symbol: str | None = None,
                            mode: str = "errorifexists") -> str:
    """Standalone job: write the columns of ``dividend_close_join`` as TAB-separated lines to ``out``."""
    sinks.write_delimited(dividend_close_join(spark, root, symbol), out, "\t", mode)
    return out


DIVIDEND_DAY_CLOSES_SQL = f"""WITH {CURRENT_BARS_SQL}
SELECT symbol, trade_date, close FROM bars b WHERE close IS NOT NULL
AND EXISTS (SELECT 1 FROM payouts p WHERE p.symbol = b.symbol AND p.ex_date = b.trade_date)"""


def dividend_day_closes(spark: SparkSession, root: str, symbol: str | None = None) -> DataFrame:
    """Closes on days with at least one payout row, each bar once."""
    payouts = read_table(spark, root, "payouts", ["symbol", "ex_date"])
    return joins.dividend_day_closes(_closes(spark, root), payouts, symbol)


def run_dividend_day_closes(spark: SparkSession, root: str, out: str, symbol: str | None = None,
                            mode: str = "errorifexists") -> str:
    """Standalone job: write ``symbol TAB date TAB close`` lines to ``out``."""
    sinks.write_delimited(dividend_day_closes(spark, root, symbol), out, "\t", mode)
    return out


TOTAL_RETURN_INDEX_SQL = f"""WITH {LATEST_DIVIDENDS_SQL}, {CURRENT_BARS_SQL},
days AS (
  SELECT symbol, trade_date, close, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS n,
         lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS before
  FROM bars WHERE close > 0
), paid AS (
  SELECT symbol, trade_date, sum(dividend) AS dividend
  FROM (SELECT d.symbol, d.dividend, b.trade_date FROM dividends d ASOF JOIN days b ON b.symbol = d.symbol AND d.ex_date <= b.trade_date)
  GROUP BY ALL
)
SELECT symbol, trade_date,
       product(CASE WHEN n = 1 THEN 1.0 ELSE (close + coalesce(dividend, 0)) / before END) OVER (PARTITION BY symbol ORDER BY trade_date) AS total_return
FROM days LEFT JOIN paid USING (symbol, trade_date)"""


def total_return_index(spark: SparkSession, root: str) -> DataFrame:
    """(symbol, trade_date, total_return): growth of one unit invested in each symbol with its dividends reinvested."""
    payouts = read_table(spark, root, "payouts", ["pay_id", "symbol", "ex_date", "dividend"])
    return series.total_return(_closes(spark, root), series.latest_dividends(payouts))


def run_total_return_index(spark: SparkSession, root: str, out: str, symbol: str | None = None, mode: str = "errorifexists") -> str:
    """Standalone job: write ``symbol TAB date TAB total_return`` lines to ``out``."""
    sinks.write_delimited(series.filter_symbol(total_return_index(spark, root), symbol), out, "\t", mode)
    return out


PAYOUT_KEY, QUOTE_KEY, KEY_TYPES = ["symbol", "ex_date"], ["symbol", "trade_date"], ["string", "date"]


def _filter_size(keys: DataFrame, fpp: float) -> tuple[int, int]:
    """Bits and bits per key of a filter over ``keys``.

    The key count only sizes the filter: a HyperLogLog estimate (2% error, plus a 5%
    margin) needs no shuffle of the keys themselves.
    """
    estimate = keys.agg(F.approx_count_distinct(F.struct(*keys.columns), 0.02)).first()[0]
    return bloom.bloom_size(math.ceil(estimate * 1.05) + 1, fpp)


def _payout_filter(spark: SparkSession, root: str, fpp: float = 0.01) -> bloom.BloomFilter:
    keys = read_table(spark, root, "payouts", PAYOUT_KEY)
    built = bloom.bloom_build(keys, PAYOUT_KEY, *_filter_size(keys, fpp), types=KEY_TYPES)
    return bloom.bloom_save(built, scratch(spark, "dividend_filter"))


def _passing_closes(spark: SparkSession, root: str, f: bloom.BloomFilter) -> DataFrame:
    """Closes whose key passes; raw loads are probed, so only those that pass are shuffled into bars."""
    loads = read_table(spark, root, "quotes", [*QUOTE_KEY, "close", "loaded_at"]).where("close IS NOT NULL")
    passing = bloom.bloom_probe(loads, f, QUOTE_KEY, KEY_TYPES)
    return series.current_bars(passing, measures=("close",), carry=()).select(*QUOTE_KEY, "close")


def bloom_filter_build(spark: SparkSession, root: str, fpp: float = 0.01) -> DataFrame:
    """Membership filter of payout (symbol, ex_date) keys, saved for reuse: (block, words, m, k)."""
    f = _payout_filter(spark, root, fpp)
    return f.blocks.select("block", "words", F.lit(f.m).alias("m"), F.lit(f.k).alias("k"))


def bloom_filter_merge(spark: SparkSession, root: str, fpp: float = 0.01) -> DataFrame:
    """Whether filters of two halves of the payout keys, merged, equal the filter of all keys.

    One row: the number of keys in all and per half, the size of each filter, the bits set
    in the merged one, how many of its bits differ from the whole one, and how many keys it
    misses; the last two must be 0. Halves are chosen by hash, but for the first and the last
    key, which always go to different ones.
    """
    keys = read_table(spark, root, "payouts", PAYOUT_KEY).distinct()
    key = F.struct(*PAYOUT_KEY)
    end = lambda which: keys.select(which(key)).scalar()
    first = F.when(key == end(F.min), True).when(key == end(F.max), False).otherwise(F.xxhash64(*PAYOUT_KEY) % 2 == 0)
    path = scratch(spark, "payout_keys")
    keys.select(*PAYOUT_KEY, first.alias("first")).write.parquet(path)
    keys = spark.read.parquet(path)

    m, k = _filter_size(keys.select(*PAYOUT_KEY), fpp)
    built = lambda rows, name: bloom.bloom_save(bloom.bloom_build(rows, PAYOUT_KEY, m, k), scratch(spark, name))
    halves = [built(keys.where(half), "half_filter") for half in ("first", "NOT first")]
    merged = bloom.bloom_merge(*halves)
    count = lambda c, name: F.count(F.when(c, 1)).alias(name)
    numbers = keys.agg(F.count(F.lit(1)).alias("keys"), count(F.col("first"), "first_keys"), count(~F.col("first"), "second_keys"))
    found = bloom.bloom_probe(keys, merged, PAYOUT_KEY).select(F.count(F.lit(1))).scalar()
    compared = bloom.differing_bits(merged, built(keys, "whole_filter")).select(F.struct("set_bits", "differing_bits")).scalar()
    return numbers.select(
        "keys", "first_keys", "second_keys", F.lit(merged.m).cast("bigint").alias("filter_bits"), compared["set_bits"].alias("set_bits"),
        compared["differing_bits"].alias("differing_bits"), (F.col("keys") - found).alias("missed_keys"),
    )


def bloom_probe_closes(spark: SparkSession, root: str, fpp: float = 0.01) -> DataFrame:
    """Closes whose (symbol, date) passes the saved dividend filter: no misses, few extras."""
    return _passing_closes(spark, root, _payout_filter(spark, root, fpp))


def bloom_false_positive_keys(spark: SparkSession, root: str, fpp: float = 0.01) -> DataFrame:
    """Distinct keys of closes (symbol, trade_date) that pass the dividend filter but have no payout row."""
    f = _payout_filter(spark, root, fpp)
    closes = read_table(spark, root, "quotes", [*QUOTE_KEY, "close"]).where("close IS NOT NULL")
    payouts = read_table(spark, root, "payouts", PAYOUT_KEY)
    return bloom.bloom_false_positives(closes, payouts, QUOTE_KEY, PAYOUT_KEY, f, types=KEY_TYPES)


def dividend_day_closes_bloom(spark: SparkSession, root: str, fpp: float = 0.01) -> DataFrame:
    """Exact dividend-day closes with the saved filter pruning raw loads before any shuffle.

    The number of filter-passing keys without a payout is counted and saved as
    ``false_positives`` in the ``_report`` folder beside the result.
    """
    payouts = read_table(spark, root, "payouts", [F.col("symbol"), F.col("ex_date").alias("trade_date")]).distinct()
    paid = _passing_closes(spark, root, _payout_filter(spark, root, fpp)).join(payouts.withColumn("paid", F.lit(True)), QUOTE_KEY, "left")
    base = scratch(spark, "dividend_day_closes_bloom")
    paid.write.parquet(f"{base}/passing")
    passing = spark.read.parquet(f"{base}/passing")
    passing.where("paid IS NULL").agg(F.count(F.lit(1)).alias("false_positives")).write.json(f"{base}/_report")
    return passing.where("paid").select(*QUOTE_KEY, "close")


QUOTE_LOAD_DELAYS_SQL = """
SELECT symbol, count(*) AS loads,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) - trade_date > 1) AS late_loads,
       max(CAST(loaded_at AS DATE) - trade_date) AS max_delay_days
FROM quotes GROUP BY symbol"""


def quote_load_delays(spark: SparkSession, root: str, grace_days: int = 1) -> DataFrame:
    """(symbol, loads, late_loads, max_delay_days): how late each symbol's bars were loaded.

    The delay of a load is the number of calendar days from the trading day to the day
    of its load time; a load more than ``grace_days`` after the trading day is late.
    """
    quotes = read_table(spark, root, "quotes", ["symbol", "trade_date", "loaded_at"])
    delay = F.datediff(F.to_date("loaded_at"), F.col("trade_date"))
    return quotes.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("loads"),
        F.count(F.when(delay > grace_days, F.lit(1))).alias("late_loads"),
        F.max(delay).alias("max_delay_days"),
    )


def shared_symbol_ranges(spark: SparkSession, root: str, ranges: int = 5) -> DataFrame:
    """(symbol, range, quote_rows, payout_rows): prices and dividends stored in the same symbol ranges.

    The boundaries split the price rows evenly and are saved in ``bounds``; both tables are
    written by them, sorted by symbol and date. The counts are of the stored rows.
    """
    base = scratch(spark, "symbol_ranges")
    save_bounds(read_table(spark, root, "quotes", ["symbol"]), "symbol", f"{base}/bounds", ranges)
    bounds, counts = load_bounds(spark, f"{base}/bounds"), {}
    for table, date in (("quotes", "trade_date"), ("payouts", "ex_date")):
        write_ranges(read_table(spark, root, table), "symbol", bounds, f"{base}/{table}", [date])
        counts[table] = read_ranges(spark, f"{base}/{table}", "symbol string").groupBy("symbol", "range").count()
    stored = joins.union_sources(counts, "table")
    rows = lambda table, name: F.coalesce(F.sum(F.when(F.col("table") == table, F.col("count"))), F.lit(0)).alias(name)
    return stored.groupBy("symbol", "range").agg(rows("quotes", "quote_rows"), rows("payouts", "payout_rows"))
