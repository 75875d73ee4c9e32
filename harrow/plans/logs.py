"""Log jobs over ``daemon_logs`` (log_id, host, file_name, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harrow.operators import logs
from harrow.session import scratch
from harrow.sources import sinks
from harrow.sources.files import read_table

_STAMPED_SQL = """
stamped AS (
  SELECT host, regexp_extract(line, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}) (INFO|WARN|ERROR|DEBUG|FATAL)( |$)', 1) AS day,
         regexp_extract(line, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}) (INFO|WARN|ERROR|DEBUG|FATAL)( |$)', 3) AS level
  FROM daemon_logs
  WHERE regexp_matches(line, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}) (INFO|WARN|ERROR|DEBUG|FATAL)( |$)')
)"""

LOG_LEVEL_DAILY_COUNTS_SQL = f"WITH {_STAMPED_SQL} SELECT day, level, count(*) AS n FROM stamped GROUP BY day, level"


def log_level_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """(day, level, n): stamped lines per day and level."""
    return logs.level_counts(read_table(spark, root, "daemon_logs", ["line"]))


LOG_ERROR_HOST_DAYS_SQL = f"""WITH {_STAMPED_SQL}
SELECT host, day, count(*) AS errors FROM stamped WHERE level IN ('ERROR', 'FATAL') GROUP BY host, day"""


def log_error_host_days(spark: SparkSession, root: str) -> DataFrame:
    """(host, day, errors): ERROR and FATAL lines per host and day."""
    return logs.error_host_days(read_table(spark, root, "daemon_logs", ["host", "line"]))


LOG_SEARCH_SQL = """
SELECT log_id, string_split(line, ' ')[1] AS day,
       CASE WHEN len(string_split(line, ' ')) >= 3 THEN string_split(line, ' ')[3] END AS level, line
FROM (SELECT log_id, line, unnest(string_split(line, ' ')) AS tok FROM daemon_logs WHERE contains(line, 'disk'))
WHERE contains(tok, 'disk')"""


def log_search_frame(spark: SparkSession, root: str, needle: str = "disk") -> DataFrame:
    return logs.log_search(read_table(spark, root, "daemon_logs", ["log_id", "line"]), needle)


def run_log_search(spark: SparkSession, root: str, out: str, needle: str = "disk", codec: str = "snappy",
                   mode: str = "errorifexists") -> str:
    """Standalone job: matches sorted by day then level, written compressed to ``out``.

    Shuffle blocks are compressed by Spark's default ``spark.shuffle.compress``; the
    output uses ``codec``. The sort is a range-partitioned global sort. ``log_id`` breaks
    ties inside a (day, level): the log covers a fixed span of days, so one day's INFO
    lines are a fixed share of any input, and the tie-breaker lets the range partitioner
    split such a key over several tasks instead of sorting it in one.
    """
    found = log_search_frame(spark, root, needle).orderBy("day", "level", "log_id")
    sinks.write_compressed(found, out, codec, "parquet", mode)
    return out


def log_search(spark: SparkSession, root: str, needle: str = "disk") -> DataFrame:
    """(log_id, day, level, line) once per matching token; written sorted and compressed, read back."""
    out = run_log_search(spark, root, scratch(spark, "log_search"), needle)
    return spark.read.parquet(out)


LOG_ERROR_WINDOWS_SQL = """
WITH s AS (
  SELECT host, regexp_extract(line, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}),[0-9]{3} (INFO|WARN|ERROR|DEBUG|FATAL)( |$)', 1) AS d,
         regexp_extract(line, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}),[0-9]{3} (INFO|WARN|ERROR|DEBUG|FATAL)( |$)', 2) AS t,
         regexp_extract(line, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}),[0-9]{3} (INFO|WARN|ERROR|DEBUG|FATAL)( |$)', 3) AS level
  FROM daemon_logs
  WHERE regexp_matches(line, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}),[0-9]{3} (INFO|WARN|ERROR|DEBUG|FATAL)( |$)')
), e AS (SELECT host, CAST(strptime(d || ' ' || t, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts FROM s WHERE level IN ('ERROR', 'FATAL'))
SELECT host, CAST(make_timestamp(CAST(floor(epoch(ts) / 600) * 600 * 1000000 AS BIGINT)) AS TIMESTAMP) AS window_start,
       count(*) AS errors
FROM e GROUP BY ALL"""


def log_error_windows(spark: SparkSession, root: str, minutes: int = 10) -> DataFrame:
    """(host, window_start, errors): ERROR and FATAL lines per host in aligned event-time windows."""
    return logs.error_windows(read_table(spark, root, "daemon_logs", ["host", "line"]), minutes)


LOG_LATE_LINES_SQL = """
WITH s AS (
  SELECT host, TRY_CAST(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})$', 1) AS DATE) AS file_day,
         TRY_CAST(regexp_extract(line, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}) (INFO|WARN|ERROR|DEBUG|FATAL)( |$)', 1) AS DATE) AS day
  FROM daemon_logs
  WHERE regexp_matches(line, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}) (INFO|WARN|ERROR|DEBUG|FATAL)( |$)')
    AND regexp_matches(file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}$')
)
SELECT host, file_day, count(*) AS late_lines, max(file_day - day) AS max_days_late
FROM s WHERE file_day > day GROUP BY host, file_day"""


def log_late_lines(spark: SparkSession, root: str) -> DataFrame:
    """(host, file_day, late_lines, max_days_late): stamped lines filed under a later day.

    A daemon file is named for the day it covers (``....log.yyyy-MM-dd``); a stamped line
    in a file dated after its own stamp arrived late, which delays daily reports.
    """
    lines = read_table(spark, root, "daemon_logs", ["host", "file_name", "line"])
    file_day = F.try_to_date(F.regexp_extract("file_name", r"([0-9]{4}-[0-9]{2}-[0-9]{2})$", 1), "yyyy-MM-dd")
    stamped = logs.stamped(lines.withColumn("file_day", file_day), keep=("host", "file_day"))
    day = F.try_to_date("day", "yyyy-MM-dd")
    return (
        stamped.where(F.col("file_day") > day)
        .groupBy("host", "file_day")
        .agg(F.count(F.lit(1)).alias("late_lines"), F.max(F.datediff("file_day", day)).alias("max_days_late"))
    )


LOG_HOST_SILENCES_SQL = """
WITH t AS (
  SELECT DISTINCT host, TRY_STRPTIME(substr(line, 1, 23), '%Y-%m-%d %H:%M:%S,%g') AS ts FROM daemon_logs
  WHERE regexp_matches(line, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} (INFO|WARN|ERROR|DEBUG|FATAL)( |$)')
)
SELECT host, before AS silent_from, ts AS silent_until
FROM (SELECT host, ts, lag(ts) OVER (PARTITION BY host ORDER BY ts) AS before FROM t WHERE ts IS NOT NULL)
WHERE ts - before > INTERVAL 60 MINUTE"""


def log_host_silences(spark: SparkSession, root: str, minutes: int = 60) -> DataFrame:
    """(host, silent_from, silent_until): times of more than ``minutes`` in which a host wrote no stamped line, to spot outages."""
    return logs.host_silences(read_table(spark, root, "daemon_logs", ["host", "line"]), minutes)


def run_log_host_silences(spark: SparkSession, root: str, out: str, minutes: int = 60, mode: str = "errorifexists") -> str:
    """Standalone job: write ``host TAB from TAB until`` lines to ``out``."""
    sinks.write_delimited(log_host_silences(spark, root, minutes), out, "\t", mode)
    return out
