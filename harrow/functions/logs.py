"""Column expressions for daemon log lines of the form ``yyyy-MM-dd HH:mm:ss,SSS LEVEL logger: message``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LEVELS = ("INFO", "WARN", "ERROR", "DEBUG", "FATAL")

# A stamped line: date token, time token, level token, then a space or the end of the line.
STAMP_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}) (" + "|".join(LEVELS) + r")( |\z)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_stamped(line="line") -> Column:
    return _col(line).rlike(STAMP_PATTERN)


def stamp_day(line="line") -> Column:
    """Token 0 of a stamped line; NULL for other lines."""
    return F.when(is_stamped(line), F.regexp_extract(_col(line), STAMP_PATTERN, 1))


def stamp_level(line="line") -> Column:
    """Token 2 of a stamped line; NULL for other lines."""
    return F.when(is_stamped(line), F.regexp_extract(_col(line), STAMP_PATTERN, 3))


def stamp_time(line="line") -> Column:
    """Event time of a stamped line to the second, as wall-clock timestamp_ntz.

    Built from the stamp's own fields, so no session time zone is involved (a stamp in
    a daylight-saving gap keeps its wall-clock time); NULL for other lines and for
    stamps that are not a real calendar date and time.
    """
    day = F.regexp_extract(_col(line), STAMP_PATTERN, 1)
    clock = F.regexp_extract(_col(line), STAMP_PATTERN, 2)
    fields = [day.substr(1, 4), day.substr(6, 2), day.substr(9, 2), clock.substr(1, 2), clock.substr(4, 2), clock.substr(7, 2)]
    y, mo, d, h, mi, sec = (f.cast("int") for f in fields)
    return F.when(is_stamped(line), F.try_make_timestamp_ntz(y, mo, d, h, mi, sec))


def stamp_millis(line="line") -> Column:
    """Event time of a stamped line in milliseconds of wall-clock time since 1970; NULL where ``stamp_time`` is."""
    fraction = F.regexp_extract(_col(line), STAMP_PATTERN, 2).substr(10, 3).cast("bigint")
    seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), stamp_time(line))
    return seconds * 1000 + fraction
