"""State that streams keep per key between batches."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import DateType, DoubleType, LongType, StructType

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SERIES_SCHEMA = "symbol string, changes array<struct<ex_date date, change double>>"

DAY = StructType().add("ex_date", DateType())
PAID = StructType().add("pay_id", LongType()).add("dividend", DoubleType())


def level_changes(days: Iterable[tuple[dt.date, float]], eps: float = 1e-6) -> list[tuple[dt.date, float]]:
    """Changes of more than ``eps`` from the last reported level, which starts at 0; ``days`` are in order."""
    level, changes = 0.0, []
    for day, dividend in days:
        if abs(dividend - level) > eps:
            changes.append((day, dividend - level))
            level = dividend
    return changes


class DividendLevels(StatefulProcessor):
    """Keeps the dividend of each day, the one with the greatest ``pay_id``, and reports the changes between them."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.days = handle.getMapState("days", DAY, PAID)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        latest = {day[0]: tuple(paid) for day, paid in self.days.iterator()}
        for row in rows:
            if row.dividend is not None and row.pay_id > latest.get(row.ex_date, (-1,))[0]:
                latest[row.ex_date] = (row.pay_id, row.dividend)
                self.days.updateValue((row.ex_date,), latest[row.ex_date])
        changes = level_changes((day, latest[day][1]) for day in sorted(latest))
        yield Row(symbol=key[0], changes=[Row(ex_date=day, change=change) for day, change in changes])

    def close(self) -> None:
        pass
