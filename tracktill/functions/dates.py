"""Date expressions, independent of the session time zone. Sales timestamps are timezone-naive."""

import calendar
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, trunc


def add_months(day: date, months: int) -> date:
    """Add calendar months, clamping to the last day of a shorter month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def midnight(day: date) -> Column:
    """Return 00:00 on ``day``, typed like the sales timestamps to allow predicate pushdown."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def to_day(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return (col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(to_day(timestamp), "month")


def month_index(timestamp: Column | str) -> Column:
    """Return an index that increases by one with each calendar month."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def days_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar days from ``start`` to ``end``, ignoring the time of day."""
    return datediff(to_day(end), to_day(start)).cast("bigint")


def days_until(timestamp: Column | str, day: date) -> Column:
    """Count calendar days from ``timestamp`` to ``day``; negative if the timestamp is later."""
    return days_between(timestamp, midnight(day))


@dataclass(frozen=True)
class Lookback:
    """Splits invoices into a window of ``months`` ending at 00:00 on ``as_of``, and earlier history.

    Invoices with a later or null date belong to neither period.
    """

    as_of: date
    months: int

    @property
    def start(self) -> date:
        return add_months(self.as_of, -self.months)

    @property
    def earlier(self) -> Column:
        return col("invoice_date") < midnight(self.start)

    @property
    def recent(self) -> Column:
        return col("invoice_date").between(midnight(self.start), midnight(self.as_of))

    @property
    def known(self) -> Column:
        """Predicate matching invoices in either the earlier or the recent period."""
        return col("invoice_date") <= midnight(self.as_of)
