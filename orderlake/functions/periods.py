"""Date helpers for calendar weeks and months."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, last_day, lit, trunc


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date_col, "week")


@dataclass(frozen=True)
class MonthRange:
    """A range of `count` calendar months, indexed from 1, starting with the month of `first`."""

    first: date
    count: int

    @classmethod
    def before(cls, as_of_date: date, count: int) -> MonthRange:
        """Return the last `count` complete months before `as_of_date`."""
        year, month = divmod(as_of_date.year * 12 + as_of_date.month - 1 - count, 12)
        return cls(date(year, month + 1, 1), count)

    def number(self, date_col: Column | str) -> Column:
        """Return the date's month index, which is below 1 or above `count` outside the range."""
        return (
            (F.year(date_col) - self.first.year) * 12
            + F.month(date_col)
            - (self.first.month - 1)
        )

    def holds(self, date_col: Column | str) -> Column:
        """Return whether the date falls within the range."""
        date_col = col(date_col) if isinstance(date_col, str) else date_col
        return date_col.between(self.start(lit(1)), self.end(lit(self.count)))

    def start(self, month_index: Column) -> Column:
        """Return the first day of the month at `month_index`."""
        return add_months(lit(self.first.replace(day=1)), month_index - 1)

    def end(self, month_index: Column) -> Column:
        """Return the last day of the month at `month_index`."""
        return last_day(self.start(month_index))
