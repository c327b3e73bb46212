"""Run configuration: the run timestamp and reporting scope."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit

from orderlake.functions.periods import MonthRange

# The plants and order types that count as demand unless a run overrides them.
DEFAULT_PLANTS = ("PLNT-01", "PLNT-02", "PLNT-03", "PLNT-04", "PLNT-05", "PLNT-06")
DEFAULT_ORDER_TYPES = ("ORD-TYPE-A", "ORD-TYPE-B", "ORD-TYPE-C")

DEFAULT_HISTORY_MONTHS = 36


def split_codes(text: str) -> tuple[str, ...]:
    """Split a comma-separated list, trimming whitespace and dropping empty entries."""
    return tuple(code for code in map(str.strip, text.split(",")) if code)


@dataclass(frozen=True)
class Scope:
    """Plants and order types to report on. Matching is exact; unknown codes match no rows."""

    plants: tuple[str, ...] = DEFAULT_PLANTS
    order_types: tuple[str, ...] = DEFAULT_ORDER_TYPES

    @classmethod
    def parse(cls, plants: str, order_types: str) -> Scope:
        """Parse a scope from two comma-separated job parameters."""
        return cls(split_codes(plants), split_codes(order_types))


@dataclass(frozen=True)
class RunContext:
    """Run timestamp and scope shared by all stages, so reruns are reproducible.

    `started_at` is stored as naive UTC; timezone-aware values are converted.
    """

    started_at: datetime
    scope: Scope = Scope()
    history_months: int = DEFAULT_HISTORY_MONTHS

    def __post_init__(self) -> None:
        if self.history_months < 1:
            raise ValueError(
                f"a history needs at least one month, not {self.history_months}"
            )
        if self.started_at.tzinfo is not None:
            started_at_utc = self.started_at.astimezone(UTC).replace(tzinfo=None)
            object.__setattr__(self, "started_at", started_at_utc)

    @property
    def run_id(self) -> str:
        """The identifier under which the run's check results and progress are stored."""
        return self.started_at.strftime("%Y%m%dT%H%M%SZ")

    @property
    def day(self) -> date:
        """The run date, used as the as-of date for master data validity."""
        return self.started_at.date()

    @property
    def history(self) -> MonthRange:
        """The demand history window: the last `history_months` full months before the run date."""
        return MonthRange.before(self.day, self.history_months)

    @property
    def last_year(self) -> int:
        """The last full calendar year before the run date."""
        return self.day.year - 1

    @property
    def timestamp(self) -> Column:
        """The run timestamp for audit columns, independent of the session time zone."""
        return lit(self.started_at.isoformat()).cast("timestamp_ntz")


# A fixed default run context keeps the named queries reproducible.
DEFAULT_RUN = RunContext(datetime(2026, 1, 1, 6))
