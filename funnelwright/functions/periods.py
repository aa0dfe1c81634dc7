"""Date arithmetic. Weeks start on Monday, and each calendar period is identified by its first day."""

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit, sequence, trunc, year

from funnelwright.functions.columns import ColumnOrName, as_column


def week_of(day: ColumnOrName) -> Column:
    return trunc(day, "week")


def month_of(day: ColumnOrName) -> Column:
    return trunc(day, "month")


def quarter_of(day: ColumnOrName) -> Column:
    return trunc(day, "quarter")


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.first_day > self.last_day:
            raise ValueError(
                f"A period cannot end ({self.last_day}) before it starts ({self.first_day})"
            )

    @classmethod
    def parse(cls, text: str) -> "Period":
        """Parse a date range such as ``2025-10-01..2025-12-31``."""
        first_day, last_day = text.split("..")
        return cls(date.fromisoformat(first_day), date.fromisoformat(last_day))

    def __str__(self) -> str:
        return f"{self.first_day}..{self.last_day}"

    def contains(self, day: ColumnOrName) -> Column:
        return as_column(day).between(self.first_day, self.last_day)

    def whole_months(self) -> "Period":
        """Return the period expanded to full calendar months."""
        _, days_in_last_month = calendar.monthrange(
            self.last_day.year, self.last_day.month
        )
        return Period(
            self.first_day.replace(day=1), self.last_day.replace(day=days_in_last_month)
        )

    def days(self) -> Column:
        """Return an array column of all dates in the period."""
        return sequence(lit(self.first_day), lit(self.last_day))

    def mondays(self) -> Column:
        """Return an array column of all Mondays in the period."""
        first_monday = self.first_day + timedelta(days=-self.first_day.weekday() % 7)
        if first_monday > self.last_day:
            return array().cast("array<date>")
        return sequence(lit(first_monday), lit(self.last_day), expr("INTERVAL 7 DAYS"))

    @property
    def month_count(self) -> int:
        """The number of calendar months that overlap the period."""
        return (
            (self.last_day.year - self.first_day.year) * 12
            + self.last_day.month
            - self.first_day.month
            + 1
        )

    def month_starts(self) -> list[date]:
        start_month = self.first_day.year * 12 + self.first_day.month - 1
        return [
            date(month // 12, month % 12 + 1, 1)
            for month in range(start_month, start_month + self.month_count)
        ]

    def month_index(self, day: ColumnOrName) -> Column:
        """Return the zero-based month offset of ``day`` from the period's first month."""
        return (
            (year(day) - self.first_day.year) * 12 + F.month(day) - self.first_day.month
        )


REPORTING_PERIOD = Period(date(2024, 1, 1), date(2025, 12, 31))
