"""Date ranges used to select the files to load and the trips to report."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import Self


def parse_month(text: str) -> date:
    """Parse a ``YYYY-MM`` string into the first day of that month."""
    return datetime.strptime(text, "%Y-%m").date()


def next_month(day: date) -> date:
    """Return the first day of the month after ``day``."""
    return date(day.year + day.month // 12, day.month % 12 + 1, 1)


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(
                f"A period must start before it ends, got {self.start} to {self.end}"
            )

    @classmethod
    def of_years(cls, first_year: int, last_year: int) -> Self:
        """Create a period of whole calendar years, including both the first and the last."""
        return cls(date(first_year, 1, 1), date(last_year + 1, 1, 1))

    @classmethod
    def of_months(cls, first_month: date, last_month: date) -> Self:
        """Create a period of whole calendar months, including both the first and the last."""
        return cls(first_month.replace(day=1), next_month(last_month))

    @classmethod
    def of_day(cls, day: date) -> Self:
        return cls(day, day + timedelta(days=1))

    @property
    def last_day(self) -> date:
        return self.end - timedelta(days=1)

    def months(self) -> list[date]:
        """Return the first day of every month that overlaps the period."""
        months = [self.start.replace(day=1)]
        while (month := next_month(months[-1])) < self.end:
            months.append(month)
        return months

    def contains(self, column: str) -> str:
        """Return a SQL predicate on a timestamp column, as a plain range for Parquet pushdown."""
        return f"({column} >= TIMESTAMP_NTZ '{self.start}' AND {column} < TIMESTAMP_NTZ '{self.end}')"


DEFAULT_PERIOD = Period.of_years(2015, 2024)
