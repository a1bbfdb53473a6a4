"""Date expressions. Timestamps are local and timezone-naive, so the session time zone is unused."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    element_at,
    left,
    length,
    lit,
    sequence,
    to_date,
    transform,
    trunc,
    unix_date,
    weekday,
    when,
    year,
)

# The months of each meteorological season.
SEASONS = {
    "winter": (12, 1, 2),
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "autumn": (9, 10, 11),
}
ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


@dataclass(frozen=True)
class DateSpan:
    """An inclusive date range."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the span ends on {self.last}, before it starts on {self.first}"
            )

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    @classmethod
    def parse(cls, text: str) -> "DateSpan":
        """Read a span written like ``2025-01-01..2025-12-31``."""
        start, _, end = text.partition("..")
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    def holds(self, moment: Column | str) -> Column:
        """Check whether a date or timestamp falls within the range."""
        return to_date(moment).between(self.first, self.last)

    def days(self, step: int = 1) -> Column:
        """Return an array of dates in the range, ``step`` days apart."""
        return date_sequence(lit(self.first), lit(self.last), step)

    def whole_weeks(self) -> "DateSpan":
        """Return the range trimmed to complete Monday-to-Sunday weeks."""
        return DateSpan(
            self.first + timedelta(days=-self.first.weekday() % 7),
            self.last - timedelta(days=(self.last.weekday() + 1) % 7),
        )


REPORTING_SPAN = DateSpan(date(2023, 1, 1), date(2024, 12, 31))


def date_sequence(start: Column, end: Column, step: int = 1) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, ``step`` days apart."""
    epoch_days = sequence(unix_date(start), unix_date(end), lit(step))
    return transform(epoch_days, date_from_unix_date)


def week_start(moment: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(to_date(moment), "week")


def month_start(moment: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(moment), "month")


def month_index(moment: Column | str) -> Column:
    """Return an index that increases by one per calendar month."""
    return year(moment) * 12 + F.month(moment)


def year_month(moment: Column | str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    date_str = to_date(moment).cast("string")
    return left(date_str, length(date_str) - len("-dd"))


def is_weekend(moment: Column | str) -> Column:
    """Check whether a date or timestamp falls on a Saturday or Sunday."""
    return weekday(moment) >= 5


def map_month_to_value(
    moment: Column | str, values: dict[tuple[int, ...], str | float]
) -> Column:
    """Look up a value by the month of a date or timestamp. The keys must cover all 12 months."""
    value_by_month = {
        month: value for months, value in values.items() for month in months
    }
    return element_at(
        lit([value_by_month[month] for month in range(1, 13)]), F.month(moment)
    )


def season(moment: Column | str) -> Column:
    """Return the meteorological season of a date or timestamp."""
    return map_month_to_value(
        moment, {months: name for name, months in SEASONS.items()}
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for other formats or invalid dates."""
    return when(text.rlike(rf"\A{ISO_DATE_PATTERN}\z"), text.try_cast("date"))
