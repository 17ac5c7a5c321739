"""Job scope: the market's geographic bounds and the reporting period."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column

from porchlight.errors import ConfigurationError

# Construction years before this are treated as data entry errors.
EARLIEST_YEAR_BUILT = 1900

FIRST_EXTRACT_MONTH = date(2024, 1, 1)


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive latitude and longitude bounds, in degrees."""

    south: float
    north: float
    west: float
    east: float

    def contains(self, latitude: Column, longitude: Column) -> Column:
        """Check whether a point is in bounds: false if either coordinate is outside, else null if either is null."""
        return latitude.between(self.south, self.north) & longitude.between(
            self.west, self.east
        )


CALIFORNIA = BoundingBox(south=32.5, north=42.0, west=-124.0, east=-114.0)


def shift_month(day: date, months: int) -> date:
    """Add `months` to `day` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class Period:
    """A reporting period from the month of `start` through the last complete month before `as_of`.

    Jobs never read the system clock, so runs are reproducible.
    """

    as_of: date
    start: date = FIRST_EXTRACT_MONTH

    def __post_init__(self) -> None:
        if self.last_month < self.first_month:
            raise ConfigurationError(
                f"no month from {self.start:%Y-%m} on is complete on {self.as_of}"
            )

    @property
    def first_month(self) -> date:
        return shift_month(self.start, 0)

    @property
    def last_month(self) -> date:
        return shift_month(self.as_of, -1)

    @property
    def last_day(self) -> date:
        return shift_month(self.as_of, 0) - timedelta(days=1)

    @property
    def months(self) -> list[date]:
        """The first day of each month in the period, in chronological order."""
        month_count = (
            (self.as_of.year - self.start.year) * 12
            + self.as_of.month
            - self.start.month
        )
        return [shift_month(self.start, offset) for offset in range(month_count)]

    def contains(self, month: Column) -> Column:
        """Check whether a month, represented by its first day, falls within the period."""
        return month.between(self.first_month, self.last_month)
