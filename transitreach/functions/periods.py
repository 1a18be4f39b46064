"""Time-of-day bands, commute classes and their lengths in hours.

A band is a half-open hour range ``[start, end)``; hours outside every band,
null hours and out-of-range hours such as -1 or 24 fall into the catch-all
band. All expressions are built from one band list, so a different service
day can be described by passing another list.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Band:
    label: str
    start: int
    end: int

    @property
    def hours(self) -> int:
        return self.end - self.start


# The study's service-day bands: AM peak 6-10, Midday 10-16, PM peak 16-19,
# Evening 19-23; every other hour is Overnight (7 hours).
DEFAULT_BANDS: tuple[Band, ...] = (
    Band("AM peak", 6, 10),
    Band("Midday", 10, 16),
    Band("PM peak", 16, 19),
    Band("Evening", 19, 23),
)
CATCH_ALL = "Overnight"
PEAK_BANDS: tuple[str, ...] = ("AM peak", "PM peak")
COMMUTE = "Commute"
NON_COMMUTE = "Non-commute"


def band_hours(bands=DEFAULT_BANDS) -> dict[str, int]:
    """Length in hours of every band, the catch-all taking the rest of the day."""
    hours = {b.label: b.hours for b in bands}
    hours[CATCH_ALL] = 24 - sum(hours.values())
    return hours


def period_order(bands=DEFAULT_BANDS) -> list[str]:
    return [b.label for b in bands] + [CATCH_ALL]


def time_period(hour: Column, bands=DEFAULT_BANDS) -> Column:
    expr = None
    for b in bands:
        cond = (hour >= b.start) & (hour < b.end)
        expr = F.when(cond, b.label) if expr is None else expr.when(cond, b.label)
    return expr.otherwise(CATCH_ALL)


def _lookup(key: Column, mapping: dict[str, int]) -> Column:
    expr = None
    for label, value in mapping.items():
        expr = F.when(key == label, F.lit(value)) if expr is None else expr.when(key == label, F.lit(value))
    return expr


def period_hours(period: Column, bands=DEFAULT_BANDS) -> Column:
    """Band length in hours; unknown labels give null."""
    return _lookup(period, band_hours(bands)).cast("int")


def commute_hours(commute: Column, bands=DEFAULT_BANDS) -> Column:
    """Hours per day in each commute class: the peak bands, and all the rest."""
    hours = band_hours(bands)
    peak = sum(hours[p] for p in PEAK_BANDS)
    return _lookup(commute, {COMMUTE: peak, NON_COMMUTE: 24 - peak}).cast("int")


def period_rank(period: Column, bands=DEFAULT_BANDS) -> Column:
    """1-based position of the band in service-day order; null for other labels."""
    return _lookup(period, {p: i + 1 for i, p in enumerate(period_order(bands))}).cast("int")


def is_weekend(date: Column) -> Column:
    """Saturday or Sunday; a null date counts as a weekday."""
    return F.coalesce(F.dayofweek(date).isin(1, 7), F.lit(False))


def commute_type(weekend: Column, period: Column) -> Column:
    """'Commute' for a peak band on a weekday, else 'Non-commute'."""
    peak = F.coalesce(period.isin(*PEAK_BANDS), F.lit(False))
    return F.when(~weekend & peak, COMMUTE).otherwise(NON_COMMUTE)


def weekday_label(date: Column) -> Column:
    """'Sun' ... 'Sat'."""
    return F.date_format(date, "E")
