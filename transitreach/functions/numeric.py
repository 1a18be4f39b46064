"""Null-aware arithmetic and aggregate helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """num / den as double; null when either side is null or the divisor is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def sum_or_zero(value: Column) -> Column:
    """Sum ignoring nulls, 0 (not null) over no values."""
    return F.coalesce(F.sum(value), F.lit(0)).cast("long")


def sum_when(cond: Column, value: Column) -> Column:
    """Conditional sum ignoring nulls, 0 over no values."""
    return sum_or_zero(F.when(cond, value))


def strict_sum(value: Column) -> Column:
    """Sum that is null as soon as one input is null."""
    return F.when(F.count(value) == F.count(F.lit(1)), F.sum(value)).cast("long")


def format_count(value: Column) -> Column:
    """Round half to even to a whole number and add comma thousands separators."""
    return F.format_number(F.bround(value, 0), 0)
