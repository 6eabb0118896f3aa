"""Numeric column expressions. Nulls propagate unless a function documents otherwise."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, concat, isnan, lit, try_divide, when


def finite(value: Column) -> Column:
    """Cast the value to double, replacing NaN and infinity with null.

    Spark orders NaN above every number, so `NaN > 100` would otherwise be true.
    """
    number = value.cast("double")
    return when(F.abs(number) < math.inf, number)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to [low, high]. Avoids `least` and `greatest`, which would replace a null with a bound."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false."""
    return condition.cast("int")


def party_size(*companion_counts: Column) -> Column:
    """Return one plus the sum of the companion counts, using 64-bit integers."""
    return sum((count.cast("long") for count in companion_counts), start=lit(1))


def per_unit(amount: Column, size: Column) -> Column:
    """Divide the amount by `size`, treating sizes below one as one."""
    return amount / when(size < 1, 1).otherwise(size)


def cut(value: Column, breaks: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the bucket containing the value. A value equal to a break falls in the lower bucket."""
    if (
        not breaks
        or len(labels) != len(breaks) + 1
        or sorted(set(breaks)) != list(breaks)
    ):
        raise ValueError("cut needs rising breaks and one more label than breaks")
    bucket = when(value > breaks[-1], when(~isnan(value), labels[-1]))
    for upper_bound, label in zip(breaks, labels):
        bucket = bucket.when(value <= upper_bound, label)
    return bucket


def round_value(value: Column, digits: int = 0) -> Column:
    """Round half to even at `digits` decimal places, because the half-up `round` would bias sums upwards."""
    return bround(value, digits)


def percentage(part: Column, total: Column, digits: int = 2) -> Column:
    """Return `part` as a percentage of `total`, rounded half to even at `digits` decimal places; null if `total` is 0.

    Scaling before dividing keeps ties exact: as doubles, 2300 / 40 is 57.5 but 23 / 40 * 100 is slightly less.
    """
    return round_value(try_divide(part * 10.0 ** (digits + 2), total)) / 10**digits


def format_percent(part: Column, total: Column) -> Column:
    """Format `part` as an integer percentage of `total`, e.g. 3 of 8 as '38%'."""
    return concat(percentage(part, total, digits=0).cast("long"), lit("%"))
