"""Expressions for the three derived columns added during trip cleaning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterdeck.functions.numeric import round_to_hundredths


def trip_duration_mins(pickup: Column | str, dropoff: Column | str) -> Column:
    """Minutes between two times, each cut to whole seconds, rounded to two decimals."""
    seconds = F.unix_timestamp(dropoff) - F.unix_timestamp(pickup)
    # A hundredth of a minute is 0.6 s, so whole seconds never produce a rounding tie and `rint` is exact.
    return F.rint(seconds / 0.6) / 100


def hour_of_day(pickup: Column | str) -> Column:
    """Return the pickup hour, from 0 to 23."""
    return F.hour(pickup)


def unrounded_speed(miles: Column, minutes: Column) -> Column:
    """Return the speed in mph, or 0 if the duration is not positive."""
    return F.when(minutes > 0, miles / (minutes / 60)).otherwise(0.0)


def speed_mph(miles: Column, minutes: Column) -> Column:
    """Return the speed in mph rounded to two decimals, or 0 if the duration is not positive."""
    return round_to_hundredths(unrounded_speed(miles, minutes))
