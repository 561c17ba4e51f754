"""Date and time arithmetic on wall-clock (`timestamp_ntz`) timestamps.

`date_trunc` and `timestampdiff` convert these timestamps via the session time zone, which shifts values
that fall in a daylight-saving gap. These helpers return the same result in every time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)


def month_of(time: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(time), "month")


def day_of_week(time: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(time) + 1


def timestamp_at_hour(date: Column, hours: Column) -> Column:
    """Return the wall-clock timestamp a whole number of hours after midnight on `date`."""
    return date.cast("timestamp_ntz") + hours * duration(HOUR)


def periods_since_epoch(time: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods since the Unix epoch."""
    return F.floor(F.unix_timestamp(time) / int(period.total_seconds()))


def hours_since_epoch(time: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch, a compact key for a date and hour."""
    return F.unix_date(F.to_date(time)).cast("long") * 24 + F.hour(time)


def hour_start(epoch_hour: Column) -> Column:
    """Convert an `hours_since_epoch` value to the timestamp at the start of that hour."""
    return timestamp_at_hour(F.lit("1970-01-01"), epoch_hour)


def duration(delta: timedelta) -> Column:
    """A constant interval of whole seconds."""
    return F.make_dt_interval(secs=F.lit(int(delta.total_seconds())))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds with microsecond precision."""
    return (end - start).cast("decimal(20, 6)").cast("double")
