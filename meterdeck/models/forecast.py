"""One-week forecast of hourly pickups per location."""

import calendar
from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterdeck.functions.clock import timestamp_at_hour, month_of
from meterdeck.functions.rules import Limits
from meterdeck.operators.cleaning import clean_trips
from meterdeck.operators.deliveries import delivery_months
from meterdeck.operators.demand import HOURS_PER_WEEK
from meterdeck.operators.ranking import total_over
from meterdeck.schema import PICKUP_TIME

# Weight of the city-wide weekly seasonality, in equivalent weeks of a location's own history.
SEASONALITY_WEEKS = 3


def _capped_mean(counts: Column, n_weeks: Column) -> Column:
    """Average the non-zero `counts` over `n_weeks`, capping outliers so one-off events do not skew the forecast."""
    median = F.coalesce(
        F.get(F.sort_array(counts, asc=False), F.floor((n_weeks - 1) / 2).cast("int")),
        F.lit(0),
    )
    return (
        F.aggregate(
            counts, F.lit(0.0), lambda acc, count: acc + F.least(count, 3 * median + 3)
        )
        / n_weeks
    )


def _count_history_weeks(start: date, months: Collection[date]) -> list[int]:
    """For each day of the week from `start`, count the earlier dates in `months` with the same weekday."""
    days = [
        month + timedelta(day)
        for month in months
        for day in range(_days_in_month(month))
    ]
    return [
        sum(day < start and (day - start).days % 7 == weekday for day in days)
        for weekday in range(7)
    ]


def _days_in_month(month: date) -> int:
    return calendar.monthrange(month.year, month.month)[1]


def forecast_week(
    trips: DataFrame, zones: DataFrame, start: date, months: Collection[date]
) -> DataFrame:
    """Return forecast and actual pickups for the 168 hours from `start`, for every location in `zones`.

    History covers the days before `start` in the delivered `months`; other months must not count as zero demand.
    The forecast blends a location's own mean for each hour of the week with a lower-variance seasonal estimate:
    its total for that hour of the day, distributed across weekdays in the city-wide proportions.
    """
    delivered_months = sorted({month.replace(day=1) for month in months})
    n_weeks = F.lit(_count_history_weeks(start, delivered_months))[
        F.floor(F.col("hour_of_week") / 24)
    ]
    hour_offset = F.datediff(F.to_date(PICKUP_TIME), F.lit(start)) * 24 + F.col(
        "hour_of_day"
    )
    week, pickups = F.col("week"), F.col("count")
    counts = (
        trips.groupBy(
            F.col("pulocationid").alias("locationid"),
            F.pmod(hour_offset, F.lit(HOURS_PER_WEEK)).alias("hour_of_week"),
            F.floor(hour_offset / HOURS_PER_WEEK).alias("week"),
            month_of(PICKUP_TIME).isin(delivered_months).alias("is_delivered"),
        )
        .count()
        .groupBy("locationid", "hour_of_week")
        .agg(
            F.sum(F.when(week == 0, pickups)).alias("actual_pickups"),
            F.sum(F.when(week == -1, pickups)).alias("week_before_pickups"),
            F.collect_list(F.when((week < 0) & F.col("is_delivered"), pickups)).alias(
                "history"
            ),
        )
        .withColumn(
            "own_mean", F.when(n_weeks > 0, _capped_mean(F.col("history"), n_weeks))
        )
        .drop("history")
    )
    hour_of_week = F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))).alias(
        "hour_of_week"
    )
    grid = (
        zones.select("locationid", hour_of_week)
        .join(counts, ["locationid", "hour_of_week"], "left")
        .fillna(0)
        .withColumn("hour_of_day", F.col("hour_of_week") % 24)
    )
    weekday_share = F.try_divide(
        total_over("own_mean", "hour_of_day", "hour_of_week"),
        total_over("own_mean", "hour_of_day"),
    )
    seasonal_estimate = total_over(
        "own_mean", "hour_of_day", "locationid"
    ) * F.coalesce(weekday_share, F.lit(0.0))
    return grid.select(
        "locationid",
        timestamp_at_hour(F.lit(start), F.col("hour_of_week")).alias("hour_start"),
        "actual_pickups",
        "week_before_pickups",
        (
            (n_weeks * F.col("own_mean") + SEASONALITY_WEEKS * seasonal_estimate)
            / (n_weeks + SEASONALITY_WEEKS)
        ).alias("forecast_pickups"),
    )


def forecast_last_week(
    raw: DataFrame, zones: DataFrame, limits: Limits = Limits()
) -> DataFrame:
    """Forecast the last seven days of the latest delivered month. Return no rows if there are no deliveries."""
    trips = clean_trips(raw, limits)
    months = delivery_months(raw)
    if not months:
        return forecast_week(trips, zones, date.today(), months).where(F.lit(False))
    latest_month = months[-1]
    start = latest_month.replace(day=_days_in_month(latest_month) - 6)
    return forecast_week(trips, zones, start, months)
