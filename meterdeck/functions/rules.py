"""The seven validation rules that a clean trip must pass.

The rules are plain comparisons, so Spark pushes the field rules down to the Parquet scan. Null fails every
comparison. NaN compares above every number, so it fails an upper bound but passes a lower-bound-only check.
"""

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterdeck.functions.derived import unrounded_speed
from meterdeck.functions.numeric import rounds_below
from meterdeck.schema import DROPOFF_TIME, PICKUP_TIME, ROUTE_KEY


@dataclass(frozen=True)
class Limits:
    """Validation thresholds for trips. All limits are exclusive except `max_passengers`."""

    min_fare: float = 0
    max_fare: float = 500
    min_distance: float = 0
    max_distance: float = 100
    min_passengers: float = 0
    max_passengers: float = 6
    min_duration: float = 0
    max_duration: float = 180
    max_speed: float = 100


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def _strictly_between(col_name: str, lower: float, upper: float) -> Column:
    value = F.col(col_name)
    return (value > lower) & (value < upper)


def valid_fare(limits: Limits = Limits()) -> Column:
    return _strictly_between("fare_amount", limits.min_fare, limits.max_fare)


def valid_distance(limits: Limits = Limits()) -> Column:
    return _strictly_between("trip_distance", limits.min_distance, limits.max_distance)


def valid_passengers(limits: Limits = Limits()) -> Column:
    passenger_count = F.col("passenger_count")
    return (passenger_count > limits.min_passengers) & (
        passenger_count <= limits.max_passengers
    )


def valid_amounts() -> Column:
    return (F.col("tip_amount") >= 0) & (F.col("total_amount") > 0)


def required_fields(
    col_names: Iterable[str] = (PICKUP_TIME, DROPOFF_TIME, *ROUTE_KEY)
) -> Column:
    return all_of(F.col(name).isNotNull() for name in col_names)


def plausible_duration(limits: Limits = Limits()) -> Column:
    return _strictly_between(
        "trip_duration_mins", limits.min_duration, limits.max_duration
    )


def plausible_speed(limits: Limits = Limits()) -> Column:
    """Check `speed_mph < max_speed` without computing the rounded speed, which most queries do not otherwise need."""
    return rounds_below(
        unrounded_speed(F.col("trip_distance"), F.col("trip_duration_mins")),
        limits.max_speed,
    )


# Maps each upper limit to the rule that enforces it.
UPPER_LIMIT_RULES = {
    "max_fare": valid_fare,
    "max_distance": valid_distance,
    "max_passengers": valid_passengers,
    "max_duration": plausible_duration,
    "max_speed": plausible_speed,
}


def field_rules(limits: Limits = Limits()) -> dict[str, Column]:
    """Return the rules for the source columns, keyed by rule name."""
    return {
        "fare": valid_fare(limits),
        "distance": valid_distance(limits),
        "passengers": valid_passengers(limits),
        "amounts": valid_amounts(),
        "required": required_fields(),
    }


def derived_rules(limits: Limits = Limits()) -> dict[str, Column]:
    """Return the rules for the rounded derived columns, keyed by rule name."""
    return {"duration": plausible_duration(limits), "speed": plausible_speed(limits)}


def has_valid_fields(limits: Limits = Limits()) -> Column:
    """Return true if the row passes all field rules, otherwise false or null."""
    return all_of(field_rules(limits).values())


def is_clean(limits: Limits = Limits()) -> Column:
    """Return true if the row passes all seven rules, otherwise false or null."""
    return has_valid_fields(limits) & all_of(derived_rules(limits).values())


def failed_rules(limits: Limits = Limits()) -> Column:
    """Return the comma-separated names of the rules a row fails, or an empty string for a clean row.

    Duration and speed are meaningless when their source fields are invalid, so they are checked only
    on rows that pass the field rules.
    """

    def concat_failures(rules: dict[str, Column]) -> Column:
        return F.concat_ws(
            ",", *[F.when(rule, None).otherwise(name) for name, rule in rules.items()]
        )

    return F.when(
        has_valid_fields(limits), concat_failures(derived_rules(limits))
    ).otherwise(concat_failures(field_rules(limits)))
