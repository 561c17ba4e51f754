"""Rounding helpers and checks for null, NaN and infinite values."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tolerance for comparing monetary amounts; smaller differences are floating-point error.
HALF_A_CENT = 0.005


def round_to_hundredths(value: Column) -> Column:
    """Compute `round(value, 2)` for non-negative doubles using only floating-point arithmetic.

    Spark's `round` builds a BigDecimal from each value's string form, which doubles the time to scan
    the trips. A double's shortest decimal representation reaches a rounding midpoint exactly when the
    double reaches that midpoint's nearest double, so a single comparison gives the same result.
    """
    lower_hundredths = F.rint(value * 100 - 0.5)
    should_round_up = value >= (lower_hundredths + 0.5) / 100
    return (lower_hundredths + should_round_up.cast("double")) / 100


def rounds_below(value: Column, limit: float) -> Column:
    """Check `round_to_hundredths(value) < limit` with a single comparison that is cheap to re-evaluate in a filter."""
    if math.isinf(limit):
        return value < limit
    return value < (math.ceil(Decimal(str(limit)) * 100) - 0.5) / 100


def round_mean(mean: Column) -> Column:
    """Round a mean half up to two decimals, independently of summation order.

    Floating-point error is removed first; otherwise a mean on a half-cent tie could round differently between runs.
    """
    return F.round(F.round(mean, 9), 2)


def percentage(count: Column, total: Column) -> Column:
    """Return 100 * count / total, rounded half up to one decimal using exact integer arithmetic."""
    return F.call_function("div", count * 2000 + total, total * 2) / 10


def is_finite(value: Column) -> Column:
    """Check that a value is not null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return value.isNotNull() & (F.abs(value.cast("double")) < math.inf)


def finite_or_zero(value: Column) -> Column:
    return F.when(is_finite(value), value).otherwise(0.0)


def uniform_hash(*cols: Column | str) -> Column:
    """Hash the given columns to a deterministic pseudo-random number in (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / float(2**52)
