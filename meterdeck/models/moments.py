"""Sufficient statistics for linear regression: counts, means and covariances.

Spark computes them in a single scan, shuffling one row per task and group. Moments from different
groups merge exactly, so folds, months and their unions need no additional scans.
"""

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORIGIN_SAMPLE_ROWS = 25


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariance. Covariance is exactly zero for constant columns."""

    columns: tuple[str, ...]
    count: int
    mean: np.ndarray
    covariance: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        count = self.count + other.count
        weight = other.count / count
        mean_delta = other.mean - self.mean
        within_cov = (1 - weight) * self.covariance + weight * other.covariance
        between_cov = weight * (1 - weight) * np.outer(mean_delta, mean_delta)
        return Moments(
            self.columns,
            count,
            self.mean + weight * mean_delta,
            within_cov + between_cov,
        )

    @property
    def deviation(self) -> np.ndarray:
        return np.sqrt(np.maximum(np.diag(self.covariance), 0))

    @property
    def scale(self) -> np.ndarray:
        """Standardisation scale for each column: its standard deviation, or 1 if it is constant."""
        return np.where(self.deviation > 0, self.deviation, 1.0)

    @property
    def correlation(self) -> np.ndarray:
        """Pearson correlation matrix, with zeros for constant columns."""
        return np.clip(self.covariance / np.outer(self.scale, self.scale), -1, 1)


def merge_moments(moments: Iterable[Moments]) -> Moments:
    return reduce(operator.add, moments)


def compute_grouped_moments(
    df: DataFrame, columns: Sequence[str], *keys: str
) -> dict[object, Moments]:
    """Compute the moments of `columns` per group, for low-cardinality keys such as month, hour or fold.

    The result is keyed by the group's value if there is exactly one grouping key, and by a tuple otherwise.
    """
    values = [F.col(name).cast("double") for name in columns]
    # Sums of products lose precision far from zero, so centre the values on a sample median.
    sample_rows = df.select(*values).head(ORIGIN_SAMPLE_ROWS)
    if not sample_rows:
        return {}
    origin = np.median(np.array(sample_rows), axis=0)
    centred = [value - float(centre) for value, centre in zip(values, origin)]
    upper_indices = np.triu_indices(len(columns))

    group_stats = df.groupBy(*keys).agg(
        F.count("*"),
        F.array(*map(F.min, values)),
        F.array(*map(F.max, values)),
        F.array(*map(F.sum, centred)),
        F.array(*[F.sum(centred[i] * centred[j]) for i, j in zip(*upper_indices)]),
    )
    moments = {}
    for (
        *group,
        count,
        min_values,
        max_values,
        sums,
        product_sums,
    ) in group_stats.collect():
        offset = np.array(sums) / count
        has_variance = np.less(min_values, max_values)
        second_moments = np.empty((len(columns), len(columns)))
        second_moments[upper_indices] = second_moments.T[upper_indices] = (
            np.array(product_sums) / count
        )
        covariance = (second_moments - np.outer(offset, offset)) * np.outer(
            has_variance, has_variance
        )
        mean = np.where(has_variance, origin + offset, min_values)
        moments[group[0] if len(keys) == 1 else tuple(group)] = Moments(
            tuple(columns), count, mean, covariance
        )
    return moments


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Compute the moments over all rows, or return None if `df` is empty."""
    return compute_grouped_moments(df, columns).get(())
