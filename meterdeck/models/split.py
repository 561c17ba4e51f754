"""Deterministic, hash-based dataset splits.

`randomSplit` depends on the input file layout, even with a seed. Assigning rows by hash keeps splits stable
across runs, retries and layouts, and adding rows never reassigns existing ones.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterdeck.functions.numeric import uniform_hash
from meterdeck.models.moments import Moments, compute_grouped_moments
from meterdeck.sources.scratch import materialize

COPIES_PER_BLOCK = 500_000


@dataclass(frozen=True)
class Split:
    """Rows labelled with their `split_name`. `measures` are the numeric columns used by a model."""

    rows: DataFrame
    measures: Sequence[str]

    @cached_property
    def moments(self) -> Mapping[str, Moments]:
        """Moments of each non-empty split, computed in a single scan."""
        return dict(
            sorted(
                compute_grouped_moments(self.rows, self.measures, "split_name").items()
            )
        )

    def part(self, name: str) -> DataFrame:
        return self.rows.where(F.col("split_name") == name).drop("split_name")

    def size(self, name: str) -> int:
        return self.moments[name].count if name in self.moments else 0


def number_duplicates(df: DataFrame) -> DataFrame:
    """Add a `copy` index to distinguish duplicate rows. Large duplicate groups are exploded across multiple tasks."""
    counts = materialize(df.groupBy(*df.columns).agg(F.count("*").alias("copies")))
    last_index = F.col("copies") - 1
    start = F.col("start")
    block_size = F.lit(COPIES_PER_BLOCK)
    blocks = counts.withColumn("start", F.lit(0))
    skewed_groups = counts.where(last_index >= block_size)
    if skewed_groups.count():
        extra_blocks = skewed_groups.withColumn(
            "start", F.explode(F.sequence(block_size, last_index, block_size))
        )
        n_partitions = df.sparkSession.sparkContext.defaultParallelism
        blocks = blocks.union(
            extra_blocks.repartition(n_partitions, *df.columns, start)
        )
    return blocks.select(
        *df.columns,
        F.explode(F.sequence(start, F.least(start + block_size - 1, last_index))).alias(
            "copy"
        ),
    )


def deal(
    df: DataFrame,
    fractions: Mapping[str, float],
    seed: int,
    key: Sequence[str] = (),
    measures: Sequence[str] = (),
) -> Split:
    """Assign rows to named splits in approximately the given `fractions`.

    With a `key`, assignment depends only on the seed and key, so rows with equal keys share a split and no shuffle
    is needed. Without one, each row is assigned independently by hashing the seed, its values and its duplicate
    index, so the fractions hold even for heavily duplicated rows. `measures` defaults to all non-key columns.
    """
    if key:
        source_df, split_hash = df, uniform_hash(F.lit(seed), *key)
    else:
        # The hash skips nulls, so the first copy gets the same split as it would without duplicates.
        source_df, split_hash = number_duplicates(df), uniform_hash(
            F.lit(seed), *df.columns, F.nullif("copy", F.lit(0))
        )
    split_index = sum(
        [
            (split_hash >= bound).cast("int")
            for bound in accumulate(list(fractions.values())[:-1])
        ],
        F.lit(0),
    )
    assigned_df = source_df.select(
        *df.columns, F.lit(list(fractions))[split_index].alias("split_name")
    )
    return Split(assigned_df, measures or df.drop(*key).columns)


def train_test_split(
    df: DataFrame,
    train_fraction: float = 0.8,
    seed: int = 42,
    key: Sequence[str] = (),
    measures: Sequence[str] = (),
) -> Split:
    """Assign rows to `train` and `test` splits using `deal`."""
    return deal(
        df, {"train": train_fraction, "test": 1 - train_fraction}, seed, key, measures
    )
