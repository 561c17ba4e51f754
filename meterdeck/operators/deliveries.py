"""List monthly deliveries, detect schema drift and union deliveries under a common schema."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lossless widening targets for each type, narrowest first.
WIDER_TYPES = {
    "tinyint": ("smallint", "int", "bigint", "float", "double"),
    "smallint": ("int", "bigint", "float", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
}
# Counts arrive as bigint in some deliveries and double in others. Each cast is checked for precision loss on read.
_CHECKED_WIDER_TYPES = WIDER_TYPES | {"bigint": ("double",)}


class SchemaChange(NamedTuple):
    """A column change relative to the first delivery: `missing`, `new` or `retyped`."""

    delivery: str
    column: str
    change: str
    expected_type: str | None
    found_type: str | None


def delivery_months(df: DataFrame) -> list[date]:
    """Return the distinct `file_month` values in ascending order. Collects at most twelve rows per year of data."""
    return sorted(month for (month,) in df.select("file_month").distinct().collect())


def _column_types(delivery: DataFrame) -> dict[str, str]:
    return {name.lower(): data_type for name, data_type in delivery.dtypes}


def detect_schema_drift(deliveries: Mapping[str, DataFrame]) -> list[SchemaChange]:
    """Return each delivery's schema changes relative to the first delivery. Column names are case-insensitive."""
    expected = _column_types(next(iter(deliveries.values())))
    drift = []
    for name, delivery in deliveries.items():
        actual = _column_types(delivery)
        for column in expected | actual:
            if expected.get(column) != actual.get(column):
                change = (
                    "missing"
                    if column not in actual
                    else "new" if column not in expected else "retyped"
                )
                drift.append(
                    SchemaChange(
                        name, column, change, expected.get(column), actual.get(column)
                    )
                )
    return drift


def common_types(
    deliveries: Mapping[str, DataFrame], wider_types: Mapping[str, tuple] = WIDER_TYPES
) -> dict[str, str]:
    """Return the narrowest type for each column that losslessly represents its values across all deliveries."""
    types_by_column: dict[str, list[str]] = {}
    for delivery in deliveries.values():
        for column, data_type in _column_types(delivery).items():
            types_by_column.setdefault(column, []).append(data_type)

    resolved_types = {}
    for column, types in types_by_column.items():
        cast_options = [
            (data_type, *wider_types.get(data_type, ())) for data_type in types
        ]
        compatible_types = [
            candidate
            for candidate in cast_options[0]
            if all(candidate in targets for targets in cast_options)
        ]
        if not compatible_types:
            raise ValueError(
                f"Column {column} cannot hold {' and '.join(sorted(set(types)))} without loss"
            )
        resolved_types[column] = compatible_types[0]
    return resolved_types


def conform_deliveries(deliveries: Mapping[str, DataFrame]) -> DataFrame:
    """Union all deliveries under a common schema, recording each delivery's name in `source_table`."""
    target_types = common_types(deliveries)

    def conform(name: str, delivery: DataFrame) -> DataFrame:
        source_types = _column_types(delivery)
        columns = [
            (F.col(column) if column in source_types else F.lit(None))
            .cast(data_type)
            .alias(column)
            for column, data_type in target_types.items()
        ]
        return delivery.select(F.lit(name).alias("source_table"), *columns)

    return reduce(
        DataFrame.unionByName,
        [conform(name, delivery) for name, delivery in deliveries.items()],
    )


def widen_columns(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Widen columns to `target_types`, keyed by lowercase column name. A lossy cast raises an error on read."""
    casts = {}
    for name, source_type in df.dtypes:
        target_type = target_types.get(name.lower())
        if target_type in WIDER_TYPES.get(source_type, ()):
            casts[name] = F.col(name).cast(target_type)
        elif target_type in _CHECKED_WIDER_TYPES.get(source_type, ()):
            is_lossless = (
                F.col(name)
                .cast(target_type)
                .try_cast(source_type)
                .eqNullSafe(F.col(name))
            )
            cast_error = F.raise_error(
                f"Column {name} holds a value that {target_type} cannot"
            )
            casts[name] = F.when(is_lossless, F.col(name).cast(target_type)).otherwise(
                cast_error
            )
    return df.withColumns(casts) if casts else df


def union_with_schema_merge(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by name, widening to common types and filling missing columns with nulls."""
    if len(dfs) == 1:
        return dfs[0]
    target_types = common_types(
        {str(index): df for index, df in enumerate(dfs)}, _CHECKED_WIDER_TYPES
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [widen_columns(df, target_types) for df in dfs],
    )
