"""Data profiling for raw tables: shape, types, missing values and distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterdeck.functions.numeric import is_finite
from meterdeck.operators.quantiles import unpivot_measures, quantile, rank_values
from meterdeck.operators.ranking import ascending, top_k, total_over
from meterdeck.schema import PROFILED_MEASURES
from meterdeck.sources.scratch import create_local_df

_WHOLE_TYPES = ("tinyint", "smallint", "int", "bigint")
_FLOATING_TYPES = ("float", "double")


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _is_missing(name: str, data_type: str) -> Column:
    value = _quoted_column(name)
    return (
        value.isNull() | F.isnan(value)
        if data_type in _FLOATING_TYPES
        else value.isNull()
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Return the row and column counts. For Parquet files, these come from footer metadata."""
    return df.agg(
        F.count("*").alias("row_count"), F.lit(len(df.columns)).alias("column_count")
    )


def column_types(df: DataFrame) -> DataFrame:
    """Return each column's position, name and type from the schema, without scanning data."""
    columns = [
        (position, *column) for position, column in enumerate(df.dtypes, start=1)
    ]
    return create_local_df(
        df.sparkSession, columns, "position int, column_name string, data_type string"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type and null or NaN count, plus the table's shape."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(data_type).alias("data_type"),
            F.count_if(_is_missing(name, data_type)).alias("missing_count"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return (
        df.agg(F.count("*").alias("row_count"), F.array(*column_stats).alias("columns"))
        .select(
            "row_count",
            F.lit(len(column_stats)).alias("column_count"),
            F.inline("columns"),
        )
        .select(
            "column_name",
            "position",
            "data_type",
            "row_count",
            "column_count",
            "missing_count",
        )
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return each column's count and share of null or NaN values, sorted by count descending."""
    missing_share = F.try_divide("missing_count", "row_count").alias("missing_share")
    sorted_profile = profile_columns(df).orderBy(F.desc("missing_count"), "position")
    return sorted_profile.select("column_name", "missing_count", missing_share)


def get_first_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first `n` rows sorted by `order_by`, independent of storage order."""
    return top_k(df, ascending(*order_by), n)


def describe_numeric(
    df: DataFrame, measures: Sequence[str] = PROFILED_MEASURES
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of each measure's finite values."""
    finite_values = unpivot_measures(df, measures).where(is_finite(F.col("value")))
    squared_deviations = F.sum(
        (F.col("value") - F.col("mean_value")) ** 2 * F.col("occurrences")
    )
    stats = (
        rank_values(finite_values, "measure")
        .withColumn("mean_value", F.col("value_sum") / F.col("value_count"))
        .groupBy("measure")
        .agg(
            F.max("value_count").alias("value_count"),
            F.max("mean_value").alias("mean_value"),
            F.sqrt(F.try_divide(squared_deviations, F.max("value_count") - 1)).alias(
                "std_dev"
            ),
            F.min("value").alias("min_value"),
            quantile(0.25).alias("p25"),
            quantile(0.5).alias("p50"),
            quantile(0.75).alias("p75"),
            F.max("value").alias("max_value"),
        )
    )
    all_measures = create_local_df(
        df.sparkSession, [(name,) for name in measures], "measure string"
    )
    return all_measures.join(stats, "measure", "left").fillna({"value_count": 0})


def distinct_values(df: DataFrame, *columns: str) -> DataFrame:
    """Return each distinct value of the given columns with its `row_count`, in a single scan.

    Integers go in `whole_value`, floats in `number_value` and other types in `text_value`.
    For a null value, all three are null.
    """
    value_types = {
        "whole_value": "bigint",
        "number_value": "double",
        "text_value": "string",
    }

    def build_value_struct(name: str, data_type: str) -> Column:
        target_type = (
            "bigint"
            if data_type in _WHOLE_TYPES
            else "double" if data_type in _FLOATING_TYPES else "string"
        )
        values = [
            (_quoted_column(name) if dtype == target_type else F.lit(None))
            .cast(dtype)
            .alias(field)
            for field, dtype in value_types.items()
        ]
        return F.struct(F.lit(name).alias("column_name"), *values)

    structs = [
        build_value_struct(*column)
        for column in df.select(*map(_quoted_column, dict.fromkeys(columns))).dtypes
    ]
    values = df.select(F.inline(F.array(*structs)))
    return values.groupBy(*values.columns).agg(F.count("*").alias("row_count"))


def summarize_lookup_boroughs(zones: DataFrame) -> DataFrame:
    """Count locations and distinct zone names per borough in the zone lookup."""
    boroughs = zones.groupBy("borough").agg(
        F.count("*").alias("location_count"),
        F.count_distinct("zone").alias("name_count"),
    )
    return boroughs.withColumn("total_locations", total_over("location_count"))
