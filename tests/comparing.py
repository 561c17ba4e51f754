"""Helpers for comparing Spark results with DuckDB results and with each other."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterdeck.queries import duckdb_sql, loading
from meterdeck.schema import DATASET_SCHEMAS


def run_duckdb(sql, data_dir):
    with duckdb.connect() as connection:
        for name in DATASET_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def expected_clean_trips(data_dir):
    """Return the clean trips as a pandas DataFrame, computed with DuckDB rather than Spark."""
    return run_duckdb(duckdb_sql(loading.clean_trips), data_dir).to_pandas()


def _sort_for_comparison(table):
    """Sort by non-float columns first so that floating-point error cannot reorder rows."""
    columns = {
        name: (
            pc.binary_join(column.cast(pa.list_(pa.string())), ",")
            if pa.types.is_list(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])


def assert_same_rows(actual, expected):
    """Assert equal schemas and rows, ignoring row order. Floats use a tolerance; null and NaN are distinct."""
    actual, expected = (
        _sort_for_comparison(t if isinstance(t, pa.Table) else t.toArrow())
        for t in (actual, expected)
    )
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null() == expected[name].is_null(), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual[name] == expected[name], name


def assert_matches_sql(spark, query, data_dir):
    assert_same_rows(
        query(spark, str(data_dir)), run_duckdb(duckdb_sql(query), data_dir)
    )


def column(df, name):
    """Collect the values of one column in ascending order."""
    return sorted(row[name] for row in df.collect())


def get_file_mtimes(folder):
    """Map every file under `folder` to its modification time, to detect whether a job changed it."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def design_matrix(trips, features):
    return np.column_stack([np.ones(len(trips)), trips[list(features)].to_numpy(float)])


def least_squares_terms(trips, label, features):
    """Fit ordinary least squares with NumPy and return the intercept and coefficients."""
    design = design_matrix(trips, features)
    scale = np.abs(design).max(axis=0)
    return (
        np.linalg.lstsq(design / scale, trips[label].to_numpy(float), rcond=1e-13)[0]
        / scale
    )


def least_squares_errors(train, test, label, features):
    return test[label].to_numpy() - design_matrix(test, features) @ least_squares_terms(
        train, label, features
    )


def rmse(errors):
    return float(np.sqrt(np.mean(np.square(errors))))
