"""Helpers to compare Spark and DuckDB results by schema and rows, ignoring row order."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from shelfloom.schemas import TABLES
from shelfloom.settings import NUM_BUCKETS


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the exported tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{source}'")
        return connection.sql(query).to_arrow_table()


def to_normalized_matrix(buckets: pd.Series, weights: pd.Series) -> pd.DataFrame:
    """Convert sparse vectors to L2-normalized dense rows. Empty vectors become zero rows."""
    matrix = np.zeros((len(buckets), NUM_BUCKETS))
    for row, indices, values in zip(matrix, buckets, weights):
        row[indices] = values / np.linalg.norm(values)
    return pd.DataFrame(matrix, buckets.index)


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str | Path) -> None:
    assert_same_table(actual_df.toArrow(), run_sql(query, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    actual_schema, expected_schema = (
        from_arrow_schema(table.schema).simpleString() for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[list]:
    def sort_key(row: list) -> tuple[str, str]:
        non_floats = [value for value in row if not _contains_float(value)]
        return repr(non_floats), repr(
            [f"{value:.6g}" for value in row if isinstance(value, float)]
        )

    return sorted((list(row.values()) for row in table.to_pylist()), key=sort_key)


def _contains_float(value: object) -> bool:
    return (
        any(map(_contains_float, value))
        if isinstance(value, list)
        else isinstance(value, float)
    )


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return left == right
