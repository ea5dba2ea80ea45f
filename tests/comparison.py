"""Order-insensitive table comparison, with a tolerance for floating-point rounding in sums."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tripstrata.sources.dataset import TABLE_SCHEMAS

_SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "varchar[]": "array<string>",
}


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in Spark's output order, with timestamps as naive UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(
        zip(
            *(
                [_strip_timezone(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def collect_column(df: DataFrame, name: str) -> list:
    return [value for (value,) in rows(df, name)]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    actual_rows = sorted(
        rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"


def open_dataset(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    with open_dataset(data_dir) as connection:
        schema_rows = connection.sql(f"DESCRIBE {sql}").fetchall()
        expected = connection.sql(sql).fetchall()
    expected_types = {
        name: _SPARK_TYPE_NAMES.get(dtype.lower(), dtype.lower())
        for name, dtype, *_ in schema_rows
    }
    assert dict(actual.dtypes) == expected_types, set(actual.dtypes) ^ set(
        expected_types.items()
    )
    assert_same_rows(rows(actual, *expected_types), expected)


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, since floats may differ by rounding error."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.9g}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want
