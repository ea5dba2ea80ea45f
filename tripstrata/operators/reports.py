"""Sorting, counting and preview helpers for reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_first, count, desc_nulls_last


def sort_by_date(df: DataFrame, column: str) -> DataFrame:
    """Sort by date in ascending order, with nulls first."""
    return df.orderBy(asc_nulls_first(column))


def sort_by_metric(
    df: DataFrame, column: str, ties: Sequence[Column | str] = ()
) -> DataFrame:
    """Sort in descending order, with NaN first and nulls last, using ``ties`` as tiebreakers."""
    return df.orderBy(desc_nulls_last(column), *ties)


def preview(
    df: DataFrame, num_rows: int = 20, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the first ``num_rows`` rows by ``order_by``.

    Without an ordering, the rows are arbitrary and the scan stops early.
    """
    return (df.orderBy(*order_by) if order_by else df).limit(num_rows)


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(count("*").alias("row_count"))
