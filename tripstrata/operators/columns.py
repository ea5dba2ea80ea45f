"""Cast, derive and reshape columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, struct, to_date

from tripstrata.functions.numbers import parse_plain_decimal, parse_integer
from tripstrata.functions.sql import labels_where, literal, quoted
from tripstrata.functions.times import parse_timestamp_fixed

_INTEGER_TYPES = (
    "tinyint",
    "byte",
    "smallint",
    "short",
    "int",
    "integer",
    "bigint",
    "long",
)


def parse_as(column: str, sql_type: str) -> Column:
    """Parse a string column as ``sql_type``, returning null for invalid or out-of-range values.

    Numbers must be plain decimals and timestamps must use the standard format. Integer types
    truncate the fraction, while decimal types round half away from zero.
    """
    dtype = sql_type.strip().lower()
    if dtype in _INTEGER_TYPES:
        return parse_integer(column, dtype)
    if dtype in ("float", "double") or dtype.startswith(("decimal", "numeric")):
        return parse_plain_decimal(column, dtype)
    if dtype == "timestamp":
        return parse_timestamp_fixed(column)
    return expr(f"try_cast({quoted(column)} AS {dtype})")


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types; invalid values become null instead of raising an error.

    Column names match case-insensitively and take the casing used in ``types``.
    """
    string_columns = text_columns(df)
    return df.withColumns(
        {
            name: (
                parse_as(name, dtype)
                if name.lower() in string_columns
                else df[quoted(name)].try_cast(dtype)
            )
            for name, dtype in types.items()
        }
    )


def cast_columns_with_failures(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Apply ``cast_columns`` and list the columns it nulled in ``failed_columns``, in schema order."""
    target_columns = {name.lower() for name in types}
    names = [name.lower() for name in df.columns if name.lower() in target_columns]
    not_null_flags = {name: f"_had_{index}" for index, name in enumerate(names)}
    flagged = df.selectExpr(
        "*",
        *(f"{quoted(name)} IS NOT NULL AS {not_null_flags[name]}" for name in names),
    )
    failed = labels_where(
        (name, f"{not_null_flags[name]} AND {quoted(name)} IS NULL") for name in names
    )
    return (
        cast_columns(flagged, types)
        .withColumn("failed_columns", failed)
        .drop(*not_null_flags.values())
    )


def count_cast_losses(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Count the null, unparseable, truncated and intact values when casting each string column."""
    outcomes = ("null", "unreadable", "truncated", "intact")
    converted = df.select(
        *(expr(f"{quoted(name)} AS text_{i}") for i, name in enumerate(types)),
        *(
            parse_as(name, types[name]).alias(f"value_{i}")
            for i, name in enumerate(types)
        ),
    )

    def build_outcome_sql(i: int, dtype: str) -> str:
        is_integer_type = dtype.strip().lower() in _INTEGER_TYPES
        has_fraction = f"contains(text_{i}, '.') AND text_{i} RLIKE '[.]0*[1-9]'"
        return (
            f"CASE WHEN text_{i} IS NULL THEN 0 WHEN value_{i} IS NULL THEN 1"
            f" WHEN {is_integer_type} AND {has_fraction} THEN 2 ELSE 3 END AS outcome_{i}"
        )

    def build_counts_sql(i: int, name: str) -> str:
        fields = (
            f"count_if(outcome_{i} = {code}) AS {outcome}_count"
            for code, outcome in enumerate(outcomes)
        )
        return f"struct({literal(name.lower())} AS column_name, {', '.join(fields)})"

    report_structs = ", ".join(
        build_counts_sql(i, name) for i, name in enumerate(types)
    )
    return (
        converted.selectExpr(
            *(build_outcome_sql(i, dtype) for i, dtype in enumerate(types.values()))
        )
        .selectExpr(f"array({report_structs}) AS report")
        .select(inline("report"))
    )


def with_date(df: DataFrame, timestamp_column: str, date_column: str) -> DataFrame:
    """Add a date column derived from a timestamp column."""
    return df.withColumn(date_column, to_date(timestamp_column))


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns that are evaluated once per row, regardless of downstream filters.

    Predicate pushdown through a projection copies each expression into every place the filter
    references it. Spark does not push these filters below a generator, so a single-row generator
    acts as a barrier.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.drop(*columns).select("*", inline(array(values)))


def text_columns(df: DataFrame) -> set[str]:
    """Return the lowercase names of the string columns."""
    return {name.lower() for name, dtype in df.dtypes if dtype == "string"}


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    return df.toDF(*(name.lower() for name in df.columns))
