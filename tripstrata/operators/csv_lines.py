"""Inspect CSV files line by line to find errors that Spark's CSV reader would hide or fail on.

The input is a line archive (see ``tripstrata.sources.lines``). All columns other than
``line_no`` and ``line_text`` form the file key. A file's header is its first non-blank line, and
its records are the non-blank lines that follow.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, min_by, posexplode, size, when

from tripstrata.functions.csv_fields import (
    csv_field_count,
    split_csv_fields,
    has_unclosed_quote,
)
from tripstrata.functions.numbers import FLOATING_POINT
from tripstrata.functions.sql import array_literal, matches_regex, named_exprs, quoted
from tripstrata.functions.times import STANDARD_PATTERN
from tripstrata.operators.columns import with_columns_once
from tripstrata.operators.joins import lookup_join
from tripstrata.sources.scratch import truncate_lineage

_NOT_BLANK = "trim(line_text) != ''"
_TOP_LEVEL_CSV = "endswith(file_name, '.csv') AND NOT contains(file_name, '/')"
_HEADER_NAMES = "transform(header_fields, name -> lower(trim(name)))"


def top_level_csv_lines(lines: DataFrame) -> DataFrame:
    """Return the lines of the files a strict load would read: ``*.csv`` outside any subfolder."""
    return lines.filter(_TOP_LEVEL_CSV)


def file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header_no`` (line number), ``header_text`` and ``header_fields``."""
    return (
        lines.filter(_NOT_BLANK)
        .groupBy(_file_key_columns(lines))
        .agg(
            *named_exprs(
                header_no="min(line_no)", header_text="min_by(line_text, line_no)"
            )
        )
        .withColumn("header_fields", split_csv_fields("header_text"))
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the records a permissive read would silently pad, truncate or misread, with reasons."""
    headers = (
        file_headers(lines)
        .withColumn("width", size("header_fields"))
        .drop("header_fields")
    )
    field_count = when(~has_unclosed_quote("line_text"), csv_field_count("line_text"))
    problem_sql = """
        CASE WHEN line_text = header_text THEN 'repeated_header'
             WHEN field_count IS NULL THEN 'unclosed_quote'
             WHEN field_count < width THEN 'too_few_fields'
             WHEN field_count > width THEN 'too_many_fields' END AS problem"""
    return (
        with_columns_once(
            _records_with_headers(lines, headers), {"field_count": field_count}
        )
        .selectExpr(
            *map(quoted, _file_key_columns(lines)),
            "line_no",
            problem_sql,
            "field_count",
            "line_text",
        )
        .filter("problem IS NOT NULL")
    )


def records_by_name(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each record using its own file's header, so that reordered columns map correctly.

    Header names are trimmed and matched case-insensitively; duplicates use the first occurrence.
    Values in unexpected columns are kept as ``name=value`` in ``unknown_fields``. Positions are
    resolved once per file, so each record needs only array indexing.
    """
    file_keys = [quoted(name) for name in _file_key_columns(lines)]
    expected_names = array_literal(name.lower() for name in columns)
    layouts = (
        file_headers(lines)
        .selectExpr("*", f"{_HEADER_NAMES} AS names")
        .selectExpr(
            *file_keys,
            "header_no",
            f"transform({expected_names}, name -> int(array_position(names, name)) - 1) AS places",
            "filter(transform(names, (name, place) -> struct(name AS name, place AS place)),"
            f" other -> NOT array_contains({expected_names}, other.name)) AS others",
        )
    )
    value_exprs = (
        f"nullif(get(fields, places[{index}]), '') AS {quoted(name)}"
        for index, name in enumerate(columns)
    )
    unknown_fields_sql = """
        transform(filter(others, other -> get(fields, other.place) != ''),
                  other -> concat(other.name, '=', fields[other.place])) AS unknown_fields"""
    return (
        _records_with_headers(lines, layouts)
        .withColumn("fields", split_csv_fields("line_text"))
        .selectExpr(*file_keys, "line_no", *value_exprs, unknown_fields_sql)
    )


def validate_folders(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report per ``folder`` whether a strict load of ``columns`` can proceed, and if not, why.

    Lines are grouped by file and field count in a single pass. The group with the lowest line
    number contains the header, and records with any other field count are malformed.
    """
    is_csv = expr(_TOP_LEVEL_CSV)
    has_text = expr(_NOT_BLANK)
    field_count_stats = (
        lines.withColumn("csv_file", when(is_csv, col("file_name")))
        .withColumn("width", when(is_csv & has_text, csv_field_count("line_text")))
        .groupBy("folder", "csv_file", "width")
        .agg(
            *named_exprs(
                line_count="count(width)",
                first_no="min(nvl2(width, line_no, NULL))",
                first_text="min_by(line_text, line_no)",
            )
        )
    )
    file_stats = (
        field_count_stats.groupBy("folder", "csv_file")
        .agg(
            *named_exprs(
                records="greatest(sum(line_count) - 1, 0)",
                malformed="coalesce(sum(line_count) - min_by(line_count, first_no), 0)",
                header_text="min_by(first_text, first_no)",
            )
        )
        .withColumn("header_fields", split_csv_fields("header_text"))
    )
    expected_names = array_literal(name.lower() for name in columns)
    status_sql = """
        CASE WHEN csv_files = 0 THEN 'no_files'
             WHEN bad_headers > 0 THEN 'bad_header'
             WHEN malformed_records > 0 THEN 'malformed'
             ELSE 'ok' END AS status"""
    return (
        file_stats.groupBy("folder")
        .agg(
            *named_exprs(
                csv_files="count(csv_file)",
                records="sum(records)",
                malformed_records="sum(malformed)",
                bad_headers=f"count_if({_HEADER_NAMES} != {expected_names})",
            )
        )
        .selectExpr("*", status_sql)
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, per ``folder`` and field position.

    Column names come from the header of the folder's first file, as they would in a load.
    """
    headers = truncate_lineage(file_headers(lines))
    is_timestamp = f"{matches_regex('value', STANDARD_PATTERN)} AND try_cast(value AS timestamp) IS NOT NULL"
    # Rank each value by its narrowest type. Numeric types widen from int to bigint to double,
    # while a timestamp column must contain only timestamps.
    type_rank_sql = f"""
        CASE WHEN contains(value, ':') THEN if({is_timestamp}, 4, 5)
             WHEN NOT {matches_regex("value", FLOATING_POINT)} THEN 5
             WHEN contains(value, '.') OR try_cast(value AS bigint) IS NULL THEN 3
             WHEN try_cast(value AS bigint) BETWEEN {-(2**31)} AND {2**31 - 1} THEN 1
             ELSE 2 END AS kind"""
    inferred_type_sql = """
        CASE WHEN widest <= 3 THEN elt(widest, 'int', 'bigint', 'double')
             WHEN narrowest = 4 AND widest = 4 THEN 'timestamp'
             ELSE 'string' END AS inferred_type"""
    type_ranks = (
        _records_with_headers(lines, headers)
        .select(
            "folder", posexplode(split_csv_fields("line_text")).alias("place", "value")
        )
        .filter("value != ''")
        .selectExpr("folder", "place", type_rank_sql)
        .groupBy("folder", "place")
        .agg(*named_exprs(narrowest="min(kind)", widest="max(kind)"))
    )
    return (
        headers.groupBy("folder")
        .agg(min_by("header_fields", "file_name").alias("names"))
        .select("folder", posexplode("names").alias("place", "column_name"))
        .join(type_ranks, ["folder", "place"], "left")
        .selectExpr("folder", "place + 1 AS position", "column_name", inferred_type_sql)
    )


def _file_key_columns(lines: DataFrame) -> list[str]:
    return [name for name in lines.columns if name not in ("line_no", "line_text")]


def _records_with_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join each record to its file's header metadata."""
    joined = lookup_join(lines.filter(_NOT_BLANK), headers, _file_key_columns(lines))
    return joined.filter("line_no > header_no")
