"""CSV readers with permissive text parsing or strict typed parsing."""

from collections.abc import Sequence
from itertools import chain, repeat

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_csv, lower, split, translate, when
from pyspark.sql.types import StringType, StructField, StructType

from tripstrata.functions.csv_fields import truncate_csv_fields
from tripstrata.functions.sql import literal, quoted
from tripstrata.schema import SOURCE_FILE
from tripstrata.sources.layers import check_not_overwriting_input
from tripstrata.sources.lines import PIECE_PATH_PATTERN, file_name_from_folder
from tripstrata.sources.storage import Storage, join, escape_glob

# With Unicode noncharacters as the separator and quote, the CSV reader returns each line unparsed
# while still skipping headers and blank lines. One record per line keeps large files splittable
# and stops an unbalanced quote from affecting other lines.
LINE_SCHEMA = "line string"
LINE_OPTIONS = {
    "header": True,
    "sep": "\ufdd0",
    "quote": "\ufdd1",
    "recursiveFileLookup": True,
}


def read_csv_permissive(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read a CSV file, or a directory recursively, without failing on malformed records.

    Short records are padded with nulls and any number of extra fields are dropped. Without a
    schema, columns are strings named from the header. With a schema, fields are matched by
    position.
    """
    if schema is None:
        schema = spark.read.csv(
            path, header=True, escape='"', recursiveFileLookup=True
        ).schema
    return split_records(
        spark.read.options(**LINE_OPTIONS).csv(path, LINE_SCHEMA), schema
    )


def split_records(lines_df: DataFrame, schema: StructType | str) -> DataFrame:
    """Parse the leading CSV fields of each ``line`` in a batch or streaming DataFrame.

    Empty and missing fields become null. Only lines containing a quote need Spark's CSV parser.
    """
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    string_schema = ", ".join(f"_{index} string" for index in range(len(fields)))
    parsed = from_csv(
        truncate_csv_fields("line", len(fields)), string_schema, {"escape": '"'}
    )
    tokenized_df = lines_df.select(
        split("line", ",", len(fields) + 1).alias("plain"),
        when(col("line").contains('"'), parsed).alias("parsed"),
    )
    return tokenized_df.selectExpr(
        *(
            f"try_cast(if(parsed IS NULL, nullif(get(plain, {index}), ''), parsed._{index})"
            f" AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for index, field in enumerate(fields)
        )
    )


def read_csv_strict(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: str | None = None,
    escape: str = '"',
) -> DataFrame:
    """Read CSV files as a typed DataFrame, failing on malformed records or mismatched headers.

    Without a schema, types are inferred from all values, which costs an extra pass. Spark only
    validates the fields that a query reads, so write every column to fully validate the records.
    ``escape`` is the character that escapes a quote inside a quoted field.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    options = {
        "header": True,
        "enforceSchema": False,
        "escape": escape,
        "mode": "FAILFAST",
    }
    options["recursiveFileLookup"] = True
    df = spark.read.csv(paths, schema, inferSchema=schema is None, **options)
    if schema is None and {dtype for _, dtype in df.dtypes} == {"string"}:
        inferred_schema = _infer_without_headers(spark, paths, df.columns, escape)
        return spark.read.csv(paths, inferred_schema, **options)
    return df


def read_csv_dir(
    spark: SparkSession, directory: str, schema: str | None = None, escape: str = '"'
) -> DataFrame:
    """Read a directory's top-level ``*.csv`` files with strict parsing."""
    return read_csv_strict(spark, csv_files_in(spark, directory), schema, escape)


def csv_files_in(spark: SparkSession, directory: str) -> list[str]:
    """List a directory's top-level ``*.csv`` files, including restored ones, as glob-escaped paths.

    Raises ``FileNotFoundError`` if there are none, and ``ValueError`` for names that start with
    ``_`` or ``.``, which Spark would silently skip.
    """
    names = []
    for entry in Storage(spark, directory).entries(directory):
        name = file_name_from_folder(entry.name) if entry.is_folder else entry.name
        if name and name.endswith(".csv") and "/" not in name:
            names.append(entry.name)
    if not names:
        raise FileNotFoundError(f"There is no *.csv file directly in {directory}")
    if hidden_names := [name for name in names if name.startswith(("_", "."))]:
        raise ValueError(
            f"Spark cannot read {', '.join(hidden_names)} in {directory} under that name"
        )
    return [escape_glob(join(directory, name)) for name in names]


def write_csv(df: DataFrame, directory: str, escape: str = '"') -> None:
    """Overwrite a directory with CSV files, each with a header. Values must have no line breaks.

    All values are quoted to preserve whitespace and keep records distinct from the header.
    """
    check_not_overwriting_input(df, directory)
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.csv(
        directory,
        "overwrite",
        header=True,
        quoteAll=True,
        escape=escape,
        **whitespace_options,
    )


def with_source_file(df: DataFrame) -> DataFrame:
    """Add ``_source_file``: each row's input file path, or the directory of a restored file."""
    source_path_sql = f"regexp_replace(input_file_name(), {literal(PIECE_PATH_PATTERN)}, {literal('$1')})"
    return df.withColumn(SOURCE_FILE, expr(source_path_sql))


def _infer_without_headers(
    spark: SparkSession, paths: list[str], column_names: list[str], escape: str
) -> StructType:
    """Infer the schema after filtering out header rows, regardless of case or quoting.

    Spark's inference skips only exact copies of the first header. A header that differs in case
    or quoting is treated as data, causing every column to be inferred as a string.
    """
    normalized_line = lower(translate("value", '"', ""))
    records_df = spark.read.text(paths, recursiveFileLookup=True).filter(
        normalized_line != ",".join(column_names).lower()
    )
    # Only the JVM reader can parse lines from a DataFrame without passing them through Python.
    jvm_lines = getattr(records_df._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    jvm_reader = spark.read.options(inferSchema=True, escape=escape)._jreader
    inferred_types = [
        field.dataType for field in DataFrame(jvm_reader.csv(jvm_lines), spark).schema
    ]
    dtypes = chain(inferred_types, repeat(StringType()))
    return StructType(
        [StructField(name, dtype) for name, dtype in zip(column_names, dtypes)]
    )
