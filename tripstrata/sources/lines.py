"""Line archives: text files stored as rows of ``file_name``, ``line_no`` and ``line_text``.

Archives support tracing errors to their source line, and restoring and reloading a delivery.
"""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, struct

from tripstrata.functions.sql import literal, named_exprs, quoted
from tripstrata.sources.scratch import materialize
from tripstrata.sources.storage import Storage

LINES_PER_PIECE = 500_000
# Matches the end of a piece's path and captures the directory that represents the whole file.
PIECE_PATH_PATTERN = r"(/file=[^/]*)/piece=-?[0-9]+/[^/]*$"

_FILE_PREFIX = "file="


def read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read all files under a directory as a line archive. ``file_name`` is the relative path.

    Line numbers are derived from positions within each input split and a running total of the
    splits' line counts, so a large file never has to pass through a single task.
    """
    text_df = spark.read.text(directory, recursiveFileLookup=True)
    lines_df = materialize(
        text_df.select(
            expr(_relative_path_sql(spark, "_metadata.file_path", directory)).alias(
                "file_name"
            ),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line_text"),
        )
    )
    split_window = Window.partitionBy("file_name").orderBy("split")
    splits_df = (
        lines_df.groupBy("file_name", "split")
        .agg(*named_exprs(size="count(*)", last_position="max(position)"))
        .withColumn("last_line_no", F.sum("size").over(split_window))
    )
    return lines_df.join(splits_df, ["file_name", "split"]).selectExpr(
        "file_name", "last_line_no - (last_position - position) AS line_no", "line_text"
    )


def restore_files(
    lines_df: DataFrame, directory: str, lines_per_piece: int = LINES_PER_PIECE
) -> None:
    """Restore each archived CSV file as a ``file=<name>`` directory partitioned by ``piece``.

    Every piece starts with the file's header, so large files can be restored and read in parallel.
    The CSV readers treat each directory as one file. Characters that would hide a name from Spark
    or allow path traversal are escaped; ``archived_name`` decodes them.
    """
    pieces_df = lines_df.selectExpr(
        "file_name",
        f"(line_no - 1) div {lines_per_piece} AS piece",
        "line_no",
        "line_text",
    )
    outside_first_piece_df = lines_df.filter(
        f"line_no NOT BETWEEN 1 AND {lines_per_piece}"
    )
    if not outside_first_piece_df.isEmpty():
        pieces_df = pieces_df.unionByName(_repeated_headers(pieces_df))
    escaped_name_sql = "replace(replace(replace(url_encode(file_name), '+', '%20'), '*', '%2A'), '%', '~')"
    (
        pieces_df.withColumn("file", expr(escaped_name_sql))
        .repartition("file", "piece")
        .sortWithinPartitions("file", "piece", "line_no")
        .select("file", "piece", "line_text")
        .write.partitionBy("file", "piece")
        .option("maxRecordsPerFile", 0)
        .mode("append")
        .text(directory)
    )


def file_name_from_folder(folder_name: str) -> str | None:
    """Decode ``file_name`` from a restored file's directory name; return None for other names."""
    if not folder_name.startswith(_FILE_PREFIX):
        return None
    return unquote(folder_name.removeprefix(_FILE_PREFIX).replace("~", "%"))


def archived_name(path_column: str) -> Column:
    """Extract the original ``file_name`` from a column of restored file paths."""
    escaped_name_sql = f"substring_index({quoted(path_column)}, '/{_FILE_PREFIX}', -1)"
    return expr(f"url_decode(replace({escaped_name_sql}, '~', '%'))")


def _repeated_headers(pieces_df: DataFrame) -> DataFrame:
    """Return a copy of each file's header row for every piece after the one that contains it."""
    return (
        pieces_df.filter("trim(line_text) != ''")
        .groupBy("file_name", "piece")
        .agg(F.min(struct("line_no", "line_text")).alias("first"))
        .withColumn("header", F.min("first").over(Window.partitionBy("file_name")))
        .filter("first.line_no > header.line_no")
        .select("file_name", "piece", "header.*")
    )


def _relative_path_sql(spark: SparkSession, uri_sql: str, base_dir: str) -> str:
    """Build a SQL expression that converts a file URI to a decoded path relative to ``base_dir``."""
    depth = Storage(spark, base_dir).depth(base_dir)
    prefix_pattern = literal(f"^[^/]*(?://[^/]*)?+(?:/[^/]+){{{depth}}}/")
    return f"url_decode(replace(regexp_replace({uri_sql}, {prefix_pattern}, ''), '+', '%2B'))"
