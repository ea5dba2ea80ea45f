"""CSV export of valid trips, with round-trip verification."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json, xxhash64

from tripstrata.functions.sql import named_exprs
from tripstrata.jobs.refresh import load_strict_bronze
from tripstrata.schema import TEXT_SCHEMA, TRIP_COLUMNS
from tripstrata.sources.csv_files import write_csv
from tripstrata.sources.layers import read_layer
from tripstrata.trips.audit import audit_trips, valid_trips


def export_valid_trips(
    spark: SparkSession,
    bronze_path: str,
    export_dir: str,
    reloaded_path: str,
    escape: str = "\\",
) -> None:
    """Export the raw values of valid trips to CSV, then verify the files with a strict reload.

    Line breaks in a value become spaces, and empty strings are reloaded as null. Raises
    ``ValueError`` if the reloaded table differs from the exported rows in any other way.
    """
    bronze_df = read_layer(spark, bronze_path).withColumn(
        "given", struct(*TRIP_COLUMNS)
    )
    single_line_exprs = {
        name: rf"nullif(translate(given.{name}, '\r\n', '  '), '')"
        for name in TRIP_COLUMNS
    }
    exported_df = valid_trips(audit_trips(bronze_df)).select(
        *named_exprs(**single_line_exprs)
    )
    write_csv(exported_df, export_dir, escape)
    load_strict_bronze(spark, export_dir, reloaded_path, TEXT_SCHEMA, escape)
    if _checksum(read_layer(spark, reloaded_path, TEXT_SCHEMA)) != _checksum(
        exported_df
    ):
        raise ValueError(
            f"The files in {export_dir} do not load as the trips that were exported"
        )


def _checksum(df: DataFrame) -> Row:
    """Return an order-independent checksum: the row count and the sum of row hashes."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(28,0)")
    return df.agg(count("*"), F.sum(row_hash)).first()
