"""Input and setup helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripstrata.schema import SOURCE_FILE
from tripstrata.sources.dataset import read_table
from tripstrata.sources.layers import read_layer, write_layer
from tripstrata.sources.lines import archived_name, restore_files
from tripstrata.sources.scratch import new_workspace
from tripstrata.sources.storage import join
from tripstrata.trips.audit import audit_trips
from tripstrata.trips.screening import clean_trips

INBOX = "inbox"


def new_table_path(spark: SparkSession, table_name: str) -> str:
    """Return an unused table path in a new workspace."""
    return join(new_workspace(spark), table_name)


def materialize_table(df: DataFrame, table_name: str) -> DataFrame:
    """Write a DataFrame to a new table path and read it back."""
    path = new_table_path(df.sparkSession, table_name)
    write_layer(df, path)
    return read_layer(df.sparkSession, path, df.schema)


def clean_typed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed trips that pass all validation rules."""
    return clean_trips(read_table(spark, data_dir, "trips_typed"))


def audited_text_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw trips with their columns cast and validation results added."""
    return audit_trips(read_table(spark, data_dir, "trips_text"))


def restore_exports(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived CSV exports to a new workspace and return its path."""
    workspace = new_workspace(spark)
    restore_files(read_table(spark, data_dir, "trip_lines"), workspace)
    return workspace


def restore_drop_folder(spark: SparkSession, data_dir: str, name: str = INBOX) -> str:
    """Restore an archived drop folder's contents to a new workspace and return its path."""
    workspace = new_workspace(spark)
    restore_files(
        read_table(spark, data_dir, "drop_lines").filter(col("folder") == name),
        workspace,
    )
    return workspace


def with_archived_names(bronze: DataFrame) -> DataFrame:
    """Replace the restored path in ``_source_file`` with the file's name in the archive."""
    return bronze.withColumn(SOURCE_FILE, archived_name(SOURCE_FILE))
