"""Access to dataset directories, which store each input table as ``<name>.parquet``."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tripstrata import schema
from tripstrata.session import session_with
from tripstrata.sources.storage import join

TABLE_SCHEMAS = {
    "trips_typed": schema.TYPED_SCHEMA,
    "trips_text": schema.BRONZE_SCHEMA,
    "trip_lines": schema.LINE_SCHEMA,
    "drop_lines": f"folder string, {schema.LINE_SCHEMA}",
    "trip_feed": schema.FEED_SCHEMA,
    "trip_corrections": schema.CORRECTION_SCHEMA,
    "correction_deliveries": schema.DELIVERY_SCHEMA,
    "dq_rules": schema.RULE_SCHEMA,
    "dq_rulebook": schema.RULE_SCHEMA,
}

_TIME_ZONE_SETTING = "spark.sql.session.timeZone"


def in_utc(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a query so it always runs in UTC, the time zone of the dataset's timestamps.

    If the caller's session uses another time zone, it is cloned rather than modified.
    """

    @wraps(query)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        if spark.conf.get(_TIME_ZONE_SETTING) not in ("UTC", "Etc/UTC", "GMT"):
            spark = session_with(spark, {_TIME_ZONE_SETTING: "UTC"})
        return query(spark, *args, **kwargs)

    return wrapper


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a dataset directory."""
    return join(data_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the table at ``table_path`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
