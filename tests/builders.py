"""Test data builders: a default synthetic trip, with helpers to override fields and write files."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tripstrata.schema import BRONZE_SCHEMA, TRIP_COLUMNS, TYPED_SCHEMA
from tripstrata.session import create_local_df

PICKUP = datetime(2024, 3, 1, 10)
HEADER = (
    ",".join(TRIP_COLUMNS)
    .replace("vendorid", "VendorID")
    .replace("ratecodeid", "RatecodeID")
)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us"),
}


def make_trip(pickup: datetime = PICKUP, minutes: float = 15, **overrides) -> dict:
    """Build a valid typed trip record, then apply any field overrides."""
    defaults = {
        "vendorid": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup + timedelta(minutes=minutes),
        "passenger_count": 2,
        "trip_distance": 2.5,
        "pickup_longitude": -41.5,
        "pickup_latitude": 36.5,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "dropoff_longitude": -41.48,
        "dropoff_latitude": 36.52,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 0.5,
        "mta_tax": 0.5,
        "tip_amount": 1.5,
        "tolls_amount": 0.0,
        "improvement_surcharge": 0.3,
        "total_amount": 12.8,
    }
    return defaults | overrides


def stringify_values(record: dict) -> dict:
    return {
        name: None if value is None else str(value) for name, value in record.items()
    }


def make_bronze_trip(**overrides) -> dict:
    """Build the default trip as a bronze record of strings, then apply any field overrides."""
    return (
        stringify_values(make_trip())
        | {"_source_file": "file:///landing/trips_2024-03.csv"}
        | overrides
    )


def make_csv_line(**overrides) -> str:
    values = make_bronze_trip(**overrides)
    return ",".join(values[name] or "" for name in TRIP_COLUMNS)


def make_message(
    message_id: int, received_at: datetime = PICKUP + timedelta(hours=1), **overrides
) -> dict:
    return {"message_id": message_id, "received_at": received_at} | make_trip(
        **overrides
    )


def make_correction(
    correction_id: int, night: int = 1, is_void: bool = False, **overrides
) -> dict:
    received_at = datetime(2024, 4, night, 3)
    envelope = {
        "correction_id": correction_id,
        "received_at": received_at,
        "is_void": is_void,
    }
    return envelope | make_trip(**overrides)


def make_df(spark: SparkSession, records: Iterable[dict], schema: str) -> DataFrame:
    columns = [name for name, _ in _fields(schema)]
    return create_local_df(
        spark, ([record[name] for name in columns] for record in records), schema
    )


def make_typed_df(spark: SparkSession, *trips: dict) -> DataFrame:
    return make_df(spark, trips, TYPED_SCHEMA)


def make_bronze_df(spark: SparkSession, *trips: dict) -> DataFrame:
    return make_df(spark, trips, BRONZE_SCHEMA)


def write_table(path: Path, records: Iterable[dict], schema: str) -> str:
    """Write records to a single Parquet file with timezone-naive timestamps."""
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in _fields(schema)]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), arrow_schema), path)
    return str(path)


def write_lines(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def list_data_files(table_path: Path | str) -> set[str]:
    """Return the paths of a table's data files, relative to the table root."""
    paths = (
        path.relative_to(table_path) for path in Path(table_path).rglob("*.parquet")
    )
    return {str(path) for path in paths if not path.parts[0].startswith("_")}


def list_partition_dirs(table_path: Path | str) -> list[str]:
    """Return a table's sorted partition directories, with one entry per data file."""
    return sorted(
        str(Path(file_path).parent) for file_path in list_data_files(table_path)
    )


def _fields(schema: str) -> list[list[str]]:
    return [field.split() for field in schema.split(", ")]
