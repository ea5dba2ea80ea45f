"""Column definitions and table schemas for trip data."""

from collections.abc import Mapping

# Trip columns in source file order, mapped to their expected data types.
TRIP_TYPES = {
    "vendorid": "int",
    "tpep_pickup_datetime": "timestamp",
    "tpep_dropoff_datetime": "timestamp",
    "passenger_count": "int",
    "trip_distance": "double",
    "pickup_longitude": "double",
    "pickup_latitude": "double",
    "ratecodeid": "int",
    "store_and_fwd_flag": "string",
    "dropoff_longitude": "double",
    "dropoff_latitude": "double",
    "payment_type": "int",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
}

TRIP_COLUMNS = tuple(TRIP_TYPES)
TIME_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
NUMERIC_COLUMNS = tuple(
    name for name, dtype in TRIP_TYPES.items() if dtype in ("int", "double")
)
COORDINATE_COLUMNS = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
)

SOURCE_FILE = "_source_file"


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


TYPED_SCHEMA = to_ddl(TRIP_TYPES)
TEXT_SCHEMA = to_ddl(dict.fromkeys(TRIP_COLUMNS, "string"))
BRONZE_SCHEMA = f"{TEXT_SCHEMA}, {SOURCE_FILE} string"
FEED_SCHEMA = f"message_id bigint, received_at timestamp, {TYPED_SCHEMA}"
CORRECTION_SCHEMA = (
    f"correction_id bigint, received_at timestamp, is_void boolean, {TYPED_SCHEMA}"
)
DELIVERY_SCHEMA = "correction_id bigint, delivered_at timestamp"
LINE_SCHEMA = "file_name string, line_no bigint, line_text string"
RULE_SCHEMA = "rule_id bigint, rule_name string, rule_condition string"
