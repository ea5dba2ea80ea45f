"""Generate a small edge-case dataset, far dirtier than real data. All corruption is synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.builders import HEADER, stringify_values, make_trip, write_table
from tripstrata.schema import (
    CHARGE_COLUMNS,
    NUMERIC_COLUMNS,
    TIME_COLUMNS,
    TRIP_COLUMNS,
)
from tripstrata.sources.dataset import TABLE_SCHEMAS

DAYS = [
    datetime(1, 1, 2),
    datetime(1969, 12, 31),
    datetime(2024, 1, 31),
    datetime(2024, 2, 1),
    datetime(2024, 2, 29),
    datetime(2024, 3, 7),
    datetime(2024, 3, 17),
    datetime(2024, 3, 17),
    datetime(2024, 3, 17),
]
SECONDS = [
    -300,
    0,
    0.4,
    1,
    59,
    600,
    630,
    631,
    900,
    1800,
    7200,
    21600,
    21600.5,
    21601,
    200_000,
]
EDGE_CASE_NUMBERS = [
    0.0,
    -0.0,
    -0.5,
    -7.25,
    0.005,
    0.9,
    1.005,
    2.675,
    3e7,
    math.nan,
    math.inf,
    -math.inf,
]
EDGE_CASE_NUMBER_STRINGS = [
    *(
        "",
        " ",
        ".",
        "-",
        "+.",
        ".80",
        "-.5",
        "+3",
        "5.",
        " 7.30 ",
        "007",
        "1.2.3",
        "9,80",
        "$9",
    ),
    *(
        "1e2",
        "9.8E-1",
        "NaN",
        "Infinity",
        "null",
        "1d",
        "0x1p3",
        "１２",
        "1 2",
        "-0.004",
        "2.005",
    ),
    *(
        "2147483647.9",
        "2147483648",
        "-2147483648.5",
        "99999999.995",
        "180.0000004",
        "90.0000005",
    ),
]
EDGE_CASE_TIMESTAMP_STRINGS = [
    *(
        "",
        "junk",
        "10:15:00",
        "03/17/2024 10:15",
        "2024-02-30 10:00:00",
        "2024-03-17 25:00:00",
    ),
    *("2024-03-17", "2024-03-17 23:58", "2024-3-7 9:05:00", " 2024-03-17 23:58:00 "),
    *("2024-03-17T23:58:00", "2024-03-17T23:58:00Z", "2024-03-17T22:58:00-03:00"),
    *("2024-03-17 23:58:00.250", "0000-00-00 00:00:00"),
    *("2024-03-17T23:58Z", "2024-03-17 23:58+01:00", "2024-03-17 23:58:00 Japan"),
]
RULES = [
    (5, "short", "TRIP_DURATION_MIN < 1"),
    (7, "it's ${far}", "trip_distance > 100"),
    (8, "short", "trip_distance <= 0"),
    (9, "", "total_amount < 0 -- a refund"),
    (11, "never", "mta_tax > 1e9 AND mta_tax < 0"),
    (-3, "no time", "pickup_ts IS NULL OR dropoff_ts IS NULL"),
    (20, "blank", " "),
    (21, "unfinished", "fare_amount >"),
    (22, "unknown", "booking_fee < 0"),
    (23, "number", "extra + mta_tax"),
    (24, "aggregate", "total_amount > avg(total_amount)"),
]


def write_empty_dataset(output_dir: Path) -> str:
    return _write(output_dir, {name: [] for name in TABLE_SCHEMAS})


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    trips = _with_skewed_duplicates(rng, [_random_typed_trip(rng) for _ in range(900)])
    trips.append(dict.fromkeys(TRIP_COLUMNS))
    source_files = [
        "file:///in/trips_2024-01_0.csv",
        "file:///in/2024-03/b.csv",
        "file:///in/undated.csv",
    ]
    bronze_trips = _with_skewed_duplicates(
        rng, [_random_bronze_trip(rng) for _ in range(900)]
    )
    rule_columns = ("rule_id", "rule_name", "rule_condition")
    tables = {
        "trips_typed": trips,
        "trips_text": [
            trip | {"_source_file": rng.choice(source_files)} for trip in bronze_trips
        ],
        "trip_lines": _make_export_rows(rng),
        "drop_lines": _make_drop_folder_rows(rng),
        "trip_feed": _with_skewed_duplicates(
            rng, [_random_message(rng, message_id) for message_id in range(300)]
        ),
        "trip_corrections": _with_skewed_duplicates(
            rng, [_random_correction(rng, n, trips) for n in range(150)]
        ),
        "dq_rules": [dict(zip(rule_columns, rule)) for rule in RULES],
        "dq_rulebook": [dict(zip(rule_columns, rule)) for rule in RULES],
        "correction_deliveries": [
            {
                "correction_id": rng.randrange(160),
                "delivered_at": datetime(2024, 5, day, 2),
            }
            for day in rng.choices([13, 14], k=250)
        ],
    }
    for records in tables.values():
        rng.shuffle(records)
    return _write(output_dir, tables)


def _write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, records in tables.items():
        write_table(output_dir / f"{name}.parquet", records, TABLE_SCHEMAS[name])
    return str(output_dir)


def _with_skewed_duplicates(rng: random.Random, records: list[dict]) -> list[dict]:
    """Duplicate 10% of the records and repeat the first until it is about a third of the table."""
    duplicates = rng.sample(records, len(records) // 10)
    return records + duplicates + [records[0]] * (len(records) // 2)


def _random_plausible_trip(rng: random.Random) -> dict:
    offset = rng.choice([0, 9 * 3600, 23 * 3600 + 3300]) + rng.randrange(300)
    return make_trip(
        rng.choice(DAYS) + timedelta(seconds=offset),
        minutes=int(rng.choice(SECONDS + [600] * 10)) / 60,
        vendorid=rng.choice([1, 1, 2]),
        payment_type=rng.choice([1, 2]),
        trip_distance=rng.choice([0.4, 2.5, 2.5, 2.5, round(rng.uniform(0, 9), 2)]),
        fare_amount=round(rng.uniform(3, 40), 2),
        total_amount=rng.choice([12.8, 12.8, round(rng.uniform(-2, 60), 2)]),
        pickup_longitude=rng.choice(
            [-42.0, -41.0, -41.57, round(rng.uniform(-42.1, -41), 6)]
        ),
        dropoff_latitude=rng.choice([36.0, 37.0, 36.29, 0.0]),
    )


def _random_typed_trip(rng: random.Random) -> dict:
    record = _random_plausible_trip(rng)
    for name in TIME_COLUMNS:
        record[name] += timedelta(milliseconds=rng.choice([0, 0, 0, 250, 999]))
    for name in ("trip_distance", "total_amount", "pickup_latitude", *CHARGE_COLUMNS):
        if rng.random() < 0.04:
            record[name] = rng.choice(EDGE_CASE_NUMBERS)
    return {
        name: None if rng.random() < 0.03 else value for name, value in record.items()
    }


def _random_bronze_trip(rng: random.Random) -> dict:
    record = stringify_values(_random_plausible_trip(rng))
    record["store_and_fwd_flag"] = rng.choice(
        ["N", "N", " y", "Ñ", 'Y "held", resent', "", '\\"\\']
    )
    for name in (*NUMERIC_COLUMNS, *TIME_COLUMNS):
        if rng.random() < 0.1:
            record[name] = rng.choice(
                EDGE_CASE_TIMESTAMP_STRINGS
                if name in TIME_COLUMNS
                else EDGE_CASE_NUMBER_STRINGS
            )
    return {
        name: None if rng.random() < 0.02 else value for name, value in record.items()
    }


def _random_message(rng: random.Random, message_id: int) -> dict:
    record = _random_typed_trip(rng)
    pickup_hour = (record["tpep_pickup_datetime"] or DAYS[1]).replace(
        minute=0, second=0, microsecond=0
    )
    delay = rng.choice([0, 600, 1200, 1800.001, 3600, 7 * 3600 - 0.001, 7 * 3600])
    return {
        "message_id": message_id,
        "received_at": pickup_hour + timedelta(seconds=delay),
    } | record


def _random_correction(
    rng: random.Random, correction_id: int, trips: list[dict]
) -> dict:
    key_columns = (
        "vendorid",
        "tpep_pickup_datetime",
        "pickup_longitude",
        "pickup_latitude",
    )
    target = rng.choice([*trips[:60], _random_typed_trip(rng), _random_typed_trip(rng)])
    metadata = {
        "correction_id": correction_id,
        "received_at": datetime(2024, 4, rng.randint(1, 3), 3),
        "is_void": rng.random() < 0.3,
    }
    return (
        metadata
        | _random_typed_trip(rng)
        | {name: target[name] for name in key_columns}
    )


def _format_csv_line(record: dict, quote_all: bool = False) -> str:
    def format_field(value: str) -> str:
        needs_quotes = quote_all or "," in value or '"' in value
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    return ",".join(format_field(record[name] or "") for name in TRIP_COLUMNS)


def _random_dirty_lines(rng: random.Random, count: int) -> list[str]:
    def make_line() -> str:
        well_formed = _format_csv_line(
            _random_bronze_trip(rng), quote_all=rng.random() < 0.1
        )
        malformed = [
            "",
            "   ",
            HEADER,
            "# upload resumed",
            ",,,",
            f"{well_formed},",
            f"{well_formed},{well_formed}",
        ]
        malformed += ["7,2024-03-17 09:00:00", '7,,,1,2.5,,,1,"Y ""held"", res']
        return rng.choice(malformed) if rng.random() < 0.2 else well_formed

    return [make_line() for _ in range(count)]


def _random_valid_lines(rng: random.Random, count: int, **overrides: str) -> list[str]:
    return [
        _format_csv_line(stringify_values(_random_plausible_trip(rng)) | overrides)
        for _ in range(count)
    ]


def _make_archive_rows(files: dict[str, list[str]], **extra_columns: str) -> list[dict]:
    return [
        {**extra_columns, "file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def _make_export_rows(rng: random.Random) -> list[dict]:
    return _make_archive_rows(
        {
            "march.csv": [HEADER, *_random_dirty_lines(rng, 200)],
            "late start.csv": ["", "  ", HEADER, *_random_dirty_lines(rng, 30)],
            "_100%+[1]:é~.csv": [HEADER, *_random_dirty_lines(rng, 10)],
            "../year=2024/up.csv": [HEADER, *_random_dirty_lines(rng, 10)],
            "header only.csv": [HEADER],
            "blank.csv": [""],
        }
    )


def _make_drop_folder_rows(rng: random.Random) -> list[dict]:
    reversed_header = ",".join(reversed(TRIP_COLUMNS))
    files_by_folder = {
        "inbox": {
            "a.csv": [
                HEADER,
                *_random_valid_lines(rng, 80),
                "",
                *_random_valid_lines(rng, 5, vendorid=""),
            ],
            "b {2}.csv": [
                "",
                HEADER.upper(),
                *_random_valid_lines(rng, 9, total_amount="NaN"),
            ],
            "c.csv": [HEADER, *_random_valid_lines(rng, 9, tpep_dropoff_datetime="")],
            "d.csv": [
                HEADER,
                *_random_valid_lines(rng, 3, store_and_fwd_flag=' Y "held", resent'),
            ],
            "empty.csv": [HEADER],
            "upper.CSV": [HEADER, "junk"],
            "old.csv/e.csv": [HEADER, "junk"],
            "notes.txt": ["Delivery notes"],
        },
        "ragged": {
            "a.csv": [HEADER, *_random_dirty_lines(rng, 60)],
            "blank.csv": [" "],
        },
        "drifted": {
            "a.csv": [reversed_header, *_random_valid_lines(rng, 5)],
            "B.csv": [
                f" {HEADER.upper()} , Booking Fee,vendorid",
                *_random_dirty_lines(rng, 30),
            ],
            "c.csv": ["vendorid,extra", "3000000000,1", "1,2,3", "4"],
        },
        "wide": {
            "a.csv": [
                "a,b,c,d,e",
                "2147483647,2147483648,1e3,,9223372036854775808",
                "+1,1,1,,1",
            ]
        },
        "nothing": {"sub/a.csv": [HEADER]},
    }
    return [
        row
        for folder, files in files_by_folder.items()
        for row in _make_archive_rows(files, folder=folder)
    ]
