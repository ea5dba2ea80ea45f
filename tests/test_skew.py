"""Test skew handling without broadcasts: no task reads all rows of a hot key (1/3 of the table)."""

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from tests.builders import make_trip
from tests.comparison import assert_same_rows, rows
from tests.task_metrics import max_shuffle_records_per_task
from tripstrata.operators.components import connected_components
from tripstrata.operators.csv_lines import malformed_lines
from tripstrata.operators.duplicates import deduplicate_with_counts
from tripstrata.operators.joins import salted_join
from tripstrata.operators.ranking import top_with_ties
from tripstrata.operators.sampling import sample_by_hash
from tripstrata.trips.corrections import apply_corrections, restatement, version_history

NUM_ROWS = 60_000


def trips_and_corrections(keys):
    default_columns = {name: lit(value) for name, value in make_trip().items()}
    trips = keys.withColumns(default_columns | {"vendorid": col("key")})
    corrections = trips.filter("id < 3000").selectExpr(
        "*",
        "id AS correction_id",
        "timestamp'2024-04-01' AS received_at",
        "false AS is_void",
    )
    return trips.drop("id"), corrections


def repeated_records(keys):
    return deduplicate_with_counts(
        keys.selectExpr("string(key) AS a", "'one' AS file"), ["a"], "file"
    )


def tied_amounts(keys):
    return top_with_ties(keys.selectExpr("key", "key AS amount"), "key", "amount", 1)


def long_file(keys):
    lines = keys.selectExpr(
        "string(key) AS file_name", "id AS line_no", "'a' AS line_text"
    )
    return malformed_lines(lines)


def restated_trips(keys):
    return restatement(*trips_and_corrections(keys))


def trip_versions(keys):
    return version_history(*trips_and_corrections(keys))


def trips_without_a_key(keys):
    return apply_corrections(*trips_and_corrections(keys.replace(0, None, "key")))


@pytest.mark.parametrize(
    "build",
    [
        repeated_records,
        tied_amounts,
        long_file,
        restated_trips,
        trip_versions,
        trips_without_a_key,
    ],
)
def test_no_task_reads_all_rows_of_hot_key(spark, build):
    keys = spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "id", "int(if(id % 3 = 0, 0, id div 2)) AS key"
    )
    assert (
        0
        < max_shuffle_records_per_task(spark, lambda: build(keys))
        < 0.75 * NUM_ROWS / 3
    )


def test_no_task_reads_all_edges_of_hub_with_largest_id(spark):
    edges = spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "2 * id", f"if(id % 3 = 0, {2 * NUM_ROWS}, 2 * id + 1)"
    )
    max_records = max_shuffle_records_per_task(
        spark, lambda: connected_components(edges)
    )
    assert 0 < max_records < 0.75 * NUM_ROWS / 3


@pytest.mark.parametrize("total, size", [(0, 5), (3, 5), (5000, 1), (5000, 300)])
def test_prefiltering_before_limit_does_not_change_sample(spark, total, size):
    df = spark.range(total, numPartitions=8).withColumn("draw", xxhash64("id"))
    expected = sorted(rows(df, "draw", "id"))[:size]
    assert rows(sample_by_hash(df, "draw", size), "draw", "id") == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(3000, numPartitions=8).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup = spark.range(200).selectExpr("int(id div 2) AS key", "id AS value")
    assert_same_rows(
        salted_join(df, lookup, ["key"], how), rows(df.join(lookup, "key", how))
    )
