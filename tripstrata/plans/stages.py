"""Individual stages of the permissive and strict pipelines, for tracing trips step by step."""

from pyspark.sql import DataFrame, SparkSession

from tripstrata.operators import checks, reports, rules
from tripstrata.operators.columns import cast_columns, lowercase_column_names
from tripstrata.plans.inputs import (
    audited_text_trips,
    clean_typed_trips,
    new_table_path,
    restore_drop_folder,
    restore_exports,
    materialize_table,
    with_archived_names,
)
from tripstrata.schema import SOURCE_FILE, TIME_COLUMNS, TYPED_SCHEMA
from tripstrata.sources import csv_files, layers
from tripstrata.sources.dataset import in_utc, read_table, table_path
from tripstrata.trips import audit, screening
from tripstrata.trips.summaries import summarise_days


@in_utc
def export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports in permissive mode as string columns with lowercased header names."""
    return lowercase_column_names(
        csv_files.read_csv_permissive(spark, restore_exports(spark, data_dir))
    )


@in_utc
def records_per_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records read from each CSV export in permissive mode."""
    exports_dir = restore_exports(spark, data_dir)
    records = csv_files.with_source_file(
        csv_files.read_csv_permissive(spark, exports_dir)
    )
    return with_archived_names(records).groupBy(SOURCE_FILE).count()


@in_utc
def inbox_with_declared_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inbox in strict mode with the explicit trip schema, in a single pass."""
    files = csv_files.csv_files_in(spark, restore_drop_folder(spark, data_dir))
    return csv_files.read_csv_strict(spark, files, TYPED_SCHEMA)


@in_utc
def inbox_with_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inbox in strict mode with schema inference."""
    return lowercase_column_names(
        csv_files.read_csv_dir(spark, restore_drop_folder(spark, data_dir))
    )


@in_utc
def text_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trips table without transformations."""
    return layers.read_layer(spark, table_path(data_dir, "trips_text"))


@in_utc
def typed_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed trips unchanged to a bronze table."""
    return materialize_table(read_table(spark, data_dir, "trips_typed"), "bronze")


@in_utc
def trips_stored_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all typed trips partitioned by date, including those with a null date."""
    path = new_table_path(spark, "trips")
    layers.write_partitioned(dated_trips(spark, data_dir), path, screening.TRIP_DATE)
    return layers.read_layer(spark, path)


@in_utc
def summary_stored_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily summary with one file per date partition."""
    path = new_table_path(spark, "daily_summary")
    summary = summarise_days(clean_typed_trips(spark, data_dir))
    layers.write_compact(summary, path, screening.TRIP_DATE)
    return layers.read_layer(spark, path)


@in_utc
def whole_number_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw trips' code, distance and amount columns to integers."""
    return cast_columns(read_table(spark, data_dir, "trips_text"), audit.INTEGER_TYPES)


@in_utc
def fixed_format_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw timestamp strings alongside the values parsed with the standard format."""
    return audit.with_strict_timestamps(
        read_table(spark, data_dir, "trips_text").select(*TIME_COLUMNS)
    )


@in_utc
def timed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add parsed timestamps and the signed duration to the typed trips."""
    return screening.with_trip_times(read_table(spark, data_dir, "trips_typed"))


@in_utc
def dated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the reporting date to each typed trip."""
    return screening.with_trip_date(timed_trips(spark, data_dir))


@in_utc
def flagged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw trips and add a result flag for each check."""
    typed_trips = audit.cast_trips(read_table(spark, data_dir, "trips_text"))
    return checks.flag_checks(typed_trips, audit.TRIP_CHECKS)


@in_utc
def verdicts_by_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw trips per combination of check flags, with the overall validation result."""
    is_valid = checks.all_checks_pass(audit.TRIP_CHECKS)
    return _flag_combinations(spark, data_dir).withColumn(audit.VALIDITY_FLAG, is_valid)


@in_utc
def first_failures_by_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw trips per combination of check flags, with the first failure reason."""
    reason = checks.first_failure(audit.TRIP_CHECKS)
    return _flag_combinations(spark, data_dir).withColumn("invalid_reason", reason)


@in_utc
def valid_text_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw trips that pass every check, with all audit columns."""
    return audit.valid_trips(audited_text_trips(spark, data_dir))


@in_utc
def valid_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw trips that pass every check."""
    return reports.row_count(valid_text_trips(spark, data_dir))


@in_utc
def tagged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each typed trip with every built-in rule it violates."""
    return rules.apply_rules(timed_trips(spark, data_dir), screening.TRIP_RULES)


@in_utc
def screening_verdict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid and invalid typed trips."""
    return tagged_trips(spark, data_dir).groupBy(rules.IS_VALID_COLUMN).count()


@in_utc
def split_sizes_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the typed trips routed to the clean and quarantine tables per date."""
    splits = screening.split_trips(read_table(spark, data_dir, "trips_typed"))
    clean, quarantine = (
        screening.with_trip_date(df).selectExpr(
            screening.TRIP_DATE, f"'{name}' AS destination"
        )
        for df, name in zip(splits, ("clean", "quarantine"))
    )
    return clean.union(quarantine).groupBy(screening.TRIP_DATE, "destination").count()


@in_utc
def trips_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all typed trips per date, sorted by ascending date with nulls first."""
    counts = dated_trips(spark, data_dir).groupBy(screening.TRIP_DATE).count()
    return reports.sort_by_date(counts, screening.TRIP_DATE)


@in_utc
def busiest_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all typed trips per vendor, sorted by descending count."""
    counts = read_table(spark, data_dir, "trips_typed").groupBy("vendorid").count()
    return reports.sort_by_metric(counts, "count", ties=["vendorid"])


def _flag_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    flag_columns = [check.flag for check in audit.TRIP_CHECKS]
    return flagged_trips(spark, data_dir).groupBy(flag_columns).count()
