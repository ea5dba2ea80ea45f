"""Queries that apply a dataset's user-defined data quality rules to its typed trips."""

from pyspark.sql import DataFrame, SparkSession

from tripstrata.jobs.controls import screen_by_rulebook
from tripstrata.jobs.refresh import REASON_COUNTS
from tripstrata.models.rule_mining import suggest_rules
from tripstrata.operators import rulebook
from tripstrata.operators.rules import sort_by_frequency
from tripstrata.plans.inputs import new_table_path
from tripstrata.sources.dataset import in_utc, read_table, table_path
from tripstrata.sources.layers import read_layer
from tripstrata.sources.storage import join
from tripstrata.trips.screening import PARSED_TIMES, with_trip_times


@in_utc
def rules_tag_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each trip with the user-defined rules it violates."""
    tagged_trips = rulebook.tag_rows(*_load_trips_and_rules(spark, data_dir))
    return tagged_trips.drop(*PARSED_TIMES, "trip_duration_min")


@in_utc
def rulebook_silver_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three silver tables using user-defined rules and return the counts per reason."""
    trips_path, rules_path = (
        table_path(data_dir, name) for name in ("trips_typed", "dq_rules")
    )
    silver_dir = new_table_path(spark, "silver")
    screen_by_rulebook(spark, trips_path, rules_path, silver_dir)
    return sort_by_frequency(read_layer(spark, join(silver_dir, REASON_COUNTS)))


@in_utc
def rule_violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each rule and count its total, first and exclusive violations and null results."""
    return rulebook.violation_report(*_load_trips_and_rules(spark, data_dir))


@in_utc
def rulebook_vetting_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the full rulebook, whose rules may error on some rows, and count their results."""
    return rulebook.violation_report(
        *_load_trips_and_rules(spark, data_dir, "dq_rulebook")
    )


@in_utc
def rule_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of rules that reject the same trips and identify redundant rules."""
    return rulebook.overlap_pairs(*_load_trips_and_rules(spark, data_dir))


@in_utc
def rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the trip data for candidate rules that are missing from the rule table."""
    return suggest_rules(*_load_trips_and_rules(spark, data_dir))


def _load_trips_and_rules(
    spark: SparkSession, data_dir: str, rules: str = "dq_rules"
) -> tuple[DataFrame, rulebook.Rulebook]:
    trips = with_trip_times(read_table(spark, data_dir, "trips_typed"))
    return trips, rulebook.load_rulebook(read_table(spark, data_dir, rules), trips)
