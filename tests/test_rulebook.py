"""Test validation and evaluation of user-defined data quality rules."""

import duckdb
import pytest

from tests.builders import make_trip, make_typed_df
from tests.comparison import collect_column, open_dataset, rows
from tripstrata.operators import rulebook
from tripstrata.plans import user_rules
from tripstrata.plans.expected import expected_sql
from tripstrata.schema import RULE_SCHEMA, TRIP_COLUMNS
from tripstrata.session import create_local_df


def is_usable(spark, condition: str) -> bool:
    rules_df = create_local_df(spark, [(1, "rule", condition)], RULE_SCHEMA)
    return bool(
        rulebook.load_rulebook(rules_df, make_typed_df(spark, make_trip())).usable
    )


@pytest.fixture
def outcomes(data_dir):
    """Return rule names, trips, DuckDB results per usable rule and fired rule IDs per trip."""
    with open_dataset(data_dir) as conn:
        conn.execute(f"CREATE TABLE timed AS {expected_sql('timed_trips')}")
        trips = conn.sql(f"SELECT {', '.join(TRIP_COLUMNS)} FROM timed").fetchall()
        names, results = {}, {}
        for rule_id, name, condition in conn.sql(
            "SELECT * FROM dq_rules ORDER BY 1"
        ).fetchall():
            names[rule_id] = name
            try:
                evaluated = conn.sql(f"FROM timed SELECT ({condition}\n)").fetchall()
            except duckdb.Error:
                continue
            values = [value for (value,) in evaluated]
            if all(value is None or isinstance(value, bool) for value in values):
                results[rule_id] = values
    fired = [
        [rule_id for rule_id in results if results[rule_id][i]]
        for i in range(len(trips))
    ]
    return names, trips, results, fired


@pytest.mark.parametrize(
    "condition",
    [
        "",
        "extra >",
        "extra > 0) OR (extra < 0",
        "extra > 0 AS named",
        "extra > 0; SELECT 1",
        "nothing > 0",
        "no_such_function(extra)",
        "extra",
        "'true'",
        "NULL",
        "*",
        "max(extra) > 0",
        "row_number() OVER (ORDER BY extra) = 1",
        "explode(array(true))",
        "store_and_fwd_flag RLIKE '('",
        "date_format(tpep_pickup_datetime, 'nonsense') = 'x'",
        "extra > 1234567890123456789012345678901234567890",
        "extra IN (SELECT 1)",
        "EXISTS ( /* hidden */ select 1)",
        "extra > 0;",
        "rand() < 0.5",
        "to_number(store_and_fwd_flag, '9999') > 1",
    ],
)
def test_invalid_row_predicates_are_unusable(spark, condition):
    assert not is_usable(spark, condition)


@pytest.mark.parametrize(
    "condition",
    [
        "  EXTRA > 0 ",
        "extra > 0 -- why",
        "store_and_fwd_flag = '(select'",
        "extra / 0 > 1",
        "to_number(string(payment_type), '99') > 5",
        "trim(from store_and_fwd_flag) = 'Y'",
    ],
)
def test_unusual_but_valid_conditions_are_usable(spark, condition):
    assert is_usable(spark, condition)


def test_division_and_cast_errors_count_as_unknown_without_raising(spark):
    df = spark.range(3).selectExpr("id", "if(id = 0, 'junk', '7') AS text")
    rules = [(1, "ratio", "2 / id > 1"), (2, "cast", "int(text) > 5")]
    ruleset = rulebook.load_rulebook(create_local_df(spark, rules, RULE_SCHEMA), df)
    tagged = rulebook.tag_rows(df, ruleset)
    assert collect_column(tagged, "invalid_reasons") == [
        [],
        ["ratio", "cast"],
        ["cast"],
    ]
    assert collect_column(rulebook.violation_report(df, ruleset), "unknown_count") == [
        1,
        1,
    ]
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


def test_per_rule_counts_are_correct_with_hundreds_of_rules(spark):
    rules = [(n, f"below_{n}", f"nullif(id, {n}) < {n}") for n in range(501)]
    df = spark.range(501)
    ruleset = rulebook.load_rulebook(create_local_df(spark, rules, RULE_SCHEMA), df)
    report = rulebook.violation_report(df, ruleset)
    counts = rows(report, "rule_id", "fired_count", "unknown_count")
    assert sorted(counts) == [(n, n, 1) for n in range(501)]
    assert [split_df.count() for split_df in rulebook.split_rows(df, ruleset)] == [
        1,
        500,
    ]


def test_invalid_rules_are_logged_and_remaining_rules_route_each_row_once(
    spark, caplog
):
    conditions = {
        "random": "rand() < 0.5",
        "fails_once": "if(id = 1399, raise_error('made up'), false)",
        "even": "pmod(id, 2) = 0",
        "by_the_clock": "pmod(hash(id, now()), 2) = 0",
    }
    rules_df = create_local_df(
        spark, [(n, *rule) for n, rule in enumerate(conditions.items())], RULE_SCHEMA
    )
    df = spark.range(1400)
    ruleset = rulebook.load_rulebook(rules_df, df)
    assert (
        list(ruleset.usable) == [2, 3] and "Skipping rule 1 (fails_once)" in caplog.text
    )
    clean, quarantine = rulebook.split_rows(df, ruleset)
    assert sorted(
        collect_column(clean, "id") + collect_column(quarantine, "id")
    ) == list(range(1400))


def test_rulebook_validation_report_covers_every_rule(spark, sample_dir):
    report = user_rules.rulebook_vetting_report(spark, sample_dir).collect()
    with open_dataset(sample_dir) as conn:
        conditions = dict(
            conn.sql("SELECT rule_id, rule_condition FROM dq_rulebook").fetchall()
        )
    assert sorted(row.rule_id for row in report) == sorted(conditions)
    usable = {row.rule_name: row.usable for row in report}
    invalid = (
        "spot_check",
        "second_look",
        "above_ceiling",
        "stop_on_refund",
        "same_time_as_last",
    )
    valid = (
        "dear_per_mile",
        "flag_is_number",
        "flag_unknown",
        "menu_text",
        "high_toll",
    )
    assert not any(usable[name] for name in invalid) and all(
        usable[name] for name in valid
    )
    assert all(row.usable == (row.fired_count is not None) for row in report)
