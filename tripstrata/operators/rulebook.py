"""Load user-defined data quality rules from a table, apply them and report on violations."""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, get

from tripstrata.functions.sql import array_literal, named_exprs, quoted
from tripstrata.operators.rules import (
    REASONS_COLUMN,
    IS_VALID_COLUMN,
    Rule,
    apply_rules,
    passes_all_rules,
    split_quarantine,
)
from tripstrata.operators.vetting import with_ansi_disabled, validate_rules
from tripstrata.session import rebind_to_session, session_defaults, create_local_df
from tripstrata.sources.scratch import truncate_lineage, materialize

_FIRED, _UNKNOWN = 1, 2
_RULES_PER_WORD = 31

# The JVM does not JIT-compile larger methods, which whole-stage codegen would emit for many rules.
_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
_CURRENT_TIME_PATTERN = re.compile(
    r"\b(?:now|curdate|current_\w+|localtimestamp|unix_timestamp)\b", re.I
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Rulebook:
    """Rules keyed by id, in rule order, and the validation error of each unusable rule."""

    rules: dict[int, Rule]
    problems: dict[int, str]

    @property
    def usable(self) -> dict[int, Rule]:
        """The rules that passed validation."""
        return {
            rule_id: rule
            for rule_id, rule in self.rules.items()
            if rule_id not in self.problems
        }


def load_rulebook(rules_df: DataFrame, df: DataFrame) -> Rulebook:
    """Load ``rule_id``, ``rule_name`` and ``rule_condition``, and validate the rules on ``df``.

    Rules that fail ``validate_rules`` are logged and skipped. The rules become part of the query
    plan, so all of them are collected to the driver.
    """
    rows = rules_df.select("rule_id", "rule_name", "rule_condition").collect()
    rules = {
        rule_id: Rule(name, condition or "")
        for rule_id, name, condition in sorted(rows)
    }
    errors = validate_rules(rules, df)
    for rule_id, message in errors.items():
        log.warning("Skipping rule %s (%s): %s", rule_id, rules[rule_id].name, message)
    return Rulebook(rules, errors)


def tag_rows(df: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Apply the usable rules, adding ``invalid_reasons``, ``first_reason`` and ``is_valid``."""
    tagged = rebind_to_session(
        apply_rules(with_ansi_disabled(df), list(rulebook.usable.values())),
        df.sparkSession,
    )
    return tagged.select(
        *df.columns,
        REASONS_COLUMN,
        get(REASONS_COLUMN, 0).alias("first_reason"),
        IS_VALID_COLUMN,
    )


def split_rows(df: DataFrame, rulebook: Rulebook) -> tuple[DataFrame, DataFrame]:
    """Return the rows that pass all usable rules, and the quarantined rows with their reasons.

    A rule that depends on the current time could evaluate differently for the two outputs, so in
    that case the rows are tagged once and materialized.
    """
    rules = list(rulebook.usable.values())
    if any(_CURRENT_TIME_PATTERN.search(rule.condition) for rule in rules):
        tagged = materialize(tag_rows(df, rulebook).drop("first_reason"))
        return tagged.filter(IS_VALID_COLUMN).drop(
            REASONS_COLUMN, IS_VALID_COLUMN
        ), tagged.filter(f"NOT {IS_VALID_COLUMN}")
    valid_df, quarantine_df = split_quarantine(with_ansi_disabled(df), rules)
    return rebind_to_session(valid_df, df.sparkSession), rebind_to_session(
        quarantine_df, df.sparkSession
    )


def mark_passing(df: DataFrame, rulebook: Rulebook, output_col: str) -> DataFrame:
    """Add a boolean column indicating whether each row passes all usable rules."""
    marked = with_ansi_disabled(df).withColumn(
        output_col, passes_all_rules(list(rulebook.usable.values()))
    )
    return rebind_to_session(marked, df.sparkSession)


def count_outcome_patterns(
    df: DataFrame, rulebook: Rulebook, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per combination of ``fired`` and ``unknown`` (null result) rule ids.

    This is the only scan that any rule statistic needs. Real data has few distinct patterns, so
    very little is shuffled after partial aggregation.
    """
    # Pack each outcome into two bits, so a pattern is a few integers and cheap to group by.
    bit_fields = [
        f"shiftleft(coalesce(bigint({rule.outcome}), {_UNKNOWN}), {2 * (i % _RULES_PER_WORD)})"
        for i, rule in enumerate(rulebook.usable.values())
    ]
    words = {
        f"_word_{start}": " | ".join(
            ["0L", *bit_fields[start : start + _RULES_PER_WORD]]
        )
        for start in range(0, len(bit_fields) + 1, _RULES_PER_WORD)
    }
    packed = rebind_to_session(
        with_ansi_disabled(df).select(*by, *named_exprs(**words)), df.sparkSession
    )
    # Truncate lineage so later filters on the ids are not pushed down and evaluated for every row.
    with session_defaults(df.sparkSession, _CODEGEN_SETTINGS):
        patterns = truncate_lineage(packed.groupBy(packed.columns).count())

    rule_ids = f"cast({array_literal(rulebook.usable)} AS array<bigint>)"
    word = f"array({', '.join(words)})[int(place div {_RULES_PER_WORD})]"
    outcome = f"shiftright({word}, 2 * mod(place, {_RULES_PER_WORD})) & 3"
    return patterns.selectExpr(
        *map(quoted, by),
        f"filter({rule_ids}, (id, place) -> {outcome} = {_FIRED}) AS fired",
        f"filter({rule_ids}, (id, place) -> {outcome} = {_UNKNOWN}) AS unknown",
        "count AS row_count",
    )


def violation_report(df: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Count each rule's violations, null results, and rows where it is the first or only violation.

    Counts are null for unusable rules.
    """
    conditions = {
        "fired_count": "position < size(fired)",
        "unknown_count": "position >= size(fired)",
        "first_count": "position = 0 AND size(fired) > 0",
        "only_count": "position = 0 AND size(fired) = 1",
    }
    counts = (
        count_outcome_patterns(df, rulebook)
        .selectExpr("*", "posexplode(concat(fired, unknown)) AS (position, rule_id)")
        .groupBy("rule_id")
        .agg(
            *named_exprs(
                **{
                    name: f"sum(if({cond}, row_count, 0))"
                    for name, cond in conditions.items()
                }
            )
        )
    )
    rows = [
        (rule_id, rule.name, rule_id not in rulebook.problems)
        for rule_id, rule in rulebook.rules.items()
    ]
    return (
        create_local_df(
            df.sparkSession, rows, "rule_id bigint, rule_name string, usable boolean"
        )
        .join(counts, "rule_id", "left")
        .withColumns(
            {
                name: expr(f"if(usable, coalesce({name}, 0), NULL)")
                for name in conditions
            }
        )
    )


def overlap_pairs(df: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Compute Jaccard similarity and implication flags for each pair of rules that fire together.

    Pairs are generated from the aggregated outcome patterns rather than from individual rows.
    """
    pair_counts = (
        count_outcome_patterns(df, rulebook)
        .withColumn("rule_a", explode("fired"))
        .withColumn("rule_b", explode("fired"))
        .groupBy("rule_a", "rule_b")
        .agg(F.sum("row_count").alias("both_count"))
    )
    # A self-pair gives the rule's own count, and every other pair appears as (a, b) and (b, a).
    own_count = "max(if(rule_a = rule_b, both_count, NULL)) OVER (PARTITION BY rule_a)"
    return (
        pair_counts.selectExpr(
            "*", f"{own_count} AS own_count", "rule_a < rule_b AS seen_from_a"
        )
        .filter("rule_a != rule_b")
        .groupBy(
            *named_exprs(
                rule_a="least(rule_a, rule_b)", rule_b="greatest(rule_a, rule_b)"
            )
        )
        .agg(
            *named_exprs(
                both_count="max(both_count)",
                a_count="max(own_count) FILTER (WHERE seen_from_a)",
                b_count="max(own_count) FILTER (WHERE NOT seen_from_a)",
            )
        )
        .selectExpr(
            "*",
            "both_count / (a_count + b_count - both_count) AS jaccard",
            "both_count = a_count AS a_implies_b",
            "both_count = b_count AS b_implies_a",
        )
    )
