"""Row-level data quality rules. A row that fails any rule is quarantined with all its failures."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, explode, expr, size

from tripstrata.functions.sql import labels_where
from tripstrata.operators.reports import sort_by_metric

REASONS_COLUMN = "invalid_reasons"
IS_VALID_COLUMN = "is_valid"

# The optimizer traverses conjunctions recursively, so rules are ANDed in groups of this size.
_GROUP_SIZE = 50


@dataclass(frozen=True)
class Rule:
    """A named SQL condition that is true for an invalid row. A null result is not a failure."""

    name: str
    condition: str

    @property
    def outcome(self) -> str:
        """The condition in parentheses; the newline terminates any trailing SQL comment."""
        return f"({self.condition}\n)"

    @property
    def fires(self) -> str:
        """A null-safe SQL predicate that is true if the row fails the rule, and false otherwise."""
        return f"({self.outcome} <=> true)"


def all_failures(rules: Sequence[Rule]) -> Column:
    """Return the names of the rules that a row fails, in rule order; empty for a valid row."""
    return labels_where((rule.name, rule.outcome) for rule in rules)


def has_no_failures(reasons: Column | str) -> Column:
    """Check whether an array of failed rules is empty."""
    return size(reasons) == 0


def passes_all_rules(rules: Sequence[Rule]) -> Column:
    """Check whether a row passes every rule, without building its array of reasons."""
    predicates = ["true", *(f"NOT {rule.fires}" for rule in rules)]
    groups = [" AND ".join(group) for group in batched(predicates, _GROUP_SIZE)]
    return expr(groups[0] if len(groups) == 1 else f"least({', '.join(groups)})")


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Tag every row with ``invalid_reasons`` and ``is_valid``."""
    return df.withColumn(REASONS_COLUMN, all_failures(rules)).withColumn(
        IS_VALID_COLUMN, has_no_failures(REASONS_COLUMN)
    )


def passing_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule, unchanged."""
    return df.filter(passes_all_rules(rules))


def quarantined_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that fail any rule, with ``invalid_reasons`` and ``is_valid``."""
    return apply_rules(df.filter(~passes_all_rules(rules)), rules)


def split_quarantine(
    df: DataFrame, rules: Sequence[Rule]
) -> tuple[DataFrame, DataFrame]:
    """Split into passing and quarantined rows. Deterministic rules put each row in exactly one."""
    return passing_rows(df, rules), quarantined_rows(df, rules)


def invalid_reason_counts(quarantine_df: DataFrame) -> DataFrame:
    """Count quarantined rows under each of their reasons, most frequent reason first."""
    return sort_by_frequency(
        quarantine_df.select(explode(REASONS_COLUMN).alias("invalid_reason"))
        .groupBy("invalid_reason")
        .agg(count("*").alias("invalid_count"))
    )


def sort_by_frequency(counts: DataFrame) -> DataFrame:
    """Sort reason counts for output: by descending count, then by reason."""
    return sort_by_metric(counts, "invalid_count", ties=["invalid_reason"])
