"""Validate rows with ordered checks, giving per-check flags, an overall result and the first failure.

Checks follow SQL three-valued logic. A check that evaluates to null neither passes nor fails, so a
row's overall result is true, false, or null if no check failed but at least one is unknown.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tripstrata.functions.sql import literal, quoted


@dataclass(frozen=True)
class Check:
    """A SQL predicate for valid rows (``passes``), its ``flag`` column and its failure ``label``."""

    flag: str
    passes: str
    label: str


def flag_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add one nullable boolean column per check."""
    return df.withColumns({check.flag: expr(check.passes) for check in checks})


def all_checks_pass(checks: Sequence[Check]) -> Column:
    """Combine the check flags: false if any is false, else null if any is null, else true."""
    return expr(" AND ".join(["true", *(quoted(check.flag) for check in checks)]))


def first_failure(checks: Sequence[Check]) -> Column:
    """Return the label of the first check whose flag is false, or null if there is none."""
    labels = [
        f"if(NOT {quoted(check.flag)}, {literal(check.label)}, NULL)"
        for check in checks
    ]
    return expr(f"coalesce({', '.join([*labels, 'string(NULL)'])})")


def valid_rows(df: DataFrame, result_column: str) -> DataFrame:
    """Return the rows whose validation result is true."""
    return df.filter(quoted(result_column))


def invalid_rows(df: DataFrame, result_column: str) -> DataFrame:
    """Return the rows whose validation result is false."""
    return df.filter(f"NOT {quoted(result_column)}")


def undecided_rows(df: DataFrame, result_column: str) -> DataFrame:
    """Return the rows whose validation result is null, which are neither valid nor invalid."""
    return df.filter(f"{quoted(result_column)} IS NULL")
