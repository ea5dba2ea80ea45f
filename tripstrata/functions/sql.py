"""Helpers for building Spark SQL expression strings.

Large expressions are built as strings and parsed once, because every ``Column`` method is a call
into the JVM, and casting and validating the trip columns would need several hundred of them.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float) -> str:
    """Format a Python value as a SQL literal of the matching Spark type."""
    if isinstance(value, str):
        # Escape dollar signs to prevent the parser's ${variable} substitution.
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        )
        return f"'{escaped}'"
    if isinstance(value, float):
        return f"double('{value}')"
    return str(value)


def array_literal(values: Iterable[str | int | float]) -> str:
    """Format Python values as a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def matches_regex(expression: str, pattern: str) -> str:
    """Build a predicate that checks whether the entire string matches a regular expression."""
    anchored = rf"^(?:{pattern})\z"
    return f"({expression} RLIKE {literal(anchored)})"


def all_finite(*expressions: str) -> str:
    """Build a predicate that checks that no value is NaN or infinite; never true for a null."""
    predicates = (
        f"abs(double({expression})) < double('inf')" for expression in expressions
    )
    return f"({' AND '.join(predicates)})"


def clamp(expression: str, low: float, high: float) -> str:
    """Build SQL that clamps a number to ``[low, high]``. Null stays null; NaN becomes ``high``."""
    clamped = f"least(greatest({expression}, {literal(low)}), {literal(high)})"
    return f"nvl2({expression}, {clamped}, NULL)"


def named_exprs(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg`` from ``name="SQL expression"`` arguments."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def labels_where(conditions: Iterable[tuple[str, str]]) -> Column:
    """Return an array of the labels whose condition is true, in input order; empty if none match.

    Uses ``concat`` because it supports whole-stage code generation, unlike array ``filter``.
    """
    empty = "cast(array() AS array<string>)"
    arrays = [
        f"if({cond}, array({literal(label)}), {empty})" for label, cond in conditions
    ]
    return expr(f"concat({', '.join(arrays or [empty])})")
