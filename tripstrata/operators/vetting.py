"""Validate user-defined rules against a table before applying any of them."""

import json
import logging
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from tripstrata.operators.rules import Rule, all_failures
from tripstrata.session import rebind_to_session, session_with
from tripstrata.sources.layers import create_empty_df

# Catalyst expressions that return null instead of raising an error when ANSI mode is off.
_SAFE_EXPRESSION_CLASSES = frozenset(
    """AttributeReference Literal Cast And Or Not EqualTo EqualNullSafe LessThan LessThanOrEqual
    GreaterThan GreaterThanOrEqual Between In IsNull IsNotNull IsNaN Coalesce If CaseWhen Add
    Subtract Multiply Divide Remainder UnaryMinus Abs Greatest Least Length Lower Upper StringTrim
    Year Month DayOfMonth Hour Minute With CommonExpressionDef CommonExpressionRef""".split()
)
_CLUSTER_ERROR_PATTERN = re.compile(
    "ExecutorLostFailure|FetchFailed|FAILED_READ_FILE|cancelled"
)


def validate_rules(rules: Mapping[int, Rule], df: DataFrame) -> dict[int, str]:
    """Return an error message for each unusable rule, in rule order.

    A usable rule is a deterministic, row-level boolean expression that raises no error on any row
    of ``df``. Rules that might raise are evaluated together on all rows in a single pass.
    """
    df = with_ansi_disabled(df)
    empty_df = create_empty_df(df.sparkSession, df.schema)
    errors, unverified_rules = {}, {}
    with _suppress_stack_traces():
        for rule_id, rule in rules.items():
            try:
                if (
                    not _resolve_expression_classes(rule, empty_df)
                    <= _SAFE_EXPRESSION_CLASSES
                ):
                    unverified_rules[rule_id] = rule
            except (ValueError, PySparkException, Py4JJavaError) as error:
                errors[rule_id] = _first_line(error)
        errors |= _find_runtime_errors(list(unverified_rules.items()), df)
    return {rule_id: errors[rule_id] for rule_id in rules if rule_id in errors}


def with_ansi_disabled(df: DataFrame) -> DataFrame:
    """Rebind ``df`` to a separate session where division by zero and invalid casts return null.

    Spark captures the ANSI setting when it resolves each expression, so the behaviour carries
    over to any other session.
    """
    return rebind_to_session(
        df, session_with(df.sparkSession, {"spark.sql.ansi.enabled": "false"})
    )


def _resolve_expression_classes(rule: Rule, empty_df: DataFrame) -> set[str]:
    """Return the Catalyst classes that a rule resolves to, raising if its condition is invalid."""
    if not rule.condition.strip():
        raise ValueError("the condition is blank")
    # A filter rejects aggregates, window functions, generators and non-boolean expressions.
    plan = empty_df.filter(rule.condition)._jdf.logicalPlan()
    if plan.nodeName() != "Filter" or not plan.subqueries().isEmpty():
        raise ValueError("the condition looks beyond its own row")
    if not plan.condition().deterministic():
        raise ValueError("the condition is not deterministic")
    # Rules are applied in parentheses, where a trailing alias or semicolon no longer parses.
    empty_df.selectExpr(rule.outcome)
    return {
        node["class"].rpartition(".")[2]
        for node in json.loads(plan.condition().toJSON())
    }


def _find_runtime_errors(
    rules: list[tuple[int, Rule]], df: DataFrame
) -> dict[int, str]:
    """Find the rules that raise an error on any row by recursively bisecting failing batches."""
    if not rules:
        return {}
    try:
        df.agg(F.max(size(all_failures([rule for _, rule in rules])))).collect()
    except (PySparkException, Py4JJavaError) as error:
        if _CLUSTER_ERROR_PATTERN.search(_first_line(error)):
            raise
        if len(rules) == 1:
            return {rules[0][0]: _first_line(error)}
        middle = len(rules) // 2
        return _find_runtime_errors(rules[:middle], df) | _find_runtime_errors(
            rules[middle:], df
        )
    return {}


def _first_line(error: Exception) -> str:
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().splitlines()[0]


@contextmanager
def _suppress_stack_traces() -> Iterator[None]:
    """Suppress the JVM stack traces that PySpark logs even for handled analysis errors."""
    logger = PySparkLogger.getLogger("SQLQueryContextLogger")

    def drop_record(record: logging.LogRecord) -> bool:
        return False

    logger.addFilter(drop_record)
    try:
        yield
    finally:
        logger.removeFilter(drop_record)
