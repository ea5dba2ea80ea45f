"""Timestamp parsing and duration calculations in the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tripstrata.functions.sql import literal, matches_regex, quoted

# Timestamp format used in trip files, as a Spark datetime pattern and as a regular expression.
STANDARD_FORMAT = "yyyy-MM-dd HH:mm:ss"
STANDARD_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"

_TIMEZONE_PATTERN = r" ?(?:Z|[+-]\d\d?(?::\d\d?)?|[+-]\d{4})"
_LENIENT_PATTERN = rf"\s*\d{{4}}-\d\d?-\d\d?(?:[ T]\d\d?:\d\d?(?::\d\d?(?:\.\d+)?)?(?:{_TIMEZONE_PATTERN})?)?\s*"
_MINUTES_BEFORE_ZONE = r"([ T]\d\d?:\d\d?)(?= ?[Z+-])"


def parse_timestamp_fixed(column: str, fmt: str = STANDARD_FORMAT) -> Column:
    """Parse a timestamp that exactly matches ``fmt``, returning null otherwise."""
    col_sql = quoted(column)
    if fmt != STANDARD_FORMAT:
        return expr(f"try_to_timestamp({col_sql}, {literal(fmt)})")
    # A cast parses this format faster than the formatter does, under any time parser policy.
    is_match = matches_regex(col_sql, STANDARD_PATTERN)
    return expr(f"CASE WHEN {is_match} THEN try_cast({col_sql} AS timestamp) END")


def parse_timestamp_auto(column: str) -> Column:
    """Parse a year-month-day date with optional time, fractional seconds and time zone.

    Returns null for any other input. The zone must be ``Z`` or an offset. Spark's cast alone would
    also accept zone names and assign the current date to time-only values. It only accepts a zone
    after seconds, so missing seconds are filled in.
    """
    col_sql = quoted(column)
    with_seconds = f"regexp_replace({col_sql}, {literal(_MINUTES_BEFORE_ZONE)}, {literal('$1:00')})"
    parsed = f"coalesce(try_cast({col_sql} AS timestamp), try_cast({with_seconds} AS timestamp))"
    return expr(
        f"CASE WHEN {matches_regex(col_sql, _LENIENT_PATTERN)} THEN {parsed} END"
    )


def duration_minutes(start: str, end: str) -> Column:
    """Return the signed duration in minutes between two timestamps, or null if either is null.

    Both timestamps are truncated to whole seconds first.
    """
    return expr(f"(unix_seconds({quoted(end)}) - unix_seconds({quoted(start)})) / 60")
