"""Numeric parsing and exact decimal arithmetic for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tripstrata.functions.sql import all_finite, matches_regex, quoted

PLAIN_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
FLOATING_POINT = rf"(?:{PLAIN_DECIMAL}(?:[eE][+-]?[0-9]+)?|NaN)"
MONEY_TYPE = "decimal(24,2)"

_WIDE_MONEY_TYPE = "decimal(36,2)"
# Below this limit, a double has enough precision to represent an amount's cents exactly.
_EXACT_CENTS_LIMIT = 1e12


def parse_integer(column: str, sql_type: str = "int") -> Column:
    """Parse a decimal string such as ``-12.80`` as an integer, truncating toward zero.

    Returns null on invalid input or overflow. The fractional part is removed before casting, so
    ``0.99999999999999999`` becomes 0 rather than 1.
    """
    col_sql = quoted(column)
    integer_part = f"substring_index({col_sql}, '.', 1)"
    digits = f"if(trim({integer_part}) IN ('', '+', '-'), '0', {integer_part})"
    return _cast_if_matches(col_sql, PLAIN_DECIMAL, digits, sql_type)


def parse_plain_decimal(column: str, sql_type: str) -> Column:
    """Parse a decimal string without an exponent as a floating-point or decimal type.

    Decimal types round half away from zero. Returns null on invalid input or overflow.
    """
    value_sql = col_sql = quoted(column)
    if sql_type in ("float", "double"):
        # Strings under 39 characters cannot overflow, so they skip the extra cast.
        value_sql = f"if(length({col_sql}) < 39 OR {all_finite(f'{sql_type}({col_sql})')}, {col_sql}, NULL)"
    return _cast_if_matches(col_sql, PLAIN_DECIMAL, value_sql, sql_type)


def parse_floating_point(column: str) -> Column:
    """Parse decimal notation, scientific notation or ``NaN`` as a double."""
    col_sql = quoted(column)
    return _cast_if_matches(col_sql, FLOATING_POINT, col_sql, "double")


def _cast_if_matches(
    col_sql: str, pattern: str, value_sql: str, sql_type: str
) -> Column:
    is_match = matches_regex(col_sql, f" *{pattern} *")
    return expr(f"CASE WHEN {is_match} THEN try_cast({value_sql} AS {sql_type}) END")


def as_money(column: str) -> Column:
    """Cast an amount to a decimal with two places, so that sums are order-independent.

    Rounds half away from zero. Null, NaN and infinity become zero. Returns null on overflow.
    """
    amount = quoted(column)
    return expr(
        f"try_cast(if({all_finite(amount)}, {amount}, 0) AS {_WIDE_MONEY_TYPE})"
    )


def strict_sum(expression: str, where: str = "true") -> str:
    """Build SQL for a decimal sum that is null on overflow or if any included value is null."""
    filtered_sql = f"if({where}, {expression}, 0)"
    return f"if(count({filtered_sql}) = count(*), try_sum({filtered_sql}), NULL)"


def to_cents(column: str) -> Column:
    """Convert an amount to an exact decimal number of cents, rounding half away from zero.

    Returns null for magnitudes of 1e29 or more. Only large amounts and those near a half-cent
    boundary fall back to Spark's slow decimal rounding.
    """
    amount = quoted(column)
    rounded = f"rint({amount} * 100)"
    use_fast_path = f"abs({amount}) < {_EXACT_CENTS_LIMIT} AND abs({amount} * 100 - {rounded}) < 0.4"
    cents = f"if({use_fast_path}, bigint({rounded}), try_cast({amount} AS decimal(31,2)) * 100)"
    return expr(f"cast({cents} AS decimal(31,0))")


def round_to_significant_digits(column: str, digits: int) -> Column:
    """Round a finite number to ``digits`` significant digits and at most nine decimal places."""
    number = quoted(column)
    scale = f"pow(10, least({digits - 1} - floor(log10(abs({number}))), 9))"
    return expr(f"rint({number} * {scale}) / {scale}")


def rounded_ratio(numerator: str, denominator: str, places: int) -> Column:
    """Divide two SQL expressions exactly, round half away from zero and return a double.

    Floating-point division could push the quotient across a rounding boundary. Both operands are
    cast to six decimal places, and the denominator must be positive.
    """
    num, denom = (
        f"cast({operand} AS decimal(26,6))" for operand in (numerator, denominator)
    )
    scale = 10**places
    scaled_ratio = (
        f"(2 * {scale} * {num} + int(sign({num})) * {denom}) div (2 * {denom})"
    )
    return expr(f"({scaled_ratio}) / {scale}")
