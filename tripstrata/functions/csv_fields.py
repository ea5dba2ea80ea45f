"""Schemaless parsing of CSV lines whose field count is unknown."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripstrata.functions.sql import literal, quoted

# Matches a comma and the next field. Possessive quantifiers avoid stack overflow on long fields.
_FIELD = r',((?:[^,"]++|"[^"]*+"?+)*+)'
# Matches a field as Spark's parser does: commas are only quoted if the field starts with a quote.
_WHOLE_FIELD = r'(?>"(?!\z)(?:[^"]++|"")*+[^,]*+|(?!")[^,]*+|)'


def split_csv_fields(column: str) -> Column:
    """Split a CSV line into an array of strings, with empty strings for empty fields.

    Commas are delimiters only outside double quotes. In a quoted field, a doubled quote is an
    escaped quote. An unclosed quote extends to the end of the line.
    """
    line = quoted(column)
    raw_fields = f"regexp_extract_all(concat(',', {line}), {literal(_FIELD)})"
    unquoted = (
        """if(startswith(f, '"'), regexp_replace(substr(f, 2), '"("?)', '$1'), f)"""
    )
    return F.expr(
        f"""if(contains({line}, '"'), transform({raw_fields}, f -> {unquoted}), split({line}, ',', -1))"""
    )


def truncate_csv_fields(column: str, max_fields: int) -> Column:
    """Truncate a CSV line to ``max_fields`` fields, dropping an opening quote at end of line.

    Spark's parser fails on lines with too many fields and treats such a quote as literal text.
    """
    pattern = literal(f"^{_WHOLE_FIELD}(?:,{_WHOLE_FIELD}){{0,{max_fields - 1}}}+")
    return F.expr(f"regexp_extract({quoted(column)}, {pattern}, 0)")


def csv_field_count(column: str) -> Column:
    """Count the fields ``split_csv_fields`` would return, without building the array."""
    line = quoted(column)
    outside_quotes = f"""if(contains({line}, '"'), regexp_replace({line}, '"[^"]*+"?+', ''), {line})"""
    return F.expr(f"{_count_occurrences(outside_quotes, ',')} + 1")


def has_unclosed_quote(column: str) -> Column:
    """Return whether a line contains an odd number of double quotes."""
    quote_count = _count_occurrences(quoted(column), '"')
    return F.expr(f"bit_get({quote_count}, 0) = 1")


def _count_occurrences(expr: str, character: str) -> str:
    return (
        f"(octet_length({expr}) - octet_length(replace({expr}, {literal(character)})))"
    )
