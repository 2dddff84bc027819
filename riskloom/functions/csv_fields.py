"""Strict CSV parsing: a field either has no quotes or is fully quoted with inner quotes doubled.

Spark's CSV reader tolerates malformed quoting. These expressions detect malformed lines so they
can be quarantined. Lines without quotes, the vast majority, skip the quoting regexes.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

# Possessive quantifiers prevent a regex stack overflow on long lines.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^,"]*+)'


def has_valid_quoting(line: Column) -> Column:
    """Check whether the line follows the strict quoting rule."""
    return ~line.contains('"') | line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
    )


def count_fields(line: Column) -> Column:
    """Count the fields in a validly quoted line without splitting it."""
    stripped = when(
        line.contains('"'), regexp_replace(line, _QUOTED_FIELD_PATTERN, "")
    ).otherwise(line)
    return octet_length(stripped) - octet_length(replace(stripped, lit(","))) + 1


def split_fields(line: Column) -> Column:
    """Split a validly quoted line into unquoted fields, preserving whitespace."""
    raw = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)
    return when(line.contains('"'), transform(raw, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
