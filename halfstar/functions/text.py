"""Strict parsing of delimited text. Malformed fields become null instead of raising an error."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any number with up to 18 digits fits in a 64-bit integer.
MAX_DIGITS = 18


def drop_carriage_return(line: Column) -> Column:
    """Strip a single trailing carriage return, if present."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_fields(line: Column, separator: str, limit: int = -1) -> Column:
    """Split on a literal separator, keeping empty fields. Quotes get no special handling."""
    return F.split(line, re.escape(separator), limit)


def split_fixed(line: Column, separator: str, n_fields: int) -> list[Column]:
    """Split into exactly `n_fields` fields. The last holds any remainder; missing ones are ""."""
    fields = split_fields(line, separator, n_fields)
    return [F.coalesce(F.get(fields, index), F.lit("")) for index in range(n_fields)]


def parse_integer(field: Column, max_digits: int = MAX_DIGITS) -> Column:
    """Parse ASCII digits as a long, allowing a minus sign and surrounding spaces."""
    return _parse_number(field, f"[0-9]{{1,{max_digits}}}", "long")


def parse_decimal(field: Column) -> Column:
    """Parse a double, using the `parse_integer` format plus an optional fractional part."""
    return _parse_number(field, rf"[0-9]{{1,{MAX_DIGITS}}}(?:\.[0-9]+)?", "double")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _parse_number(field: Column, pattern: str, data_type: str) -> Column:
    return F.when(field.rlike(rf"\A *-?{pattern} *\z"), field.try_cast(data_type))
