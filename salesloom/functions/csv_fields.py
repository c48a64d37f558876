"""Strict CSV parsers. Values that do not match the expected format become null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesloom import schemas

# Spark options for RFC 4180 quoting. Without the second, a NUL next to a quote would be dropped.
QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# An RFC 4180 field: either quoted with inner quotes doubled, or without quotes and commas.
# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}"


def is_data_line(line: Column, first_column: str) -> Column:
    """Return whether the line is neither a header nor blank."""
    return ~line.rlike(rf'\A(?:("?){first_column}\1(?:,|\z)| *\z)')


def fields(line: Column, columns: Sequence[str]) -> Column:
    """Parse a CSV line into a struct of unquoted strings, with empty fields as null.

    Returns null if the quoting or field count is invalid. The line is validated first because
    Spark's CSV parser silently repairs stray quotes and pads short lines.
    """
    is_well_formed = line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(columns) - 1}}}\z"
    )
    text_schema = schemas.build_schema(
        **dict.fromkeys(columns, schemas.TEXT)
    ).simpleString()
    return F.when(is_well_formed, F.from_csv(line, text_schema, QUOTE_OPTIONS))


def parse_integer(text: Column, max_digits: int = 18) -> Column:
    return _null_unless_matches(text, rf"-?\d{{1,{max_digits}}}").try_cast(schemas.ID)


def parse_money(text: Column) -> Column:
    return _null_unless_matches(text, r"-?\d{1,15}(?:\.\d{1,4})?").try_cast(
        schemas.MONEY
    )


def time(text: Column) -> Column:
    """Parse a yyyy-MM-dd HH:mm:ss.SSS timestamp, returning null for invalid calendar dates."""
    return _null_unless_matches(text, _TIMESTAMP_PATTERN).try_cast(schemas.TIME)


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text)
