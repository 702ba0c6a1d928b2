"""Strict string parsers that return null for malformed input.

``try_cast`` alone is too lenient for validation: it accepts ``1.5d`` as a number and ``2025`` as a date.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.numeric import finite

_DECIMAL_PATTERN = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIMESTAMP_PATTERN = rf"\A({_DATE_PATTERN}T\d{{2}}:\d{{2}}:\d{{2}}(?:\.\d+)?)(?:Z|[+-]\d{{2}}(?::?\d{{2}})?)?\z"


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number as a double."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer."""
    return text.try_cast("long")


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_clock_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp as ``timestamp_ntz`` with microsecond precision. Any zone offset is ignored."""
    return F.regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def parse_json_object(text: Column) -> Column:
    """Parse exactly one JSON object into a string map, which distinguishes missing fields from null ones.

    ``from_json`` ignores trailing content after the first value. To detect it, the input is wrapped in an array with
    a sentinel object, which must parse as the second element. The sentinel holds the input's own digest, so the input
    cannot forge it.
    """
    digest = F.md5(text)
    wrapped_json = F.concat(F.lit("["), text, F.lit(',{"seal":"'), digest, F.lit('"}]'))
    parsed = F.from_json(
        wrapped_json, "array<map<string,string>>", {"allowSingleQuotes": "false"}
    )
    return F.transform(
        F.array(parsed),
        lambda items: F.when(F.get(items, 1)["seal"] == digest, items[0]),
    )[0]
