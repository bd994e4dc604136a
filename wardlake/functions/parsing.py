"""Strict parsing of strings into typed values. Invalid input becomes null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring, when

DECIMAL_PATTERN = r"[+-]?\d+(\.\d+)?"

# Accepted formats. A plain cast would also accept "12d" or a date with trailing characters.
PATTERNS_BY_TYPE = {
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp": r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?",
    "double": rf"{DECIMAL_PATTERN}([eE][+-]?\d+)?|NaN|-?Infinity",
    "int": r"[+-]?\d+",
}


def parse(text: Column, data_type: str, pattern: str | None = None) -> Column:
    """Parse `text` as `data_type`, returning null for invalid values.

    Timestamps without a time zone are treated as UTC. Pass a regex as `pattern` to restrict the accepted format.
    """
    if data_type == "string":
        return text
    matches_pattern = text.rlike(rf"\A(?:{pattern or PATTERNS_BY_TYPE[data_type]})\z")
    if data_type == "timestamp":
        has_timezone = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
        text = when(has_timezone, text).otherwise(concat(text, lit("Z")))
    return when(matches_pattern, text.try_cast(data_type))
