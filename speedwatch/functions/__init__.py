"""Column expressions shared by the jobs: parsing, predicates, identifiers and schemas."""

from speedwatch.functions.ids import violation_id
from speedwatch.functions.schemas import (
    VIOLATION_FIELDS,
    VIOLATION_STRUCT,
    violation_struct,
)
from speedwatch.functions.speeding import over_limit
from speedwatch.functions.times import interval_micros, parse_utc_text

__all__ = [
    "VIOLATION_FIELDS",
    "VIOLATION_STRUCT",
    "interval_micros",
    "over_limit",
    "parse_utc_text",
    "violation_id",
    "violation_struct",
]
