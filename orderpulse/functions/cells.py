"""Strict parsers for spreadsheet cells. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_to_null(cell: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(cell), F.lit(""))


def _parse(
    text: Column, value_pattern: str, suffix_pattern: str, data_type: str
) -> Column:
    """Extract and cast the value if the entire text matches ``value_pattern`` plus an optional suffix."""
    value = F.regexp_extract(text, rf"\A({value_pattern})(?:{suffix_pattern})?\z", 1)
    return value.try_cast(data_type)


def parse_id(text: Column) -> Column:
    """Parse an integer of up to 18 digits, allowing the ``.0`` suffix that spreadsheets may append."""
    return _parse(text, r"-?[0-9]{1,18}", r"\.0", "bigint")


def parse_count(text: Column) -> Column:
    """Parse an integer of up to 9 digits, allowing the ``.0`` suffix that spreadsheets may append."""
    return _parse(text, r"-?[0-9]{1,9}", r"\.0", "int")


def parse_month(text: Column) -> Column:
    """Parse a month number from 1 to 12."""
    month = parse_count(text)
    return F.when(month.between(1, 12), month)


def parse_amount(text: Column) -> Column:
    """Parse a monetary amount with up to ten integer digits and two decimal places."""
    return _parse(text, r"-?[0-9]{1,10}(?:\.[0-9]{1,2})?", "", "decimal(12,2)")


def parse_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, allowing the ``00:00:00`` suffix that spreadsheets may append."""
    return _parse(text, r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", " 00:00:00", "date")
