"""Parsers for number, currency, timestamp and date strings. Invalid input yields null.

Each parser validates against a regex before casting, because Spark also accepts formats such as ``1d`` or ``0x1p3``.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
INFINITY_PATTERN = r"[+-]?(?i:inf(?:inity)?)"
TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}"
SHORT_DATE_PATTERN = r"[0-9]{2}[A-Za-z]{3}[0-9]{2}"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as the integer type ``data_type``. Returns null on overflow."""
    return F.when(is_full_match(text, INTEGER_PATTERN), text.try_cast(data_type))


def parse_money(text: Column) -> Column:
    """Parse a dollar amount such as ``$61,480.75`` or ``-$1,250`` as a double."""
    numeric_text = F.translate(text, "$,", "")
    return F.when(
        is_full_match(numeric_text, rf"\s*+{DECIMAL_PATTERN}\s*+"),
        numeric_text.try_cast("double"),
    )


def is_sensor_value(text: Column) -> Column:
    """Check whether the string is a decimal number or infinity, ignoring surrounding whitespace."""
    return is_full_match(text, rf"\s*+(?:{DECIMAL_PATTERN}|{INFINITY_PATTERN})\s*+")


def parse_epoch_seconds(text: Column, pattern: str = TIMESTAMP_PATTERN) -> Column:
    """Parse a UTC timestamp such as ``2024-01-05 08:00:54.476000`` into whole epoch seconds.

    ``pattern`` defines the accepted formats, which must begin with ``yyyy-MM-dd HH:mm:ss``.
    """
    truncated_utc = F.concat(
        F.substring(text, 1, len("yyyy-MM-dd HH:mm:ss")), F.lit("Z")
    )
    return F.when(
        is_full_match(text, pattern),
        F.unix_seconds(truncated_utc.try_cast("timestamp")),
    )


def parse_short_date(text: Column, max_date: date | None) -> Column:
    """Parse a date such as ``07MAY90`` into 2000-2099, subtracting a century if it falls after ``max_date``."""
    parsed_date = F.when(
        is_full_match(text, SHORT_DATE_PATTERN), F.try_to_date(text, "ddMMMyy")
    )
    if max_date is None:
        return parsed_date
    return F.add_months(
        parsed_date, F.when(parsed_date > F.lit(max_date), -1200).otherwise(0)
    )
