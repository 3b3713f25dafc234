"""String cleaning and CSV parsing helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma and the next field. Quoted commas are not delimiters; an unclosed quote runs to the end of the line.
CSV_FIELD_PATTERN = r',((?:[^",]++|"[^"]*+"?+)*+)'
QUOTED_SECTION_PATTERN = r'"((?:[^"]++|"")*+)"?+'


def strip_prefix(text: Column, prefix: str) -> Column:
    """Remove one leading occurrence of ``prefix`` (case-sensitive)."""
    return F.when(
        text.startswith(prefix), F.substr(text, F.lit(len(prefix) + 1))
    ).otherwise(text)


def numbered_label(prefix: str, number: Column) -> Column:
    """Format a label such as ``SYN-0042``. Numbers over four digits are not truncated, so labels never collide."""
    return F.format_string("%s-%04d", F.lit(prefix), number)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into an array of fields, keeping quotes. Unlike ``from_csv``, this preserves the field count."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), 1)


def csv_text(field: Column) -> Column:
    """Unquote a field from ``split_csv_line``, returning null if it is empty."""
    unquoted = F.replace(
        F.regexp_replace(field, QUOTED_SECTION_PATTERN, "$1"), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '"', '""'), None)
        .when(field.contains('"'), unquoted)
        .otherwise(field)
    )
