"""String matching and normalization that treat only ASCII characters as letters and digits."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    octet_length,
    substr,
    translate,
    trim,
    upper,
    when,
)

DIGITS_PATTERN = "[0-9]+"
DECIMAL_PATTERN = r"[0-9]+(\.[0-9]+)?"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches; unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def drop_prefix(text: Column, prefix_length: int) -> Column:
    """Remove the first ``prefix_length`` characters from ``text``."""
    return substr(text, lit(prefix_length + 1))


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters and leave all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, upper(text)).otherwise(
        translate(text, ascii_lowercase, ascii_uppercase)
    )


def normal_name(text: Column) -> Column:
    """Normalize a free-text name for comparison: trim, uppercase, and return null if empty."""
    trimmed = trim(text)
    return when(trimmed != "", ascii_upper(trimmed))
