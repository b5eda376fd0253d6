"""Parse numeric keys from the string IDs in reports."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, when

from casebridge.functions.text import DIGITS_PATTERN, is_full_match


def parse_id(text: Column) -> Column:
    """Parse ``text`` as a bigint; return null if it is not all digits or overflows."""
    return when(is_full_match(text, DIGITS_PATTERN), text.try_cast("long"))


def line_key(primaryid: Column, sequence: Column) -> Column:
    """Build a drug line's source key by concatenating the report ID and sequence number.

    There is no delimiter, so keys can collide, e.g. line 11 of report 1001 and line 1 of report 10011.
    """
    return parse_id(concat(primaryid, sequence))


def parse_case_version(text: Column) -> Column:
    """Parse a version number of one to nine digits; return null otherwise."""
    return when(is_full_match(text, "[0-9]{1,9}"), text.try_cast("int"))
