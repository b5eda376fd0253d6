"""Parsing and repair of reported date strings, which may be partial or mistyped."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, overlay, rpad, when, year

from casebridge.functions.text import is_full_match, drop_prefix

FULL_DATE_PATTERN = "[0-9]{8}"


def missing_date() -> Column:
    """Return the sentinel stored in a loaded CDM when a required date is unknown."""
    return lit("0001-01-01").cast("date")


def partial_date(text: Column) -> Column:
    """Parse ``YYYYMMDD``, ``YYYYMM`` or ``YYYY``, returning null for anything else.

    A missing month or day defaults to 01.
    """
    padded = rpad(text, 8, "01")
    iso_date = concat_ws(
        "-", text.substr(1, 4), padded.substr(5, 2), padded.substr(7, 2)
    )
    return when(
        is_full_match(text, "(?!0000)(?:[0-9]{2}){2,4}"), iso_date.try_cast("date")
    )


def is_plausible_date(date: Column) -> Column:
    """Check whether ``date`` falls in the years 1900 to 2099."""
    return year(date).between(1900, 2099)


def repaired_event_date(text: Column, keep_2020s: bool = False) -> Column:
    """Fix one common typo in the leading digits of a date; the result may still be unparseable.

    A wrong or transposed century becomes 20, a leading month is moved after the year, and dates
    starting with 11 to 18 become null. Unless ``keep_2020s`` is set, 202x is rewritten to 201x.
    """
    has_wrong_century = text.rlike(r"\A(?:[013-9,]0|02|21)")
    is_month_first = text.rlike(r"\A0[3-9]20")
    has_wrong_decade = lit(False) if keep_2020s else text.startswith("202")
    return (
        when(has_wrong_century, overlay(text, lit("20"), 1))
        .when(is_month_first, concat(drop_prefix(text, 2), text.substr(1, 2)))
        .when(has_wrong_decade, overlay(text, lit("1"), 3))
        .when(~text.rlike(r"\A1[1-8]"), text)
    )
