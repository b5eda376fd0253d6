"""Parse ages, birth years and body weights from free text."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    concat,
    date_sub,
    floor,
    lit,
    month,
    regexp_substr,
    substring_index,
    trim,
    when,
)

from casebridge.concepts import WEIGHT_UNITS
from casebridge.functions.codes import decode
from casebridge.functions.text import is_full_match, drop_prefix
from casebridge.schemas import NUMERIC

# Decades, years and months use calendar arithmetic; weeks, days and hours are fixed durations.
MONTHS_PER_AGE_UNIT = {"DEC": 120, "YR": 12, "MON": 1}
HOURS_PER_AGE_UNIT = {"WK": 168, "DY": 24, "HR": 1}

KILOGRAMS_PER_UNIT = {
    WEIGHT_UNITS["LBS"]: Decimal("0.45359237"),
    WEIGHT_UNITS["KG"]: Decimal("1"),
    WEIGHT_UNITS["GMS"]: Decimal("0.001"),
}
PLAUSIBLE_KILOGRAMS = (Decimal("0.2"), Decimal("650"))


def _repair_number(text: Column, otherwise: Column) -> Column:
    """Fix a malformed first character, or else return null for negatives, letters and commas.

    Repaired values are not revalidated, so ``05Y`` is returned as ``5Y``.
    """
    return (
        when(text.startswith("."), concat(lit("0"), text))
        .when(text.rlike(r"\A(?:0[0-9]|\s)"), drop_prefix(text, 1))
        .when(~text.rlike(r"\A-|[A-Za-z,]"), otherwise)
    )


def cleaned_age(age: Column) -> Column:
    """Apply at most one repair to an age string; return null if it cannot be repaired."""
    return _repair_number(age, otherwise=age)


def age_number(cleaned: Column) -> Column:
    """Parse the integer part of a cleaned age, allowing up to six digits."""
    text = trim(cleaned)
    integer_part = substring_index(text, ".", 1).try_cast("int")
    return when(is_full_match(text, r"[0-9]{1,6}(\.[0-9]*)?"), integer_part)


def birth_year(event_date: Column, age: Column, unit: Column) -> Column:
    """Return the year ``age`` units before the event, or null if unknown or before year 1."""
    months = age * decode(unit, MONTHS_PER_AGE_UNIT)
    days = ceil(age * decode(unit, HOURS_PER_AGE_UNIT) / 24).cast("int")
    year = coalesce(
        F.year(event_date) + floor((month(event_date) - 1 - months) / 12).cast("int"),
        F.year(date_sub(event_date, days)),
    )
    return when(year >= 1, year)


def decade(year: Column) -> Column:
    """Round ``year`` down to the start of its decade."""
    return year - year % 10


def clean_weight_text(weight: Column) -> Column:
    """Apply at most one repair to a weight; return null for words, ranges, estimates and fractions."""
    leading_number = regexp_substr(weight, lit(r"\A[0-9]+\.*[0-9]+"))
    first_value = when(weight.rlike(r"\s"), leading_number).otherwise(weight)
    has_trailing_dot = is_full_match(weight, r"[0-9]+\.")
    is_exact = ~weight.rlike("[-~`/]")
    return _repair_number(
        weight,
        otherwise=when(has_trailing_dot, concat(weight, lit("0"))).when(
            is_exact, first_value
        ),
    )


def parse_weight(cleaned: Column) -> Column:
    """Parse a cleaned weight as a decimal with scale 6; return null if malformed or on overflow."""
    text = trim(cleaned)
    return when(
        is_full_match(text, r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"),
        text.try_cast(NUMERIC),
    )


def kilograms(value: Column, unit_concept: Column) -> Column:
    """Convert a weight to kilograms exactly; return null for an unknown unit."""
    return value * decode(unit_concept, KILOGRAMS_PER_UNIT)
