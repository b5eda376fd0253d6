"""Parse reported therapy durations and normalize their units."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    floor,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    reverse,
    shiftright,
    split_part,
    substring_index,
    trim,
    when,
)

from casebridge.functions.codes import decode
from casebridge.functions.text import DECIMAL_PATTERN, is_full_match

# Maps each standard duration unit to a prefix pattern matching its reported spellings.
UNIT_PATTERNS = {
    "YR": r"Y\z|YEAR|YR",
    "MON": "MO",
    "WK": "WEEK|WK",
    "DAY": r"D\z|DA",
    "HR": "HR|HOUR",
    "MIN": "MIN",
    "SEC": "SEC",
}

DAYS_PER_UNIT = {"YR": 365, "MON": 30, "WK": 7}
UNITS_PER_DAY = {"HR": 24, "MIN": 1440, "SEC": 86400}

# Range formats that are replaced by their midpoint, e.g. 1-2, 7-10, 10-14, 1.5-2 and 1-1.5.
RANGE_PATTERN = r"\d-\d|\d-\d\d|\d\d-\d\d|\d\.\d-\d|\d-\d\.\d"


def duration_unit(code: Column) -> Column:
    """Map a known spelling to its standard unit; other values are only trimmed."""
    text = trim(code)
    matches = [
        when(text.rlike(rf"\A(?:{prefix})"), unit)
        for unit, prefix in UNIT_PATTERNS.items()
    ]
    return coalesce(*matches, text)


def without_marks(duration: Column) -> Column:
    """Remove the first ``>`` (or the first ``<`` if there is none), then the first tab."""
    without_operator = regexp_replace(duration, r"\A(?:([^>]*)>|([^<]*)<)", "$1$2")
    return regexp_replace(without_operator, r"\A([^\t]*)\t", "$1")


def range_midpoint(duration: Column) -> Column:
    """Replace a short range with its midpoint (two decimals, no leading zero); keep other values."""
    low, high = (
        substring_index(duration, "-", side).try_cast("decimal(3,1)")
        for side in (1, -1)
    )
    midpoint = ((low + high) / 2).cast("decimal(4,2)").cast("string")
    is_range = is_full_match(duration, RANGE_PATTERN)
    return when(is_range, ltrim(midpoint, lit("0"))).otherwise(duration)


def _multiply_and_round(number: Column, factor: Column) -> Column:
    """Multiply a decimal string by an integer ``factor`` at full precision and round half up.

    Uses long multiplication from the last fractional digit. The final carry is the number of half
    units that the fraction contributes to the product.
    """
    fraction = split_part(number, lit("."), lit(2))
    half_units = aggregate(
        regexp_extract_all(reverse(fraction), lit(r"\d"), 0),
        lit(0).cast("long"),
        lambda carry, digit: floor((digit.cast("long") * 2 * factor + carry) / 10),
    )
    integer_part = substring_index(number, ".", 1).try_cast("int").cast("long")
    return integer_part * factor + shiftright(half_units + 1, 1)


def whole_days(
    duration: Column, unit: Column, convert_day_unit: bool = False
) -> Column:
    """Convert a numeric duration in ``unit`` to days, rounding half up; return null on int overflow.

    Uses decimal arithmetic because floating-point error would round some ties the wrong way.
    """
    days_per_unit = DAYS_PER_UNIT | {"DAY": 1} if convert_day_unit else DAYS_PER_UNIT
    multiplied = _multiply_and_round(duration, decode(unit, days_per_unit))

    # Half a day is an integer multiple of every shorter unit, so truncation cannot affect rounding.
    integer_part = substring_index(duration, ".", 1).try_cast("decimal(18,0)")
    divided = F.round(integer_part / decode(unit, UNITS_PER_DAY)).cast("long")

    days = coalesce(multiplied, divided).try_cast("int")
    return when(is_full_match(duration, DECIMAL_PATTERN), days)
