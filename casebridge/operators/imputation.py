"""Impute fact dates from therapy episodes and events, the only dates that reports provide.

Episodes are compared by their raw date strings and only the selected value is parsed, so an
unparseable value yields a null date instead of falling back to the next episode. Each step
aggregates its source to one row per key before the shuffle and never adds or drops fact rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, greatest, lit, struct, when

from casebridge.functions.dates import partial_date
from casebridge.operators import cleaning
from casebridge.operators.relational import join_lookup, prevent_broadcast
from casebridge.options import STANDARD_OPTIONS, Options


def _with_line_key(ther: DataFrame) -> DataFrame:
    return cleaning.derive_source_key(ther, "dsg_drug_seq")


def impute_condition_start(
    conditions: DataFrame, ther: DataFrame, options: Options = STANDARD_OPTIONS
) -> DataFrame:
    """Add ``condition_start_date``: the earliest start date of the drug given for the condition."""
    earliest_start = partial_date(F.min("start_dt")).alias("condition_start_date")
    start_dates = _with_line_key(ther).groupBy(*options.line_keys).agg(earliest_start)
    return join_lookup(conditions, prevent_broadcast(start_dates), options.line_keys)


def impute_death_date(
    deaths: DataFrame, ther: DataFrame, options: Options = STANDARD_OPTIONS
) -> DataFrame:
    """Add ``death_date``: the patient's latest therapy end date across all drugs."""
    latest_end = partial_date(F.max("end_dt")).alias("death_date")
    ended_episodes = cleaning.derive_person_key(ther.filter(col("end_dt").isNotNull()))
    end_dates = ended_episodes.groupBy(*options.person_keys).agg(latest_end)
    return join_lookup(deaths, prevent_broadcast(end_dates), options.person_keys)


def days_supply_from_dates(periods: DataFrame) -> DataFrame:
    """Add ``days_supply``: the number of days from ``start_date`` to ``end_date``, inclusive."""
    return periods.withColumn("days_supply", datediff("end_date", "start_date") + 1)


def fill_missing_days_supply(periods: DataFrame) -> DataFrame:
    """Fill null ``days_supply`` with ``stated_days``, the longest reported duration."""
    days_supply = coalesce("days_supply", "stated_days")
    return periods.withColumn("days_supply", days_supply).drop("stated_days")


def apply_days_supply_floor(
    periods: DataFrame, null_negative: bool = False
) -> DataFrame:
    """Replace a ``days_supply`` of 0 with 1. Keep negatives unless ``null_negative`` is set."""
    days_supply = col("days_supply")
    floored = when(days_supply >= 0, greatest(days_supply, lit(1)))
    return periods.withColumn(
        "days_supply", floored if null_negative else floored.otherwise(days_supply)
    )


def build_exposure_periods(
    ther: DataFrame, options: Options = STANDARD_OPTIONS
) -> DataFrame:
    """Return one ``start_date``, ``end_date`` and ``days_supply`` per drug line.

    Both dates come from the earliest episode that has at least one of them. The reported duration
    may come from any episode, so a single aggregation computes the dates and the duration.
    """
    start, end = col("start_dt"), col("end_dt")
    nulls_last_key = struct(start.isNull(), start, end.isNull(), end)
    drug_lines = (
        cleaning.duration_to_days(_with_line_key(ther), options.convert_day_unit)
        .groupBy(*options.line_keys)
        .agg(
            F.min(when(start.isNotNull() | end.isNotNull(), nulls_last_key)).alias(
                "first"
            ),
            F.max("duration_days").alias("stated_days"),
        )
        .dropna(subset=options.line_keys)
    )
    date_columns = {"start_date": "first.start_dt", "end_date": "first.end_dt"}
    periods = days_supply_from_dates(
        cleaning.parse_partial_dates(drug_lines, date_columns).drop("first")
    )
    return apply_days_supply_floor(
        fill_missing_days_supply(periods), options.null_negative_supply
    )


def impute_exposure_period(
    exposures: DataFrame, ther: DataFrame, options: Options = STANDARD_OPTIONS
) -> DataFrame:
    """Add the start date, end date and days of supply of each exposure's drug line."""
    periods = build_exposure_periods(ther, options).withColumnsRenamed(
        {"start_date": "drug_exposure_start_date", "end_date": "drug_exposure_end_date"}
    )
    return join_lookup(exposures, prevent_broadcast(periods), options.line_keys)


def with_event_date(demo: DataFrame, options: Options = STANDARD_OPTIONS) -> DataFrame:
    """Add the ``event_date`` used by facts. With the standard options it is not repaired."""
    if options.repair_all_event_dates:
        repaired_df = cleaning.repair_event_date(demo, options.keep_2020s_dates)
        return cleaning.parse_partial_dates(
            repaired_df, {"event_date": "event_dt_repaired"}
        )
    return cleaning.parse_partial_dates(demo, {"event_date": "event_dt"})


def attach_observation_date(
    observations: DataFrame, demo: DataFrame, options: Options = STANDARD_OPTIONS
) -> DataFrame:
    """Add ``observation_date``: the patient's earliest parseable event date."""
    reports = cleaning.derive_person_key(with_event_date(demo, options))
    event_dates = reports.groupBy(*options.person_keys).agg(
        F.min("event_date").alias("observation_date")
    )
    return join_lookup(
        observations, prevent_broadcast(event_dates), options.person_keys
    )
