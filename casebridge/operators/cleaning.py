"""Add cleaned values, keys and concept ids alongside the source columns, without a shuffle.

Each step is a separate projection. Spark fuses them into one pass but evaluates each intermediate
value only once, whereas a single nested expression would re-evaluate its regular expressions.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, trim

from casebridge import concepts
from casebridge.functions import demographics, durations
from casebridge.functions.codes import decode, route_concept
from casebridge.functions.dates import partial_date, repaired_event_date
from casebridge.functions.keys import parse_id, line_key


def derive_person_key(df: DataFrame) -> DataFrame:
    """Add ``person_id``, the numeric case id, and its string form ``person_source_value``."""
    keyed_df = df.withColumn("person_id", parse_id(col("caseid")))
    return keyed_df.withColumn("person_source_value", col("person_id").cast("string"))


def derive_source_key(df: DataFrame, sequence_column: str) -> DataFrame:
    """Add the drug line's ``line_key`` and its sequence number as ``line_seq``."""
    sequence = col(sequence_column)
    return df.withColumns(
        {"line_seq": sequence, "line_key": line_key(col("primaryid"), sequence)}
    )


def parse_partial_dates(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add date columns; ``columns`` maps each new column to the string column to parse."""
    return df.withColumns(
        {target: partial_date(col(source)) for target, source in columns.items()}
    )


def clean_age(demo: DataFrame) -> DataFrame:
    """Add the cleaned string ``age_clean`` and its integer value ``age_number``."""
    cleaned_df = demo.withColumn("age_clean", demographics.cleaned_age(col("age")))
    return cleaned_df.withColumn(
        "age_number", demographics.age_number(col("age_clean"))
    )


def repair_event_date(demo: DataFrame, keep_2020s: bool = False) -> DataFrame:
    """Add the string column ``event_dt_repaired``."""
    return demo.withColumn(
        "event_dt_repaired", repaired_event_date(col("event_dt"), keep_2020s)
    )


def impute_birth_year(demo: DataFrame, keep_2020s: bool = False) -> DataFrame:
    """Add ``year_of_birth`` by subtracting the cleaned age from the repaired event date."""
    repaired_df = repair_event_date(clean_age(demo), keep_2020s)
    dated_df = parse_partial_dates(repaired_df, {"_event_date": "event_dt_repaired"})
    year = demographics.birth_year(
        col("_event_date"), col("age_number"), col("age_cod")
    )
    return dated_df.select(*demo.columns, year.alias("year_of_birth"))


def clean_weight(demo: DataFrame) -> DataFrame:
    """Add the cleaned string ``wt_clean`` and its value ``wt_number``, in the reported unit."""
    cleaned_df = demo.withColumn("wt_clean", demographics.clean_weight_text(col("wt")))
    return cleaned_df.withColumn(
        "wt_number", demographics.parse_weight(col("wt_clean"))
    )


def normalize_duration_unit(ther: DataFrame) -> DataFrame:
    """Add ``dur_unit``."""
    return ther.withColumn("dur_unit", durations.duration_unit(col("dur_cod")))


def duration_range_midpoint(ther: DataFrame, column: str = "dur") -> DataFrame:
    """Add ``dur_midpoint``: ``column`` with a range replaced by its midpoint."""
    return ther.withColumn("dur_midpoint", durations.range_midpoint(col(column)))


def clean_duration(ther: DataFrame) -> DataFrame:
    """Add ``dur_clean`` and ``dur_unit``. Trimming runs last, so a padded range stays a range."""
    stripped_df = ther.withColumn("_unmarked", durations.without_marks(col("dur")))
    midpoint_df = duration_range_midpoint(stripped_df, "_unmarked")
    return normalize_duration_unit(
        midpoint_df.select(*ther.columns, trim("dur_midpoint").alias("dur_clean"))
    )


def duration_to_days(ther: DataFrame, convert_day_unit: bool = False) -> DataFrame:
    """Add ``duration_days``."""
    days = durations.whole_days(col("dur_clean"), col("dur_unit"), convert_day_unit)
    return clean_duration(ther).select(*ther.columns, days.alias("duration_days"))


def map_gender(demo: DataFrame) -> DataFrame:
    """Add ``gender_concept_id``."""
    return demo.withColumn("gender_concept_id", decode(col("sex"), concepts.GENDERS))


def map_route(drug: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Add ``route_concept_id``."""
    return drug.withColumn("route_concept_id", route_concept(col("route"), ignore_case))


def map_outcome(outc: DataFrame) -> DataFrame:
    """Add ``outc_concept_id`` from the outcome code; the curated SNOMED concept is not used."""
    return outc.withColumn(
        "outc_concept_id", decode(col("outc_code"), concepts.OUTCOMES)
    )


def map_weight_unit(demo: DataFrame) -> DataFrame:
    """Add ``unit_concept_id``."""
    return demo.withColumn(
        "unit_concept_id", decode(col("wt_cod"), concepts.WEIGHT_UNITS)
    )


def prefer_snomed_concept(indi: DataFrame) -> DataFrame:
    """Add ``condition_concept_id``: the SNOMED concept, falling back to the MedDRA concept."""
    concept_id = coalesce("snomed_indication_concept_id", "indication_concept_id")
    return indi.withColumn("condition_concept_id", concept_id)
