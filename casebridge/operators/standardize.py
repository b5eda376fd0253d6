"""Stage one: filter to retained reports, deduplicate resubmitted rows and join curated concepts.

IDs are compared as exact strings and nulls never match. Lookups never add or remove rows: when a
key has several matches the smallest is used, so results don't depend on input order.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, desc, isnull, lit, nvl2, struct

from casebridge.functions.keys import parse_case_version
from casebridge.operators.key_list import KeyList
from casebridge.operators.relational import (
    sort_for_compression,
    broadcast_if_small,
    first_per_key,
    has_hot_key,
    join_lookup,
    prevent_broadcast,
    min_per_key,
)
from casebridge.workspace import materialize

REPORT_KEY = ["primaryid"]
DRUG_LINE_KEY = ["primaryid", "drug_seq"]
_DRUG_DEDUP_KEY = ["primaryid", "_slot"]

# Columns selected from each lookup table.
CURATED_DEMOGRAPHIC_COLUMNS = ["event_dt", "age", "sex", "reporter_country"]
REACTION_DETAIL_COLUMNS = ["caseid", "drug_rec_act", "filename"]
INDICATION_DETAIL_COLUMNS = ["caseid", "filename"]


@dataclass(frozen=True)
class RetainedCases:
    """The retained-case list, deduplicated by report and materialized for reuse across tables."""

    rows: DataFrame
    reports: KeyList

    @classmethod
    def of(cls, cases: DataFrame) -> "RetainedCases":
        deduped_df = materialize(_get_report_case_ids(cases))
        return cls(
            broadcast_if_small(deduped_df), KeyList(deduped_df.select(*REPORT_KEY))
        )


Cases = DataFrame | RetainedCases


def _get_report_case_ids(cases: Cases) -> DataFrame:
    is_deduped = isinstance(cases, RetainedCases)
    return cases.rows if is_deduped else min_per_key(cases, REPORT_KEY, ["caseid"])


def _get_retained_report_ids(cases: DataFrame) -> DataFrame:
    return cases.select(*REPORT_KEY).distinct()


def filter_retained_cases(df: DataFrame, cases: Cases) -> DataFrame:
    """Return the rows whose report is in the retained-case list."""
    if isinstance(cases, RetainedCases):
        return cases.reports.keep(df)
    return join_lookup(df, _get_retained_report_ids(cases), REPORT_KEY, "left_semi")


def dedup_demo(demo: DataFrame, order_by: str = "ingest_order") -> DataFrame:
    """Return the latest record for each report."""
    return first_per_key(demo, REPORT_KEY, [desc(order_by)])


def _sequence_key(sequence_col: str) -> Column:
    return concat(lit("="), sequence_col)


def _null_safe_line_key(order_by: str = "ingest_order") -> Column:
    """Build a non-null line key within a report; rows without ``drug_seq`` each get a unique key."""
    return coalesce(_sequence_key("drug_seq"), col(order_by).cast("string"))


def _add_line_key(drug: DataFrame, order_by: str = "ingest_order") -> DataFrame:
    return drug.withColumn("_slot", _null_safe_line_key(order_by))


def _repartition_by_line(drug: DataFrame) -> DataFrame:
    """Repartition drug rows by line key, sorting them first to improve shuffle compression."""
    dosing = struct(isnull("lot_num"), "route", "dose_unit")
    sorted_df = sort_for_compression(
        drug, dosing, struct("dechal", "role_cod", "rechal"), "drugname"
    )
    return sorted_df.repartition(*REPORT_KEY, _null_safe_line_key())


def _keep_latest_per_line(
    keyed_df: DataFrame, order_by: str = "ingest_order"
) -> DataFrame:
    return first_per_key(keyed_df, _DRUG_DEDUP_KEY, [desc(order_by)])


def _join_drug_concepts(keyed_df: DataFrame, mapping: DataFrame) -> DataFrame:
    concepts_df = mapping.groupBy(
        *REPORT_KEY, _sequence_key("drug_seq").alias("_slot")
    ).agg(F.min("standard_concept_id").alias("standard_concept_id"))
    return keyed_df.join(
        prevent_broadcast(concepts_df), _DRUG_DEDUP_KEY, "left"
    ).select(*keyed_df.columns, "standard_concept_id")


def dedup_drug(drug: DataFrame, order_by: str = "ingest_order") -> DataFrame:
    """Return the latest record for each drug line, keeping all rows without a sequence number."""
    return _keep_latest_per_line(_add_line_key(drug, order_by), order_by).drop("_slot")


def attach_drug_concept(drug: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add ``standard_concept_id`` to de-duplicated lines; of several concepts, the smallest."""
    return _join_drug_concepts(_add_line_key(drug), mapping).drop("_slot")


def get_latest_case_versions(demo: DataFrame) -> DataFrame:
    """Derive a retained-case list from each case's highest version, breaking ties by latest ingest."""
    order_by = [
        parse_case_version(col("caseversion")).desc_nulls_last(),
        desc("ingest_order"),
    ]
    return first_per_key(demo, ["caseid"], order_by).select("primaryid", "caseid")


def attach_curated_demographics(demo: DataFrame, casedemo: DataFrame) -> DataFrame:
    """Add a ``curated`` struct to deduplicated reports; it is null if there is no curated record."""
    deduped_df = min_per_key(casedemo, REPORT_KEY, CURATED_DEMOGRAPHIC_COLUMNS)
    curated_df = deduped_df.select(
        *REPORT_KEY, struct(*CURATED_DEMOGRAPHIC_COLUMNS).alias("curated")
    )
    return demo.join(prevent_broadcast(curated_df), REPORT_KEY, "left").select(
        *demo.columns, "curated"
    )


def overlay_demographics(
    demo: DataFrame, casedemo: DataFrame, fill_missing_only: bool = False
) -> DataFrame:
    """Overwrite reported demographics with curated values, including nulls, unless ``fill_missing_only``."""
    curated = col("curated")
    updated_cols = {
        name: (
            coalesce(name, curated[name])
            if fill_missing_only
            else nvl2(curated, curated[name], col(name))
        )
        for name in CURATED_DEMOGRAPHIC_COLUMNS
    }
    return (
        attach_curated_demographics(demo, casedemo)
        .withColumns(updated_cols)
        .drop("curated")
    )


def dedup_retained_reports(demo: DataFrame, cases: Cases) -> DataFrame:
    """Return the latest record for each retained report.

    With ``RetainedCases``, rows are filtered before the shuffle. A plain DataFrame uses an inner join,
    because Spark would push a semi join below the deduplication and shuffle every duplicate of a
    frequently resubmitted report.
    """
    if isinstance(cases, RetainedCases):
        return dedup_demo(filter_retained_cases(demo, cases))
    return (
        dedup_demo(demo)
        .join(_get_retained_report_ids(cases), REPORT_KEY)
        .select(*demo.columns)
    )


def standard_demo(
    demo: DataFrame, cases: Cases, casedemo: DataFrame, fill_missing_only: bool = False
) -> DataFrame:
    """Return one row per retained report, with curated demographics."""
    return overlay_demographics(
        dedup_retained_reports(demo, cases), casedemo, fill_missing_only
    )


def standard_drug(drug: DataFrame, cases: Cases, mapping: DataFrame) -> DataFrame:
    """Return one row per drug line of each retained report, with its drug concept.

    Deduplication and the concept lookup use the same key, so they share one shuffle. With
    ``RetainedCases``, that is the only shuffle of the drug rows. Rows are pre-sorted for compression,
    unless a line has so many duplicates that each task must deduplicate before the shuffle.
    """

    def dedup_and_attach_concepts(df: DataFrame) -> DataFrame:
        return _join_drug_concepts(
            _keep_latest_per_line(_add_line_key(df)), mapping
        ).drop("_slot")

    if isinstance(cases, RetainedCases):
        retained_df = filter_retained_cases(drug, cases)
        return dedup_and_attach_concepts(
            retained_df
            if has_hot_key(retained_df, [*REPORT_KEY, _null_safe_line_key()])
            else _repartition_by_line(retained_df)
        )
    return join_lookup(
        dedup_and_attach_concepts(drug),
        _get_retained_report_ids(cases),
        REPORT_KEY,
        "inner",
    )


def build_standard_reac(case_outcome: DataFrame, reac: DataFrame) -> DataFrame:
    """Enrich curated reactions with their report's case ID and filename, whether retained or not."""
    return join_lookup(
        case_outcome,
        prevent_broadcast(min_per_key(reac, REPORT_KEY, REACTION_DETAIL_COLUMNS)),
        REPORT_KEY,
    )


def build_standard_outc(outcome_category: DataFrame, cases: Cases) -> DataFrame:
    """Enrich curated patient outcomes with their case ID, which is null if the report is not retained."""
    return join_lookup(outcome_category, _get_report_case_ids(cases), REPORT_KEY)


def build_standard_rpsr(rpsr: DataFrame, cases: Cases) -> DataFrame:
    """Return the report sources of retained reports, including duplicates."""
    return filter_retained_cases(rpsr, cases)


def standard_ther(ther: DataFrame, cases: Cases) -> DataFrame:
    """Return the therapy episodes of retained reports, including duplicates."""
    return filter_retained_cases(ther, cases)


def build_standard_indi(case_indication: DataFrame, indi: DataFrame) -> DataFrame:
    """Enrich curated indications with their report's case ID and filename, whether retained or not."""
    return join_lookup(
        case_indication,
        prevent_broadcast(min_per_key(indi, REPORT_KEY, INDICATION_DETAIL_COLUMNS)),
        REPORT_KEY,
    )
