"""Load reports into a CDM incrementally, as curation marks them as retained."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from casebridge.operators import cdm
from casebridge.operators.loading import offset_ids
from casebridge.operators.relational import anti_join
from casebridge.operators.shaping import conform_to_schema
from casebridge.operators.standardize import REPORT_KEY, dedup_demo
from casebridge.options import STANDARD_OPTIONS, Options
from casebridge.plans.batches import build_report_batch, filter_by_reports
from casebridge.plans.load import append_batch, resume_load
from casebridge.plans.stage import STAGE_INPUTS, build_staging_tables
from casebridge.plans.standardize import standard_tables
from casebridge.schemas import CDM_TABLES, INPUT_SCHEMAS
from casebridge.sources.report_index import ReportIndex
from casebridge.sources.staging import write_staging
from casebridge.sources.tables import LazyTables, Tables, write_stage
from casebridge.sources.target import CdmTarget
from casebridge.streaming.feeds import (
    deduplicate_stream,
    start,
    get_or_create_stream_id,
)
from casebridge.workspace import materialize, new_scratch_path

# Report sources (rpsr) have no corresponding CDM table.
STATIC_TABLES = tuple(
    name for name in INPUT_SCHEMAS if name not in ("unique_all_case", "rpsr")
)


def _stage_with_existing_locations(
    standardized: Tables, target: CdmTarget, options: Options
) -> Tables:
    """Build staging tables that add only new countries and reuse the target's existing locations."""
    demo = standardized["standard_demo"]
    by_country = target.tables()["location"].groupBy("location_source_value")
    existing_locations = by_country.agg(F.min("location_id").alias("location_id"))

    def build_new_locations() -> DataFrame:
        existing_countries = existing_locations.select(
            col("location_source_value").alias("occr_country")
        )
        return cdm.build_location(anti_join(demo, existing_countries, ["occr_country"]))

    def build_persons() -> DataFrame:
        # The load adds an offset to every location id, so subtract it from existing ids first.
        shifted_locations = offset_ids(
            existing_locations, "location_id", -target.next_offsets()["location"]
        )
        persons = cdm.build_person(
            demo, overrides["location"].unionByName(shifted_locations), options
        )
        return conform_to_schema(persons, CDM_TABLES["person"].staging_schema)

    overrides = LazyTables(location=build_new_locations, person=build_persons)
    defaults = build_staging_tables(standardized, options)
    return LazyTables.of(
        defaults, lambda name: overrides[name] if name in overrides else defaults[name]
    )


def load_reports(
    report_ids: DataFrame,
    inputs: Tables,
    target: CdmTarget,
    name: str,
    options: Options = STANDARD_OPTIONS,
) -> None:
    """Convert each of the given reports in isolation and append them as batch ``name``."""
    reports = dedup_demo(filter_by_reports(inputs, report_ids)["demo"])
    cases = materialize(reports.select(*REPORT_KEY, "caseid"))
    resume_load(target)
    if cases.isEmpty() or any(load.name == name for load in target.loads()):
        return

    spark = target.spark
    options = replace(options, isolate_reports=True)
    scratch_dir = new_scratch_path(spark, "stages")
    standardized = standard_tables(
        build_report_batch(inputs, cases), options, together=True
    )
    standardized = write_stage(
        spark, standardized, f"{scratch_dir}/standard", STAGE_INPUTS
    )
    write_staging(
        spark,
        _stage_with_existing_locations(standardized, target, options),
        f"{scratch_dir}/staging",
    )
    append_batch(target, f"{scratch_dir}/staging", name)


def start_cdm_load(
    retained: DataFrame,
    static: ReportIndex,
    target: CdmTarget,
    options: Options = STANDARD_OPTIONS,
    interval: str | None = None,
) -> StreamingQuery:
    """Load each report in the ``retained`` stream once, reading its rows from the static inputs."""
    stream_id = get_or_create_stream_id(target.spark, target.path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        batch_name = f"stream {stream_id} batch {batch_id}"
        load_reports(batch_df, static.around(batch_df), target, batch_name, options)

    return start(
        deduplicate_stream(retained.select(*REPORT_KEY).dropna()),
        process_batch,
        target.path,
        interval,
    )
