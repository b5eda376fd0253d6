"""Tests for query plan properties that affect cluster performance but not results."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, md5, spark_partition_id, when

from casebridge.analytics import drugs, onset, patients
from casebridge.operators import relational, standardize
from casebridge.operators.numbering import assign_surrogate_ids
from casebridge.plans import cleaning
from casebridge.plans.standardize import standard_tables
from casebridge.quality import plausibility
from casebridge.sources.inputs import read_inputs
from casebridge.streaming import monitors

# Plan small inputs like large ones: disable auto-broadcast and lower the skew join thresholds.
LARGE_DATASET_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
}
NUM_ROWS = 60_000


@pytest.fixture(autouse=True)
def as_if_large(settings):
    settings(LARGE_DATASET_CONF)


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    return spark.range(NUM_ROWS, numPartitions=16).select(
        key, md5(F.hex("id")).alias("x")
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def get_max_partition_rows(df: DataFrame) -> int:
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


def test_lookup_uses_skew_join_between_aggregations_on_join_key(skewed, plan_of):
    with_counts_df = relational.join_lookup(
        skewed, skewed.groupBy("key").count(), ["key"]
    )
    result = with_counts_df.groupBy("key").agg(F.max("x"), F.max("count"))
    result.collect()
    assert "skew=true" in plan_of(result)


def test_surrogate_id_assignment_spreads_duplicates_across_partitions(skewed):
    assert (
        get_max_partition_rows(assign_surrogate_ids(skewed.drop("x"), "id", ["key"]))
        < NUM_ROWS / 10
    )


def test_pair_join_spreads_hot_key_across_partitions(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    single_partition_df = spark.range(600, numPartitions=1).withColumn(
        "key", floor(col("id") / 600)
    )
    left = single_partition_df.toDF("x", "key")
    right = single_partition_df.toDF("y", "key")
    pairs = relational.pair_join(left, right, ["key"], tile_rows=50)
    assert pairs.count() == 600 * 600
    assert get_max_partition_rows(pairs) < 600 * 600 / 10


def test_streaming_pairs_of_skewed_report_are_spread_across_partitions(spark):
    names_df = spark.range(24_000).selectExpr(
        "string(if(id % 3 = 0, -1, id div 6)) AS primaryid",
        "string(id) AS name",
        "id % 2 = 0 AS is_drug",
    )
    pairs = monitors.compute_new_pairs(names_df, names_df.limit(0))
    assert pairs.count() == 4000 * 4000 + 4000 * 4
    assert get_max_partition_rows(pairs) < 4000 * 4000 / 4


def test_explode_repartitions_only_long_arrays(spark):
    def explode_single_partition(array_length: int) -> DataFrame:
        first_half = spark.range(600, numPartitions=2).where("id < 300")
        arrays_df = first_half.selectExpr(
            "hex(id) AS key", f"sequence(1, {array_length}) AS items"
        )
        return relational.explode_with_counts(arrays_df, "items", "item")

    assert get_max_partition_rows(explode_single_partition(3)) == 300 * 3
    assert get_max_partition_rows(explode_single_partition(200)) < 300 * 200 / 10


def test_lookup_pushes_down_not_null_key_filter(spark, reports, plan_of):
    plan = plan_of(standard_tables(read_inputs(spark, reports))["standard_ther"])
    assert plan.count("PushedFilters: [IsNotNull(primaryid)]") == 2


def test_sharing_retained_cases_reduces_shuffles(spark, reports, plan_of):
    def count_shuffles(together: bool) -> int:
        tables = standard_tables(read_inputs(spark, reports), together=together)
        return sum(
            plan_of(table).count("Exchange hashpartitioning")
            for table in tables.values()
        )

    assert (count_shuffles(together=False), count_shuffles(together=True)) == (23, 10)


def test_broadcast_depends_on_measured_size(skewed, plan_of, monkeypatch):
    def get_join_plan() -> str:
        return plan_of(skewed.join(relational.broadcast_if_small(skewed), "x"))

    assert "BroadcastHashJoin" in get_join_plan()
    monkeypatch.setattr(relational, "BROADCAST_BYTES", NUM_ROWS * 32)
    assert "BroadcastHashJoin" not in get_join_plan()


def test_reports_are_partially_deduplicated_before_shuffle(spark, reports, plan_of):
    inputs = read_inputs(spark, reports)
    plan = plan_of(
        standardize.dedup_retained_reports(inputs["demo"], inputs["unique_all_case"])
    )
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    ("name", "shuffles"), [("standard_demo", 3), ("standard_drug", 5)]
)
def test_operations_on_same_key_reuse_partitioning(
    spark, reports, plan_of, name, shuffles
):
    assert (
        plan_of(standard_tables(read_inputs(spark, reports))[name]).count("Exchange")
        == shuffles
    )


def test_analyses_prune_unused_columns(spark, reports, plan_of):
    plan = plan_of(drugs.outcomes_by_drug(spark, reports))
    scanned_columns = ",".join(re.findall(r"FileScan parquet \[(.*?)]", plan))
    required_columns = {
        "primaryid",
        "caseid",
        "ingest_order",
        "drug_seq",
        "standard_concept_id",
        "outc_code",
    }
    assert set(re.findall(r"(\w+)#", scanned_columns)) == required_columns


@pytest.mark.parametrize(
    "job",
    [
        cleaning.impute_exposure_period,
        drugs.drug_event_counts,
        drugs.top_indications_per_drug,
        onset.onset_weibull_fit,
        patients.body_weight_profile,
        patients.case_listing,
        plausibility.cdm_plausibility,
    ],
)
def test_plans_stay_distributed_and_avoid_python_udfs(spark, reports, plan_of, job):
    plan = plan_of(job(spark, reports))
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Broadcast|Python|Pandas", plan
    )
