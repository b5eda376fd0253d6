"""Tests for CDM maintenance: withdrawals, external tables, catalog publishing, releases and extracts."""

import pytest
from pyspark.sql.functions import col, lit

from casebridge.plans import load, publish, withdraw
from casebridge.quality.integrity import integrity_violations
from casebridge.schemas import CDM_TABLES, EDGE_TABLE
from casebridge.sources.target import CdmTarget
from casebridge.specs import expand_sql
from tests.support import assert_matches_sql, make_df, rows

ID_COLUMNS = {table.id_column for table in CDM_TABLES.values()} | {
    "fact_id_1",
    "fact_id_2",
}


def collect_tables(tables) -> dict[str, list[tuple]]:
    return {name: rows(df.drop("batch")) for name, df in tables.items()}


@pytest.fixture
def foreign(target, tmp_path) -> str:
    """Write the example CDM as plain Parquet with int IDs scaled by 10, an extra column and no death table."""
    for name, df in target.tables().items():
        scaled_ids = {
            c: (col(c) * 10).cast("int") for c in df.columns if c in ID_COLUMNS
        }
        if name != "death":
            external_df = df.drop("batch").withColumns(
                scaled_ids | {"note": lit("theirs")}
            )
            external_df.write.parquet(f"{tmp_path}/foreign/{name}")
    return f"{tmp_path}/foreign"


def test_withdrawal_removes_only_listed_cases(spark, target):
    entries = [
        ("0100", "A"),
        ("100", "B"),
        (" 200", "A"),
        (None, "A"),
        ("9" * 20, "B"),
        ("7", "B"),
    ]
    withdrawals_df = make_df(spark, "caseid string, filename string", entries)
    before = collect_tables(target.tables())

    counts_df = withdraw.withdraw_cases(target, withdrawals_df)

    after = collect_tables(target.tables())
    assert ("drug_exposure", 901, 1, 1, 1, 1, "0001-01-01") in rows(counts_df)
    assert ("person", 8532, 1, 0, 0, 0, None) in rows(counts_df)
    assert after["location"] == before["location"]
    assert after["observation"] == before["observation"][3:]
    assert [edge[:4] for edge in after[EDGE_TABLE]] == [(13, 3, 27, 4), (27, 4, 13, 3)]

    assert (
        withdraw.withdraw_cases(target, withdrawals_df)
        .filter("removed_rows > 0")
        .isEmpty()
    )
    assert collect_tables(target.tables()) == after
    invalid_rows = rows(withdraw.read_invalid_withdrawals(target), "caseid filename")
    assert invalid_rows == [(" 200", "A"), ("9" * 20, "B"), (None, "A")]


def test_append_rejects_target_containing_external_tables(spark, foreign, staged):
    with pytest.raises(FileExistsError, match="another tool"):
        load.append_batch(CdmTarget(spark, foreign), staged["others"])


def test_published_tables_reflect_new_loads_and_can_be_republished(
    spark, target, staged
):
    def collect_published_tables(database: str) -> dict[str, list[tuple]]:
        return collect_tables(
            {name: spark.sql(f"FROM {database}.{name}") for name in CDM_TABLES}
        )

    publish.publish_tables(spark, target.path, "followed")
    load.append_batch(target, staged["others"])
    load.merge_batch(target, staged["followup"])
    expected = collect_tables(target.tables())
    assert collect_published_tables("followed") == expected

    spark.sql("DROP DATABASE followed CASCADE")
    load.compact_target(spark, target.path)
    publish.publish_tables(spark, target.path, "followed")
    assert collect_published_tables("followed") == expected


def test_published_standard_tables_are_overwritten_and_cdm_tables_accumulate(
    spark, reports
):
    profiles_df = publish.publish_tables_by_name(spark, reports, database="two_runs")
    assert profiles_df.select("run", "table_name").distinct().count() == 30
    date_columns_df = profiles_df.filter(col("column_name").endswith("_date"))
    assert set(rows(date_columns_df, "data_type")) == {("date",)}

    expected_sql = expand_sql("""
        SELECT 1 AS run, 'standard_drug' AS table_name, count(*) AS row_count
        FROM within(early_reports, standard_drug)
        UNION ALL SELECT 2, 'standard_drug', count(*) FROM without(early_reports, standard_drug)
        UNION ALL SELECT batch, table_name, target_rows FROM backfill_history
    """)
    row_counts_df = profiles_df.filter(
        col("table_name").isin("standard_drug", *CDM_TABLES)
    )
    assert_matches_sql(
        row_counts_df.select("run", "table_name", "row_count").distinct(),
        reports,
        expected_sql,
    )
