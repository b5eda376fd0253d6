"""Tests for line deduplication against hand-computed results and a SQL reference."""

import duckdb
from pyspark.sql.functions import lit

from casebridge.llm import jobs
from casebridge.llm.boilerplate import (
    TEXTS_WITHOUT_BOILERPLATE_SQL,
    drop_boilerplate,
    url_host,
)
from casebridge.operators import relational
from tests.support import make_df, rows

PAGE_SCHEMA = "doc_id long, source string, text string"


def test_job_matches_reference_sql(spark, corpus):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus}/documents.parquet'"
        )
        expected = sorted(connection.execute(TEXTS_WITHOUT_BOILERPLATE_SQL).fetchall())
    assert sum(row[-1] for row in expected) > 100
    assert rows(jobs.line_dedup(spark, corpus)) == expected


def test_line_frequency_ratio_is_computed_per_site(spark):
    small_site = [(i, "small", f"menu\nown {i}") for i in range(3)]
    large_site = [
        (10 + i, "large", f"menu\nown {i}" if i < 5 else f"own {i}") for i in range(10)
    ]
    cleaned = drop_boilerplate(
        make_df(spark, PAGE_SCHEMA, small_site + large_site), ratio=0.5
    )
    expected = [(i, "small", f"own {i}") for i in range(3)] + large_site
    assert rows(cleaned, "doc_id source text") == expected


def test_duplicate_lines_within_a_page_count_once(spark):
    pages = [(1, "a", "chorus\n" * 50), (2, "a", "chorus"), (3, "a", "verse")]
    assert (
        rows(drop_boilerplate(make_df(spark, PAGE_SCHEMA, pages)), "doc_id source text")
        == pages
    )


def test_edge_cases_with_and_without_broadcast_joins(spark, monkeypatch, settings):
    pages = make_df(
        spark,
        PAGE_SCHEMA,
        [
            (1, None, " footer\r\n\nkept\nfooter"),
            (1, None, "same id\nfooter"),
            (2, None, "footer"),
            (2, None, "footer"),
            (3, None, None),
            (4, None, ""),
            (5, "other", "footer"),
            (6, None, "footer\nlong\n" * 50_000),
            (None, None, "footer\nno id"),
        ],
    )
    expected = [
        (1, "\nkept", 4, 2),
        (1, "same id", 2, 1),
        (2, "", 1, 1),
        (2, "", 1, 1),
        (3, None, 0, 0),
        (4, "", 1, 0),
        (5, "footer", 1, 0),
        (6, "long\n" * 50_000, 100_001, 50_000),
        (None, "no id", 2, 1),
    ]
    assert (
        rows(drop_boilerplate(pages), "doc_id text n_lines n_dropped_lines") == expected
    )
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        rows(drop_boilerplate(pages), "doc_id text n_lines n_dropped_lines") == expected
    )


def test_pages_can_be_grouped_by_url_host(spark):
    urls = [
        "https://Example.org/a",
        "http://example.org/b?c",
        "https://example.net/",
        "not a url",
    ]
    pages = make_df(spark, "doc_id long, url string", enumerate(urls)).withColumn(
        "text", lit("x")
    )
    cleaned = drop_boilerplate(pages, url_host("url"), min_pages=2)
    assert rows(cleaned, "doc_id text") == [(0, ""), (1, ""), (2, "x"), (3, "x")]
