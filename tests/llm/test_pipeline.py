"""Tests for each stage of the corpus pipeline."""

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from casebridge.sources.tables import read_stage
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from tests.llm.samples import apply_random_edits, random_text
from tests.support import make_df, rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = random.Random(12)
    clean_texts = [random_text(rng, 200) for _ in range(7)]
    passage = random_text(rng, 60)
    # Synthetic data: low-quality texts, a boilerplate footer, duplicates and a shared passage.
    texts = [None, "too short", "$$$ ".join(clean_texts[0].split())]
    texts += [f"{text}\nAll rights reserved" for text in clean_texts[1:4]]
    texts += [
        clean_texts[1],
        apply_random_edits(rng, clean_texts[2], 1),
        f"{clean_texts[4]}.{passage}",
        f"{passage}!{clean_texts[5]}",
    ]
    texts += [random_text(rng, 5000)]
    docs = [(i, text, "en", "site", len(text or "")) for i, text in enumerate(texts)]
    docs += [(11, clean_texts[6], None, None, None)] * 2
    docs_df = make_df(spark, DOCUMENT_SCHEMA, docs).withColumn("row", lit("extra"))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")
    stages = read_stage(spark, f"{tmp_path}/stages")
    assert all(stages[name].columns == DOCUMENT_COLUMNS for name, _ in STAGES[:-1])
    assert rows(stages["quality_rules"]) == docs[3:]
    assert rows(stages["line_dedup"], "doc_id text")[:3] == list(
        zip([3, 4, 5], clean_texts[1:4])
    )
    assert rows(stages["minhash_dedup"], "doc_id") == [
        (i,) for i in (3, 4, 5, 8, 9, 10, 11)
    ]
    expected_texts = [
        *clean_texts[1:4],
        f"{clean_texts[4]}.",
        f"!{clean_texts[5]}",
        texts[10],
        clean_texts[6],
    ]
    deduped_rows = rows(stages["suffix_array_dedup"], "doc_id text n_chars")
    assert [row[1:] for row in deduped_rows] == [
        (text, len(text)) for text in expected_texts
    ]
    assert rows(packed_df.filter("token_start = 0"), "doc_id") == [
        row[:1] for row in deduped_rows
    ]


@pytest.mark.parametrize("stage", dict(STAGES).values())
def test_stage_handles_empty_input(spark, tmp_path, stage):
    make_df(spark, DOCUMENT_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert stage(spark, docs_df, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("stage", "kept_ids"),
    [
        ("quality_rules", [3, 3, 4, None]),
        ("line_dedup", [3, 3, 4, None]),
        ("minhash_dedup", [1, 2, 3, 4, None]),
        ("suffix_array_dedup", [4, None]),
        ("best_fit_packing", [1, 2, 3, 3, 4, None]),
    ],
)
def test_stage_handles_edge_case_rows(spark, tmp_path, stage, kept_ids):
    rng = random.Random(14)
    docs = [
        (1, None),
        (2, ""),
        *[(3, random_text(rng, 60))] * 2,
        (4, random_text(rng, 200_000)),
        (None, random_text(rng, 60)),
    ]
    extra_columns = dict.fromkeys(
        ["row", "doc", "n_tokens", "cluster", "kept"], lit("extra")
    )
    result_df = dict(STAGES)[stage](
        spark,
        make_df(spark, DOCUMENT_SCHEMA, docs).withColumns(extra_columns),
        str(tmp_path),
    )
    per_doc_df = (
        result_df.filter("token_start = 0")
        if stage == "best_fit_packing"
        else result_df
    )
    assert rows(per_doc_df, "doc_id") == [(doc_id,) for doc_id in kept_ids]
