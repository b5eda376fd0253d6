"""Tests for every operator on empty input and on columns that collide with its internal column names."""

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from casebridge.llm import chat, jobs, piece_codec, quality
from casebridge.llm.boilerplate import drop_boilerplate
from casebridge.llm.embedding_dedup import find_similar_vectors
from casebridge.llm.minhash import drop_near_duplicates
from casebridge.llm.suffix_dedup import remove_repeats
from casebridge.llm.token_counts import count_tokens
from casebridge.llm.token_files import read_tokens, write_tokens
from casebridge.workspace import new_scratch_path
from tests.llm.samples import make_documents_df, random_text
from tests.support import rows

CONFLICTING_COLUMN_NAMES = """
    row doc site line lines content place dropped spans id hash start end node set sketch counts
    component kept bucket shard cluster origin tie body example point _key_row _place
""".split()


def stored_tokens(docs: DataFrame) -> DataFrame:
    output_dir = new_scratch_path(docs.sparkSession, "tokens")
    write_tokens(
        docs,
        output_dir,
        jobs.tokenizer_path(jobs.WORD_TOKENIZER_FILE),
        jobs.EOS_TOKEN_ID,
    )
    return read_tokens(docs.sparkSession, output_dir)


def counted(docs: DataFrame) -> DataFrame:
    return count_tokens(docs, jobs.tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE))


def encoded(docs: DataFrame) -> DataFrame:
    return docs.withColumn(
        "ids",
        piece_codec.encode("text", jobs.tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE)),
    )


PASSTHROUGH_OPERATORS = [
    drop_boilerplate,
    counted,
    drop_near_duplicates,
    remove_repeats,
    quality.keep_passing,
    encoded,
]
OPERATORS = [
    *PASSTHROUGH_OPERATORS,
    stored_tokens,
    jobs.pack_texts,
    find_similar_vectors,
    chat.format_conversations,
]


@pytest.fixture
def table(spark) -> DataFrame:
    """Synthetic rows with the input columns required by all operators."""
    rng = random.Random(11)
    return make_documents_df(
        spark, [*[random_text(rng, 60)] * 3, random_text(rng, 60)]
    ).selectExpr(
        "*",
        "'site' AS source",
        "doc_id AS vec_id",
        "array(1F, float(doc_id)) AS embedding",
        "1 AS label",
        "1L AS conv_id",
        "doc_id AS turn",
        "'user' AS role",
    )


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_input_returns_empty_output(table, operator):
    assert operator(table.filter("doc_id < 0")).collect() == []


@pytest.mark.parametrize("operator", OPERATORS)
def test_conflicting_column_names_do_not_affect_output(table, operator):
    expected_df = operator(table)
    actual_df = operator(
        table.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))
    )
    assert rows(actual_df, " ".join(expected_df.columns)) == rows(expected_df)
    if operator in PASSTHROUGH_OPERATORS:
        assert set(rows(actual_df, " ".join(CONFLICTING_COLUMN_NAMES))) == {
            ("extra",) * len(CONFLICTING_COLUMN_NAMES)
        }
