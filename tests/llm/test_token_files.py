"""Tests for token files: lossless round trips and the Parquet layout that selective reads need."""

import random
import zlib
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow.parquet
import pytest
from tokenizers import Tokenizer

from casebridge.llm import jobs
from casebridge.llm.text_encoder import LETTERS, TextEncoder
from casebridge.llm.token_files import (
    FileLayout,
    read_token_range,
    read_tokens,
    write_tokens,
)
from tests.llm.samples import make_documents_df, make_sample_texts
from tests.support import make_df, rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_token_rows(
    texts, tokenizer_name: str = jobs.WORD_TOKENIZER_FILE
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path(tokenizer_name))
    id_lists = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]
    start_offsets = accumulate(map(len, id_lists), initial=0)
    return [
        (i, start, len(ids), ids)
        for i, (start, ids) in enumerate(zip(start_offsets, id_lists))
    ]


def write_token_dataset(
    docs_df, output_dir, tokenizer_name: str = jobs.WORD_TOKENIZER_FILE, **layout
) -> str:
    write_tokens(
        docs_df,
        str(output_dir),
        jobs.tokenizer_path(tokenizer_name),
        1,
        FileLayout(**layout),
    )
    return str(output_dir)


def test_job_checksums_match_tokenizers_library(spark, settings, corpus, corpus_texts):
    settings(NO_COALESCE_CONF)
    assert rows(jobs.token_files(spark, corpus)) == [
        (*metadata, zlib.crc32(np.array(ids, "<u4")))
        for *metadata, ids in reference_token_rows(corpus_texts)
    ]


@pytest.mark.parametrize("name", [jobs.WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_texts_round_trip(spark, settings, tmp_path, name):
    settings(NO_COALESCE_CONF)
    texts = make_sample_texts()
    dataset_dir = write_token_dataset(
        make_documents_df(spark, texts).repartition(5), tmp_path, name
    )
    assert rows(read_tokens(spark, dataset_dir)) == reference_token_rows(texts, name)


@pytest.mark.parametrize("name", [jobs.WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_fast_paths_match_tokenizers_library_on_random_text(name):
    rng = random.Random(13)
    fragments = [
        *LETTERS,
        *".,;!?<|>$'1-   \n\u0301\u0345" * 8,
        "'s",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(30_000)
    ]
    encoder = TextEncoder(Path(jobs.tokenizer_path(name)).read_bytes())
    expected = [ids[:-1] for *_, ids in reference_token_rows(texts, name)]
    assert encoder.encode(pyarrow.array(texts)).to_pylist() == expected


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_files_are_sorted_with_row_groups_and_page_indexes(
    spark, tmp_path, corpus_texts, encoding, stored_as
):
    write_token_dataset(
        make_documents_df(spark, corpus_texts),
        tmp_path,
        encoding=encoding,
        row_group_bytes=2**17,
    )
    files = [
        pyarrow.parquet.ParquetFile(path)
        for path in sorted(tmp_path.glob("tokens/*.parquet"))
    ]
    doc_ids = [
        doc_id
        for file in files
        for doc_id in file.read(["doc_id"])["doc_id"].to_pylist()
    ]
    assert doc_ids == list(range(len(corpus_texts)))
    assert files[0].num_row_groups > 2
    row_group = files[0].metadata.row_group(0)
    columns = {
        row_group.column(i).path_in_schema: row_group.column(i)
        for i in range(row_group.num_columns)
    }
    assert stored_as in columns["ids.list.element"].encodings
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    assert all(
        column.has_column_index and column.has_offset_index
        for column in columns.values()
    )


def test_range_reads_predicate_pushdown_and_column_pruning(
    spark, settings, tmp_path, capsys
):
    settings(NO_COALESCE_CONF)
    texts = make_sample_texts()
    dataset_dir = write_token_dataset(
        make_documents_df(spark, texts), tmp_path, page_rows=2
    )
    token_stream = list(chain(*(ids for *_, ids in reference_token_rows(texts))))
    for start, end in [
        (0, 1),
        (700, 9000),
        (len(token_stream) - 5, len(token_stream) + 5),
        (10**9, 10**10),
    ]:
        slices = rows(read_token_range(spark, dataset_dir, start, end), "start ids")
        assert list(chain(*(ids for _, ids in slices))) == token_stream[start:end]

    read_tokens(spark, dataset_dir).filter("doc_id = 20").select("start").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,20)" in plan and "ids:array" not in plan


def test_preserves_duplicate_and_null_doc_ids(spark, tmp_path):
    docs_df = make_df(
        spark,
        "doc_id long, text string",
        [(2, "a b"), (2, "a b"), (None, "c"), (1, None)],
    )
    stored_rows = rows(
        read_tokens(spark, write_token_dataset(docs_df, tmp_path)),
        "start doc_id n_tokens",
    )
    assert stored_rows == [(0, None, 2), (2, 1, 1), (3, 2, 3), (6, 2, 3)]
