"""Job entry points that run the corpus operators on a source folder with production settings.

The folder holds ``documents.parquet``, ``embeddings.parquet`` or ``conversations.parquet``. Jobs whose
full output is as large as the corpus return counts and checksums instead, so runs can be compared.
"""

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    lit,
    lower,
    sha2,
    size,
    transform,
)

from casebridge.llm import chat, piece_codec, quality
from casebridge.llm.boilerplate import drop_boilerplate
from casebridge.llm.embedding_dedup import find_similar_vectors
from casebridge.llm.minhash import find_near_duplicates
from casebridge.llm.packing import pack_documents
from casebridge.llm.rows import fingerprint
from casebridge.llm.shingles import SimilarityConfig
from casebridge.llm.suffix_dedup import remove_repeats
from casebridge.llm.token_counts import count_tokens
from casebridge.llm.token_files import read_tokens, write_tokens
from casebridge.workspace import new_scratch_path

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a source folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """Return the path of ``name`` in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove from each document the lines that are boilerplate within its source."""
    cleaned = drop_boilerplate(read_table(spark, source, "documents"))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_dropped_lines")


def token_counts(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Count each document's tokens, treating a SentencePiece vocabulary as a unigram model."""
    docs = read_table(spark, source, "documents")
    return count_tokens(
        docs, tokenizer or tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    ).select("doc_id", "n_tokens")


def minhash_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using four-word shingles."""
    return find_near_duplicates(
        read_table(spark, source, "documents"), SimilarityConfig(shingle_words=4)
    )


def token_files(
    spark: SparkSession,
    source: str,
    tokenizer: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the tokenized corpus, and read back each document's offset, length and checksum."""
    output = output or new_scratch_path(spark, "tokens")
    docs = read_table(spark, source, "documents")
    write_tokens(
        docs, output, tokenizer or tokenizer_path(WORD_TOKENIZER_FILE), EOS_TOKEN_ID
    )

    @arrow_udf("long")
    def crc32(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.crc32(np.asarray(ids.values, "<u4")) for ids in id_lists], pa.int64()
        )

    stored_tokens = read_tokens(spark, output)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def pack_texts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack texts by SentencePiece length plus EOS, separating duplicates and texts of the same source."""
    length = (
        piece_codec.encoded_length(
            "text", tokenizer or tokenizer_path(SENTENCEPIECE_MODEL_FILE)
        )
        + 1
    )
    cluster = lower(F.hex(fingerprint("text")))
    return pack_documents(docs.withColumns({"n_tokens": length, "cluster": cluster}))


def best_fit_packing(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Assign every document chunk to a training sequence and an offset within it."""
    return pack_texts(read_table(spark, source, "documents"), tokenizer)


def embedding_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Assign each embedding to a near-duplicate cluster within its label."""
    return find_similar_vectors(read_table(spark, source, "embeddings"))


def suffix_array_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Report how much of each document is in repeated spans, with a digest of the remaining bytes."""
    return remove_repeats(
        read_table(spark, source, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_rules(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the quality ledger, and evaluate each document against the v1 and current policies."""
    ledger = quality.write_ledger(read_table(spark, source, "documents"), output)
    return ledger.select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        (~quality.passes_policy("v1")).alias("base_failed"),
        quality.passes_policy().alias("kept"),
        "failure_bits",
    )


def quality_ablation(spark: SparkSession, source: str) -> DataFrame:
    """Report what the current quality policy retains with and without each rule."""
    return quality.ablate_rules(
        quality.quality_ledger(read_table(spark, source, "documents"))
    )


def chat_examples(spark: SparkSession, source: str) -> DataFrame:
    """Format conversations as training examples with loss masks, splitting very long ones."""
    return chat.format_conversation_parts(read_table(spark, source, "conversations"))


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the output."""
    parsed = chat.format_conversations(turns).select(
        "conv_id",
        chat.parse_turns(col("text")).alias("turns"),
        chat.extract_loss_text(col("segments")).alias("trained"),
        F.length("text").cast("long").alias("formatted_chars"),
        "valid",
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "valid",
    )


def sentencepiece_codec(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the decoded text."""
    round_trip = piece_codec.encode_and_decode(
        "text", tokenizer or tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    docs = read_table(spark, source, "documents").select(
        "doc_id", round_trip.alias("coded")
    )
    return docs.select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("coded.ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
