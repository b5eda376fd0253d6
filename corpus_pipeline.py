"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the source directory. All but the last
return documents. ``run`` writes each stage's output to Parquet and reads it back, so losing an executor
recomputes only part of one stage and intermediate results can be inspected afterwards.

Stages drop columns outside the document schema, accept texts of any length, and return empty output for
empty input. Rows are never dropped for a null id, language, source or length. Identical rows are treated
like any other duplicates.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from casebridge.llm.boilerplate import drop_boilerplate
from casebridge.llm.jobs import pack_texts, read_table
from casebridge.llm.minhash import drop_near_duplicates
from casebridge.llm.quality import keep_passing
from casebridge.llm.suffix_dedup import remove_repeats
from casebridge.session import build_session
from casebridge.sources.tables import overwrite_stage
from casebridge.workspace import new_scratch_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _update_lengths_and_drop_blank(docs: DataFrame) -> DataFrame:
    """Drop blank documents and recompute ``n_chars`` after text has been removed."""
    non_blank_docs = docs.filter(col("text").rlike(r"\S"))
    return non_blank_docs.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including those with null or empty text."""
    return keep_passing(docs.select(DOCUMENT_COLUMNS))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and drop documents that end up blank."""
    return _update_lengths_and_drop_blank(
        drop_boilerplate(docs.select(DOCUMENT_COLUMNS))
    )


def minhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster, plus all documents with no words."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the remaining duplicate passages and drop documents that end up blank."""
    return _update_lengths_and_drop_blank(remove_repeats(docs.select(DOCUMENT_COLUMNS)))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences. A document with no text contributes only an EOS token."""
    return pack_texts(docs.select(DOCUMENT_COLUMNS))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("minhash_dedup", minhash_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to ``output`` by stage name."""
    output = output or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = overwrite_stage(stage(spark, docs, sf_dir), output, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("source", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the tables of all stages")
    arguments = parser.parse_args()
    run(build_session(), arguments.source, arguments.output)
