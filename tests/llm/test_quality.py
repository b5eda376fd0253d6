"""Validate quality ledger metrics against a Python reference and its policy against labeled data."""

import random
import re
from collections import Counter

import pyarrow as pa

from casebridge import cli
from casebridge.llm import jobs, quality
from casebridge.sources.tables import read_stage
from tests.llm.samples import make_documents_df, make_sample_texts, random_text
from tests.support import make_df, rows

BASE_COLUMNS = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words"


def reference_quality_counts(doc_id: int, text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def test_job_matches_reference_counts_and_labels(spark, corpus, corpus_texts):
    counts = [
        reference_quality_counts(*document) for document in enumerate(corpus_texts)
    ]
    expected = [(*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in counts]
    result_df = jobs.quality_rules(spark, corpus)
    assert rows(result_df, f"{BASE_COLUMNS} base_failed") == expected
    assert result_df.filter("base_failed AND kept").isEmpty()

    labeled_df = result_df.join(jobs.read_table(spark, corpus, "labels"), "doc_id")
    confusion_matrix = Counter(
        rows(labeled_df.filter("NOT base_failed"), "quality kept")
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_handles_edge_case_texts(spark):
    texts = [
        *make_sample_texts(),
        "a b c",
        "d e",
        "a b c d e",
        "a a a a a a",
        "x\n \n \nx\nx\r\nx",
    ]
    ledger_df = quality.quality_ledger(make_documents_df(spark, texts).coalesce(1))
    assert rows(ledger_df, BASE_COLUMNS) == [
        reference_quality_counts(*document) for document in enumerate(texts)
    ]
    assert quality.measure(pa.array([""]))[0].as_py() == dict.fromkeys(
        quality.MEASUREMENTS, 0
    )


def test_each_rule_sets_its_own_failure_bit(spark):
    # Synthetic low-quality texts, each violating a single rule.
    words = random_text(random.Random(8), 60).split()
    failing_texts = {
        "repeated_words": " ".join(words * 2),
        "too_many_symbols": "# ".join(words),
        "odd_word_length": " ".join(word * 9 for word in words),
        "duplicate_lines": "\nagain\n".join(words),
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "few_letters": " ".join(map(str, range(100, 160))),
        "mostly_capitals": " ".join(words).upper(),
        "mostly_bullets": "\n".join(
            f"- {i}{' '.join(words[i : i + 6])}" for i in range(0, 60, 6)
        ),
        "cut_off_lines": " ".join(words) + "…",
        "under_fifty_words": " ".join(words[:10]),
    }
    ledger_df = quality.quality_ledger(
        make_documents_df(spark, [" ".join(words), *failing_texts.values()])
    )
    expected_bits = [0, *(quality.RULE_BITS[rule] for rule in failing_texts)]
    assert rows(ledger_df, "doc_id failure_bits") == list(enumerate(expected_bits))


def test_ablation_on_stored_ledger_matches_direct_filtering(spark, corpus, tmp_path):
    quality.write_ledger(jobs.read_table(spark, corpus, "documents"), str(tmp_path))
    ledger_df = read_stage(spark, str(tmp_path))["quality_ledger"]
    failures = [
        {rule for rule, bit in quality.RULE_BITS.items() if bits & bit}
        for (bits,) in rows(ledger_df, "failure_bits")
    ]
    policy = set(quality.POLICIES["v2"])
    assert rows(
        quality.ablate_rules(ledger_df, "v2"), "rule failed kept_with kept_without"
    ) == [
        (
            rule,
            sum(rule in failed_rules for failed_rules in failures),
            sum(not failed_rules & (policy | {rule}) for failed_rules in failures),
            sum(not failed_rules & (policy - {rule}) for failed_rules in failures),
        )
        for rule in sorted(quality.RULES)
    ]


def test_filter_preserves_duplicate_rows_and_null_ids(spark):
    text = random_text(random.Random(9), 20)
    valid_docs = [(1, text), (1, text), (None, text)]
    docs_df = make_df(
        spark, "doc_id long, text string", [*valid_docs, (2, None), (3, "")]
    )
    assert rows(quality.keep_passing(docs_df)) == valid_docs
    assert quality.keep_passing(docs_df, "v2-strict").isEmpty()


def test_ablation_runs_from_cli(spark, corpus, tmp_path):
    cli.main(["quality_ablation", corpus, "--result", f"{tmp_path}/ablation"], [jobs])
    assert spark.read.parquet(f"{tmp_path}/ablation").count() == len(quality.RULES)
