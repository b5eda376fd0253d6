"""Document quality rules, with results stored in a ledger of failure bitmasks.

Texts are scanned once to compute a few counts per document. Each rule is evaluated on those counts
and sets its own bit on failure. A policy is a mask over these bits, so new policies and rule
ablations can be evaluated from the stored ledger without rereading the texts.
"""

from collections.abc import Iterable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, when

from casebridge.llm.batches import map_texts, segment_sums, split_words
from casebridge.llm.rows import unpack_doc
from casebridge.operators.relational import aggregate_to_rows
from casebridge.sources.tables import overwrite_stage

REPEAT_WINDOW = 5
# Computing the measurements uses about 40 times the input size in memory.
MEASUREMENT_SLICE_BYTES = 2**20

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_doubled_words",
    "n_letterless_words",
    "n_capital_words",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

# Failure condition per rule. Position sets the bit, so append new rules and never change old ones.
# Most thresholds follow Rae et al., "Scaling Language Models" (2021), appendix A.1. The minimum
# counts avoid rejecting a short text for a repeated footer or a telephone number.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "too_many_symbols": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "duplicate_lines": "n_dup_lines > 2 AND 100 * n_dup_lines > 30 * n_lines",
    "stuttering": "100 * n_doubled_words > 40 * n_words",
    "few_letters": "n_letterless_words > 10 AND 100 * n_letterless_words > 20 * n_words",
    "mostly_capitals": "100 * n_capital_words > 50 * n_words",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "under_fifty_words": "n_words < 50",
    "over_100k_words": "n_words > 100000",
}
RULE_BITS = {rule: 1 << index for index, rule in enumerate(RULES)}

# Rules enforced by each policy version. Published versions must not change.
POLICIES = {"v1": ("too_few_words", "repeated_words")}
POLICIES["v2"] = POLICIES["v1"] + (
    "too_many_symbols",
    "odd_word_length",
    "duplicate_lines",
    "stuttering",
    "few_letters",
    "mostly_capitals",
    "mostly_bullets",
    "cut_off_lines",
)
POLICIES["v2-strict"] = POLICIES["v2"] + ("under_fifty_words", "over_100k_words")
CURRENT_POLICY = "v2"

Policy = str | Iterable[str]


def _factorize_rows(*columns: np.ndarray) -> np.ndarray:
    """Assign a code to each distinct row of the integer columns, in order of first appearance."""
    rows = np.column_stack(columns).astype(np.int32, copy=False)
    packed = pa.Array.from_buffers(
        pa.binary(4 * len(columns)), len(rows), [None, pa.py_buffer(rows)]
    )
    return np.asarray(packed.dictionary_encode().indices)


def _in_repeated_window(word_codes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Flag each word that is part of an n-gram occurring more than once in its text."""
    n_windows = max(len(word_codes) - REPEAT_WINDOW + 1, 0)
    shifted = [word_codes[shift : shift + n_windows] for shift in range(REPEAT_WINDOW)]
    is_within_text = text_idx[:n_windows] == text_idx[REPEAT_WINDOW - 1 :]
    codes = _factorize_rows(
        np.where(is_within_text, text_idx[:n_windows], -1), *shifted
    )
    is_repeated = is_within_text & (np.bincount(codes)[codes] > 1)
    is_covered = np.zeros(len(word_codes), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[shift : shift + n_windows] |= is_repeated
    return is_covered


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    encoded = words.values.dictionary_encode()
    vocab = encoded.dictionary
    word_codes = np.asarray(encoded.indices)
    features = {
        "word_chars": pc.utf8_length(vocab),
        "n_symbols": pc.count_substring_regex(vocab, "[#*$%&|<>]"),
        "n_letterless_words": pc.invert(pc.match_substring_regex(vocab, r"\pL")),
        "n_capital_words": pc.utf8_is_upper(vocab),
    }
    per_word = {
        name: np.asarray(feature)[word_codes] for name, feature in features.items()
    }
    text_idx = np.asarray(words.value_parent_indices())
    per_word["n_repeat_words"] = _in_repeated_window(word_codes, text_idx)
    per_word["n_doubled_words"] = (np.diff(word_codes, prepend=-1) == 0) & (
        np.diff(text_idx, prepend=-1) == 0
    )
    per_word["n_words"] = np.ones(len(word_codes), bool)
    return {
        name: segment_sums(values, words.offsets) for name, values in per_word.items()
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    line_codes = np.asarray(lines.values.dictionary_encode().indices)
    codes = _factorize_rows(np.asarray(lines.value_parent_indices()), line_codes)
    is_duplicate = np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
    trimmed = pc.ascii_trim_whitespace(lines.values)
    has_word = np.asarray(pc.binary_length(trimmed)) > 0
    per_line = {
        "n_lines": has_word,
        "n_dup_lines": has_word & is_duplicate,
        "n_bullet_lines": pc.match_substring_regex(trimmed, "^[-*•‣◦] "),
        "n_ellipsis_lines": pc.or_(
            pc.ends_with(trimmed, "..."), pc.ends_with(trimmed, "…")
        ),
    }
    return {
        name: segment_sums(values, lines.offsets) for name, values in per_line.items()
    }


def measure(texts: pa.Array) -> pa.StructArray:
    """Compute ``MEASUREMENTS`` for each text. Lines are split on LF, and blank lines are ignored."""
    counts = _word_counts(texts) | _line_counts(texts)
    return pa.StructArray.from_arrays(
        [counts[name] for name in MEASUREMENTS], MEASUREMENTS
    )


def _evaluate_rules(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    schema = ", ".join(f"{name} long" for name in MEASUREMENTS)
    measured = docs.select(
        passthrough_col,
        map_texts(measure, schema, "text", MEASUREMENT_SLICE_BYTES).alias("counts"),
    )
    bits = [
        expr(condition).cast("long") * RULE_BITS[rule]
        for rule, condition in RULES.items()
    ]
    counts = measured.select(measured.columns[0], "counts.*")
    return counts.withColumn("failure_bits", reduce(lambda a, b: a.bitwiseOR(b), bits))


def quality_ledger(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the text's ``MEASUREMENTS`` and ``failure_bits`` for every input row.

    Null text counts as zero words. Duplicate rows and rows with a null id each get an entry, other
    columns are ignored, and a count exactly at a rule's threshold passes.
    """
    return _evaluate_rules(docs, col("doc_id"))


def write_ledger(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write the ledger to the ``quality_ledger`` table in ``output_dir`` and read it back."""
    return overwrite_stage(quality_ledger(docs), output_dir, "quality_ledger")


def policy_mask(policy: Policy) -> int:
    """Return the bitmask for a policy, given as a version or as rule names."""
    return sum(
        {
            RULE_BITS[rule]
            for rule in (POLICIES[policy] if isinstance(policy, str) else policy)
        }
    )


def passes_policy(policy: Policy = CURRENT_POLICY) -> Column:
    """Return a predicate that is true for ledger entries passing all of the policy's rules."""
    return col("failure_bits").bitwiseAND(policy_mask(policy)) == 0


def keep_passing(docs: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return the rows of ``docs`` that pass the policy, unchanged. Requires no shuffle."""
    return unpack_doc(
        _evaluate_rules(docs, struct("*").alias("doc")).filter(passes_policy(policy))
    )


def ablate_rules(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return one row per rule: its failure count, and what the policy retains with and without it.

    The ledger is pre-aggregated by ``failure_bits``, and every metric is a masked sum over the result.
    """
    mask = policy_mask(policy)
    totals_by_bits = ledger.groupBy("failure_bits").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )

    def sum_passing(rule_mask: int, metric: str) -> Column:
        passing_value = when(
            col("failure_bits").bitwiseAND(rule_mask) == 0, col(metric)
        )
        return coalesce(F.sum(passing_value), lit(0))

    summaries = [
        struct(
            lit(rule).alias("rule"),
            lit(bool(mask & bit)).alias("in_policy"),
            (sum_passing(0, "documents") - sum_passing(bit, "documents")).alias(
                "failed"
            ),
            sum_passing(mask | bit, "documents").alias("kept_with"),
            sum_passing(mask & ~bit, "documents").alias("kept_without"),
            sum_passing(mask | bit, "words").alias("words_with"),
            sum_passing(mask & ~bit, "words").alias("words_without"),
        )
        for rule, bit in RULE_BITS.items()
    ]
    return aggregate_to_rows(totals_by_bits, summaries)
