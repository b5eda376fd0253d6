"""Exact string similarity join for edit distances up to two, without a cross join.

Two edits leave at least one of a string's three segments unchanged and shift it by a bounded amount
(Li et al., "Pass-Join", 2011). Segments therefore serve as blocking keys: strings are compared only
if they share one. When a block is large on both sides, as with a common salt or dosage form, the
shared segment is removed and the block is split recursively on the remaining text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    inline,
    length,
    levenshtein,
    lit,
    substr,
    xxhash64,
)

from casebridge.operators.relational import (
    broadcast_if_small,
    join_lookup,
    pair_join,
    union_all,
)
from casebridge.workspace import materialize

MAX_EDITS = 2
NUM_SEGMENTS = MAX_EDITS + 1

# Possible alignments of a reference string's segment within a query: the segment index, the query
# length minus the reference length, and the segment's shift. On each side of a segment, it is
# sufficient to allow as many edits as there are segments on that side.
_PLACEMENTS = [
    (segment, length_diff, shift)
    for segment in range(NUM_SEGMENTS)
    for length_diff in range(-MAX_EDITS, MAX_EDITS + 1)
    for shift in range(-segment, segment + 1)
    if abs(length_diff - shift) <= MAX_EDITS - segment
]
_UNSHIFTED_PLACEMENTS = [(segment, 0, 0) for segment in range(NUM_SEGMENTS)]


def _extract_segment_blocks(
    texts: DataFrame, placements: list[tuple[int, int, int]]
) -> DataFrame:
    """For each placement, hash that segment into the ``block`` key and remove it from ``rest``."""
    structs_sql = ", ".join(
        f"({a} AS segment, {b} AS growth, {c} AS shift)" for a, b, c in placements
    )
    exploded_df = texts.select("*", inline(expr(f"array({structs_sql})")))

    remainder = col("rest")
    segment = col("segment")
    reference_length = length(remainder) - col("growth")

    def segment_boundary(index: Column) -> Column:
        return (index * reference_length / NUM_SEGMENTS).cast("int") + col("shift")

    start = segment_boundary(segment)
    end = segment_boundary(segment + 1)
    segment_text = remainder.substr(start + 1, end - start)
    return exploded_df.filter(
        (reference_length >= 0) & (start >= 0) & (end <= length(remainder))
    ).select(
        "text",
        xxhash64("block", reference_length, segment, segment_text).alias("block"),
        concat(F.left(remainder, start), substr(remainder, end + 1)).alias("rest"),
    )


def _find_skewed_blocks(
    queries: DataFrame, references: DataFrame, skew_threshold: int
) -> DataFrame:
    """Return blocks that exceed ``skew_threshold`` on both sides and have enough text to split."""
    splittable = references.filter(length("rest") >= NUM_SEGMENTS)
    large_blocks = (
        side.groupBy("block")
        .count()
        .filter(col("count") > skew_threshold)
        .select("block")
        for side in (queries, splittable)
    )
    return materialize(
        union_all(large_blocks).groupBy("block").count().filter(col("count") == 2)
    )


def find_similar_text_pairs(
    queries: DataFrame, references: DataFrame, skew_threshold: int = 200
) -> DataFrame:
    """Return each ``query`` and ``match`` pair within two edits, with its Levenshtein ``distance``.

    Each input is a single column of distinct strings. ``skew_threshold`` affects only performance.
    """
    left, right = (
        texts.toDF("text").select(
            "text", lit(0).alias("block"), col("text").alias("rest")
        )
        for texts in (queries, references)
    )
    query_blocks, reference_blocks = [], []
    while True:
        left, right = _extract_segment_blocks(
            left, _PLACEMENTS
        ), _extract_segment_blocks(right, _UNSHIFTED_PLACEMENTS)
        skewed_blocks = _find_skewed_blocks(left, right, skew_threshold)
        if skewed_blocks.isEmpty():
            break
        skewed_blocks = broadcast_if_small(skewed_blocks)
        query_blocks.append(join_lookup(left, skewed_blocks, ["block"], "left_anti"))
        reference_blocks.append(
            join_lookup(right, skewed_blocks, ["block"], "left_anti")
        )
        left, right = (
            materialize(
                join_lookup(side, skewed_blocks, ["block"], "left_semi").distinct()
            )
            for side in (left, right)
        )
    candidates = pair_join(
        union_all([*query_blocks, left]).select("block", col("text").alias("query")),
        union_all([*reference_blocks, right]).select(
            "block", col("text").alias("match")
        ),
        ["block"],
    )
    distance = levenshtein("query", "match", MAX_EDITS).alias("distance")
    return (
        candidates.select("query", "match", distance)
        .filter(col("distance") >= 0)
        .distinct()
    )
