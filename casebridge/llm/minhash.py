"""Near-duplicate document detection using MinHash LSH with tensored banding.

Bucket keys are pairs of half keys, following Andoni and Indyk, "Efficient Algorithms for Substring Near
Neighbor Problem" (2006). Only the half keys are shuffled for the whole corpus. A document builds bucket
keys only from half keys it shares with another document, so most documents produce none.

Identical shingle sets are deduplicated first. Bucket members are then compared only with the bucket's
leader, which connects a large near-duplicate cluster in linear time. Members still in different
components are compared in a tiled join, so no link within a bucket is missed and bucket sizes are not
capped. Every link is verified against the original texts.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    arrow_udf,
    asc_nulls_last,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from casebridge.llm.batches import map_texts
from casebridge.llm.rows import (
    row_key,
    unpack_doc,
    with_components,
    join_by_row_key,
    with_component_id,
)
from casebridge.llm.shingles import MIN_PARITY_WORDS, SKETCH_SCHEMA, SimilarityConfig
from casebridge.operators.numbering import number_rows
from casebridge.operators.relational import (
    anti_join,
    first_per_key,
    semi_join,
    join_lookup,
    pair_join,
    repartition_by_keys,
)
from casebridge.workspace import materialize

# Above this bucket size, counting shingles is cheaper than comparing members pairwise.
CROWD = 200


def _find_candidate_sets(shingle_sets: DataFrame) -> DataFrame:
    """Return sets with at least two shared ``half_keys``, keeping only those keys and adding a ``node`` id.

    Sets with the most frequent keys get the lowest ids and so become bucket leaders. They are central
    to their cluster, and therefore similar to most of its members.
    """
    half_keys = shingle_sets.select("set", explode("half_keys").alias("half"))
    shared_keys = (
        half_keys.groupBy("half").agg(count("*").alias("holders")).filter("holders > 1")
    )
    candidates = (
        join_lookup(half_keys, shared_keys, ["half"], "inner")
        .groupBy("set")
        .agg(
            sort_array(collect_list("half")).alias("half_keys"),
            F.sum("holders").alias("reach"),
        )
        .filter(size("half_keys") > 1)
    )
    return number_rows(
        shingle_sets.drop("half_keys").join(candidates, "set"),
        "node",
        [desc("reach"), "row"],
    )


def _assign_buckets(candidates: DataFrame) -> DataFrame:
    """Return each ``node`` of every multi-member ``bucket``, along with the bucket's ``leader``."""
    keys = repartition_by_keys(candidates.select("node", "half_keys"), "node")
    subsequent_keys = F.slice("half_keys", col("place") + 2, size("half_keys"))
    members = (
        keys.select("*", posexplode("half_keys").alias("place", "first"))
        .select("node", "first", explode(subsequent_keys).alias("second"))
        .select("node", xxhash64("first", "second").alias("bucket"))
    )
    leaders = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    return join_lookup(
        members, leaders.filter("size > 1").drop("size"), ["bucket"], "inner"
    )


def _fold_parity_bitmap(parity: Column, n_words: int | Column) -> Column:
    """XOR-fold a parity bitmap down to ``n_words`` words."""

    def fold_word(index: Column) -> Column:
        indices = sequence(index, size(parity) - 1, lit(n_words))
        return aggregate(
            indices, lit(0).cast("long"), lambda acc, i: acc.bitwiseXOR(parity[i])
        )

    return transform(sequence(lit(0), lit(n_words) - 1), fold_word)


def _may_be_similar(
    size_a: Column, size_b: Column, differing_bits: Column, percent: int
) -> Column:
    """Return false only if sizes or parity bitmaps prove that two sets differ in too many shingles."""
    max_difference = (100 - percent) * (size_a + size_b) / (100 + percent)
    return (F.abs(size_a - size_b) <= max_difference) & (
        differing_bits <= max_difference
    )


def _join_pair_attribute(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join ``column`` from ``nodes`` onto both sides, ``a`` and ``b``, of each pair."""
    for side in "ab":
        lookup = nodes.select(
            col("node").alias(side), col(column).alias(f"{column}_{side}")
        )
        pairs = join_lookup(pairs, lookup, [side], "inner")
    return pairs


def _filter_pairs_by_bitmap(
    pairs: DataFrame, nodes: DataFrame, percent: int
) -> DataFrame:
    """Drop the ``pairs`` ruled out by their full parity bitmaps, to avoid fetching their texts."""
    a, b = col("sketch_a"), col("sketch_b")
    n_words = least(size(a.parity), size(b.parity))
    xor_words = zip_with(
        _fold_parity_bitmap(a.parity, n_words),
        _fold_parity_bitmap(b.parity, n_words),
        lambda x, y: x.bitwiseXOR(y),
    )
    differing_bits = aggregate(
        xor_words, lit(0), lambda acc, word: acc + bit_count(word)
    )
    is_candidate = _may_be_similar(a.n_shingles, b.n_shingles, differing_bits, percent)
    return materialize(
        _join_pair_attribute(pairs, nodes, "sketch")
        .filter(is_candidate)
        .select("a", "b")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    @arrow_udf("boolean")
    def are_similar(texts_a: pa.Array, texts_b: pa.Array) -> pa.Array:
        matches = [
            similarity.are_near(a.as_py(), b.as_py()) for a, b in zip(texts_a, texts_b)
        ]
        return pa.array(matches, pa.bool_())

    return (
        _join_pair_attribute(pairs, texts, "text")
        .filter(are_similar("text_a", "text_b"))
        .select("a", "b")
    )


def _find_multi_component_buckets(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, flagging those ``outside`` the largest component."""
    member_components = join_lookup(
        members.select("bucket", "node"), nodes.select("node", "component"), ["node"]
    )
    buckets = (
        member_components.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "component")).alias("largest"),
            F.sum("count").alias("size"),
        )
        .filter("largest.count < size")
    )
    unresolved_members = join_lookup(member_components, buckets, ["bucket"], "inner")
    return unresolved_members.withColumn(
        "outside", expr("component != largest.component")
    ).drop("largest")


def _prune_isolated_members(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members of large buckets that provably have no near duplicate in those buckets.

    Large buckets mostly come from a shared template. A text is pruned if too many of its shingles occur
    in no other member of any large bucket, which needs only shingle counts, not pairwise comparisons.
    """
    large_bucket_texts = semi_join(texts, members.filter(col("size") > CROWD), ["node"])
    hashes = map_texts(
        similarity.shingle_hashes, "array<long>", col("text").cast("string")
    )
    isolated_nodes = (
        large_bucket_texts.select("node", hashes.alias("hashes"))
        .withColumn("total", size("hashes"))
        .select("node", "total", explode("hashes").alias("shingle"))
        .groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            F.min("node").alias("node"),
            F.min("total").alias("total"),
        )
        .filter("holders = 1")
        .groupBy("node")
        .agg(
            (100 * count("*") > (100.0 - similarity.percent) * F.min("total")).alias(
                "is_loner"
            )
        )
        .filter("is_loner")
    )
    flagged = join_lookup(members, materialize(isolated_nodes), ["node"])
    return flagged.filter((col("size") <= CROWD) | isnull("is_loner")).drop("is_loner")


def _find_unresolved_pairs(
    members: DataFrame, nodes: DataFrame, percent: int
) -> DataFrame:
    """Return candidate pairs that share a bucket but belong to different components.

    At least one member of such a pair is outside its bucket's largest component, so only those members
    are compared against the others. The tiled join itself checks fixed-size bitmaps in generated code,
    and emits a passing pair only from its first shared bucket.
    """
    folded_parity = _fold_parity_bitmap(col("sketch.parity"), MIN_PARITY_WORDS).alias(
        "small"
    )
    node_attributes = nodes.select(
        "node", "half_keys", "sketch.n_shingles", folded_parity
    )
    word_columns = {f"word{i}": col("small")[i] for i in range(MIN_PARITY_WORDS)}
    members = materialize(join_lookup(members, node_attributes, ["node"])).withColumns(
        word_columns
    )

    def add_suffix(df: DataFrame, side: str) -> DataFrame:
        columns = [
            "node",
            "component",
            "outside",
            "n_shingles",
            "half_keys",
            *word_columns,
        ]
        return df.select(
            "bucket", *[col(name).alias(f"{name}_{side}") for name in columns]
        )

    differing_bits = sum(
        expr(f"bit_count({word}_a ^ {word}_b)") for word in word_columns
    )
    shared_keys = array_intersect("half_keys_a", "half_keys_b")
    return (
        pair_join(
            add_suffix(members.filter("outside"), "a"),
            add_suffix(members, "b"),
            ["bucket"],
        )
        .filter("component_a != component_b AND (node_a < node_b OR NOT outside_b)")
        .filter(
            _may_be_similar(
                col("n_shingles_a"), col("n_shingles_b"), differing_bits, percent
            )
        )
        .filter(xxhash64(get(shared_keys, 0), get(shared_keys, 1)) == col("bucket"))
        .selectExpr("least(node_a, node_b) AS a", "greatest(node_a, node_b) AS b")
    )


def _cluster_sets(
    docs: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``component_id`` of each ``set`` that may have a near duplicate."""
    candidates = _find_candidate_sets(shingle_sets)
    members = materialize(_assign_buckets(candidates))
    sketch = struct("n_shingles", "parity").alias("sketch")
    nodes = candidates.select("node", "set", "row", "doc_id", "half_keys", sketch)
    nodes = materialize(semi_join(nodes, members, ["node"]))
    texts = join_by_row_key(docs, row_key("text"), nodes.select("row", "node"), "inner")
    texts = materialize(
        texts.select("node", col("doc.text").cast("binary").alias("text")).distinct()
    )

    leader_pairs = (
        members.filter("leader < node")
        .selectExpr("leader AS a", "node AS b")
        .distinct()
    )
    leader_pairs = _filter_pairs_by_bitmap(leader_pairs, nodes, similarity.percent)
    nodes = materialize(
        with_components(nodes, _verify_pairs(leader_pairs, texts, similarity))
    )

    unresolved_members = _prune_isolated_members(
        materialize(_find_multi_component_buckets(members, nodes)), texts, similarity
    )
    remaining_pairs = anti_join(
        _find_unresolved_pairs(unresolved_members, nodes, similarity.percent),
        leader_pairs,
        ["a", "b"],
    )
    remaining_pairs = _filter_pairs_by_bitmap(
        remaining_pairs, nodes, similarity.percent
    )
    component_edges = _join_pair_attribute(
        _verify_pairs(remaining_pairs, texts, similarity), nodes, "component"
    )
    merged = with_components(
        nodes.select("set", "doc_id", col("component").alias("node")),
        component_edges.select("component_a", "component_b"),
    )
    return with_component_id(merged, "doc_id").select("set", "component_id")


def _flag_near_duplicates(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    docs = docs.select("doc_id", "text")
    sketch = map_texts(similarity.sketch, SKETCH_SCHEMA, "text").alias("sketch")
    sketches = materialize(
        docs.select(row_key("text"), "doc_id", sketch).select(
            "row", "doc_id", "sketch.*"
        )
    )
    shingle_sets = first_per_key(
        sketches.filter("n_shingles > 0"), ["fingerprint"], [asc_nulls_last("doc_id")]
    )
    shingle_sets = materialize(
        shingle_sets.withColumn("set", monotonically_increasing_id())
    )
    component_lookup = join_lookup(
        shingle_sets, _cluster_sets(docs, shingle_sets, similarity), ["set"]
    ).select("fingerprint", coalesce("component_id", "doc_id").alias("component_id"))
    component_id = coalesce("component_id", "doc_id")
    is_kept = col("doc_id").eqNullSafe(component_id)
    return join_lookup(sketches, component_lookup, ["fingerprint"]).select(
        "row",
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every input row.

    Each connected component is identified by its smallest id, and that document is kept. A text that
    is null or has no words matches nothing. Ids need not be unique or non-null: rows sharing an id are
    each evaluated on their own text, and a row with a null id is kept only if every id in its component
    is null. Other columns are ignored.
    """
    return _flag_near_duplicates(docs, similarity).drop("row")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the kept rows of ``docs`` unchanged, deduplicated by id and text."""
    key = row_key("text")
    key_counts = _flag_near_duplicates(docs, similarity).groupBy("row", "kept").count()
    duplicate_keys = materialize(
        key_counts.filter("NOT kept OR count > 1").select("row", "kept")
    )
    unique_docs = join_by_row_key(docs, key, duplicate_keys, "left_anti")
    if duplicate_keys.filter("kept").isEmpty():
        return unpack_doc(unique_docs)
    exact_duplicates = join_by_row_key(
        docs, key, duplicate_keys.filter("kept"), "left_semi"
    )
    return unpack_doc(
        unique_docs.unionByName(
            first_per_key(exact_duplicates, ["row"], [col("doc").cast("string")])
        )
    )
