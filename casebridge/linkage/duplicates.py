"""Detect reports from different cases that likely describe the same patient and event.

Two reports match if they have the same event date, sex and country, their ages are equal or either
is unknown, and both their drug sets and event sets have a Jaccard similarity of at least 0.5. A
block can be very large, so an all-pairs comparison is avoided. Reports with identical content are
deduplicated into one profile, and two profiles become a candidate pair only if they share one of
their rarer drugs and one of their rarer events. This prefix filter (Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008) produces no false negatives.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    nvl2,
    posexplode,
    sha1,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from casebridge.functions.dates import FULL_DATE_PATTERN
from casebridge.functions.text import is_full_match
from casebridge.operators.relational import (
    explode_with_counts,
    semi_join,
    join_lookup,
    pair_join,
)
from casebridge.operators.standardize import REPORT_KEY
from casebridge.plans.standardize import standard_tables
from casebridge.sources.inputs import read_inputs
from casebridge.workspace import materialize

# The prefix lengths and size classes below are derived from this threshold.
MIN_OVERLAP = 0.5

_BLOCKING_KEYS = ["event_dt", "sex", "occr_country"]


def _collect_concepts_by_rarity(
    df: DataFrame, concept_col: str, name: str
) -> DataFrame:
    """Collect each report's distinct concepts into the array ``name``, globally rarest first."""
    concepts = df.select(*REPORT_KEY, concept_col).dropna()
    with_counts = join_lookup(
        concepts, concepts.groupBy(concept_col).count(), [concept_col]
    )
    sorted_concepts = sort_array(collect_set(struct("count", concept_col)))
    return with_counts.groupBy(*REPORT_KEY).agg(
        sorted_concepts[concept_col].alias(name)
    )


def _filter_matchable_profiles(profiles: DataFrame) -> DataFrame:
    """Keep profiles whose block contains another profile with a similar number of drugs.

    Matching sets differ in size by at most a factor of two, so the bit lengths of their sizes
    differ by at most one.
    """
    size_class = length(F.bin(size("drugs")))
    buckets = profiles.select(
        "profile",
        "block",
        explode(array(size_class, size_class + 1)).alias("size_class"),
    )
    shared_buckets = (
        buckets.groupBy("block", "size_class").count().filter(col("count") > 1)
    )
    matchable = join_lookup(
        buckets, shared_buckets, ["block", "size_class"], "left_semi"
    )
    return materialize(semi_join(profiles, matchable, ["profile"]))


def _prefix_length(array_col: str, is_smaller: bool) -> Column:
    """Return the length of the prefix that must contain the first item shared with a matching set.

    The intersection covers at least half of the larger set and two thirds of the smaller one.
    """
    return floor(size(array_col) / (3 if is_smaller else 2)).cast("int") + 1


def _build_signatures(profiles: DataFrame, is_left: bool) -> DataFrame:
    """Build join keys such that any two matching profiles share at least one.

    The left profile is the one with fewer drugs. Two OR conditions are encoded in the key by
    tagging each profile with the kinds of profile it can match: the ages are equal or either is
    unknown, and the shared event is in the short prefix of either side.
    """
    age_tag = concat(lit("="), "age")
    in_short_prefix = col("place") < _prefix_length("events", is_smaller=True)
    if is_left:
        age_tags = nvl2(age_tag, array(age_tag, lit("unknown")), lit(["any"]))
        position_tags = when(in_short_prefix, lit(["any"])).otherwise(lit(["early"]))
    else:
        age_tags = array(coalesce(age_tag, lit("unknown")), lit("any"))
        position_tags = when(in_short_prefix, lit(["any", "early"])).otherwise(
            lit(["any"])
        )

    event_prefix = F.slice("events", 1, _prefix_length("events", is_smaller=False))
    per_event = profiles.select(
        "*", posexplode(event_prefix).alias("place", "event")
    ).select(
        *["block", "event", age_tags.alias("ages"), position_tags.alias("places")],
        struct(size("drugs").alias("drugs"), "profile").alias("owner"),
        F.slice("drugs", 1, _prefix_length("drugs", is_left)).alias("prefix"),
    )
    return (
        explode_with_counts(per_event, "prefix", "drug")
        .withColumn("age_tag", explode("ages"))
        .withColumn("place_tag", explode("places"))
        .select(
            xxhash64("block", "drug", "event", "age_tag", "place_tag").alias(
                "signature"
            ),
            col("owner").alias("a" if is_left else "b"),
        )
    )


def _suffix_columns(df: DataFrame, side: str) -> DataFrame:
    return df.toDF(*[f"{column}_{side}" for column in df.columns])


def _jaccard_similarity(array_col: str) -> Column:
    pair_cols = f"{array_col}_a", f"{array_col}_b"
    return size(array_intersect(*pair_cols)) / size(array_union(*pair_cols))


def _find_matching_profiles(profiles: DataFrame) -> DataFrame:
    """Return each matching profile pair once, including self-pairs for multi-case profiles."""
    matchable = _filter_matchable_profiles(profiles)
    candidates = pair_join(
        _build_signatures(matchable, True),
        _build_signatures(matchable, False),
        ["signature"],
    )
    cross_pairs = candidates.filter(col("a") < col("b")).select(
        col("a.profile").alias("profile_a"), col("b.profile").alias("profile_b")
    )
    self_pairs = profiles.filter("several_cases").select("profile", "profile")
    pairs = cross_pairs.distinct().union(self_pairs)
    for side in "ab":
        pairs = join_lookup(pairs, _suffix_columns(profiles, side), [f"profile_{side}"])
    return (
        pairs.filter(col("block_a") == col("block_b"))
        .filter(coalesce(col("age_a") == col("age_b"), lit(True)))
        .select(
            "profile_a",
            "profile_b",
            _jaccard_similarity("drugs").alias("drug_overlap"),
            _jaccard_similarity("events").alias("event_overlap"),
        )
        .filter(least("drug_overlap", "event_overlap") >= MIN_OVERLAP)
    )


def _expand_to_report_pairs(matches: DataFrame, reports: DataFrame) -> DataFrame:
    """Expand profile pairs into report pairs.

    Each report is joined to cases first and then to their reports, so pairs within the same case
    are never generated.
    """
    matches = materialize(matches)
    matched_profiles = matches.select(
        explode(array("profile_a", "profile_b")).alias("profile")
    )
    reports = materialize(semi_join(reports, matched_profiles, ["profile"]))

    reports_a = pair_join(matches, _suffix_columns(reports, "a"), ["profile_a"])
    cases_b = _suffix_columns(reports.drop(*REPORT_KEY).distinct(), "b")
    caseid_a = col("caseid_a")
    caseid_b = col("caseid_b")
    report_case_pairs = pair_join(
        materialize(reports_a), cases_b, ["profile_b"]
    ).filter(
        when(col("profile_a") == col("profile_b"), caseid_a < caseid_b).otherwise(
            caseid_a != caseid_b
        )
    )
    ids = "primaryid_a", "primaryid_b"
    return pair_join(
        materialize(report_case_pairs), _suffix_columns(reports, "b"), cases_b.columns
    ).select(
        least(*ids).alias(ids[0]),
        greatest(*ids).alias(ids[1]),
        "drug_overlap",
        "event_overlap",
    )


def find_duplicates(
    demo: DataFrame, drug_mapping: DataFrame, reactions: DataFrame
) -> DataFrame:
    """Return all matching pairs of standardized reports with their drug and event similarities."""
    profile_cols = ["block", "age", "drugs", "events"]
    reports = materialize(
        demo.filter(is_full_match(col("event_dt"), FULL_DATE_PATTERN))
        .dropna(subset=_BLOCKING_KEYS)
        .select(*REPORT_KEY, "caseid", struct(*_BLOCKING_KEYS).alias("block"), "age")
        .join(
            _collect_concepts_by_rarity(drug_mapping, "standard_concept_id", "drugs"),
            REPORT_KEY,
        )
        .join(
            _collect_concepts_by_rarity(reactions, "outcome_concept_id", "events"),
            REPORT_KEY,
        )
        .withColumn("profile", unhex(sha1(to_json(struct(*profile_cols)))))
    )
    has_multiple_cases = (F.min("caseid") != F.max("caseid")).alias("several_cases")
    profiles = materialize(
        reports.groupBy("profile", *profile_cols).agg(has_multiple_cases)
    )
    return _expand_to_report_pairs(
        _find_matching_profiles(profiles),
        reports.select("profile", "caseid", *REPORT_KEY),
    )


def suspected_duplicate_cases(spark: SparkSession, source: str) -> DataFrame:
    """Find retained reports from different cases that are likely duplicates and inflate signals."""
    inputs = read_inputs(spark, source)
    return find_duplicates(
        standard_tables(inputs)["standard_demo"],
        inputs["standard_combined_drug_mapping"],
        inputs["standard_case_outcome"],
    )
