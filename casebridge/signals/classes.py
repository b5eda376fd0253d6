"""Screen drug classes against event groups to detect signals too rare to show in individual pairs.

Classes and groups are represented as membership tables: each row holds a ``concept``, a ``group``
that contains it at any level, and the ``origin`` of that group.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc,
    col,
    collect_set,
    concat,
    concat_ws,
    desc,
    explode,
    length,
    lit,
    regexp_extract_all,
    right,
    sequence,
    substr,
    transform,
)

from casebridge.functions.text import normal_name
from casebridge.operators.hierarchy import ANCESTOR, DESCENDANT, ancestors
from casebridge.operators.persons import DRUG, EVENT, PERSON_KEY
from casebridge.operators.relational import (
    anti_join,
    first_per_key,
    semi_join,
    join_lookup,
)
from casebridge.plans.analysis import derive_fact_tables
from casebridge.plans.standardize import standard_tables
from casebridge.signals.contingency import build_cohort
from casebridge.signals.disproportionality import screen_pairs
from casebridge.sources.inputs import find_table, read_input, read_inputs
from casebridge.sources.tables import Tables, materialize_tables, write_stage
from casebridge.workspace import run_in_parallel, materialize

MIN_STEM_LENGTH = 3

_EVENT_CONCEPT_COLUMN = "observation_concept_id"


def _to_memberships(pairs: DataFrame, origin: str) -> DataFrame:
    concept_col, group_col = pairs.columns
    return pairs.select(concept_col, col(group_col).cast("string"), lit(origin)).toDF(
        "concept", "group", "origin"
    )


def build_hierarchy_classes(hierarchy: DataFrame) -> DataFrame:
    """Build one class per non-leaf concept, containing the concept and all its descendants."""
    closure = ancestors(hierarchy).select(DESCENDANT, ANCESTOR)
    proper_ancestors = closure.filter(col(ANCESTOR) != col(DESCENDANT))
    return _to_memberships(
        semi_join(closure, proper_ancestors, [ANCESTOR]), "hierarchy"
    )


def build_stem_classes(exposures: DataFrame) -> DataFrame:
    """Build drug classes from name suffixes shared by multiple drugs.

    Related drugs share a stem by international convention, and a longer stem is a narrower class:
    ``-CONAZOLE`` is a subset of ``-AZOLE``. Suffixes come from every word of a drug's most frequently
    reported name. When nested suffixes match the same set of drugs, only the longest is kept.
    """
    drug_name = normal_name(col("drug_source_value")).alias("name")
    name_counts = (
        exposures.select(DRUG, drug_name).dropna().groupBy(DRUG, "name").count()
    )
    most_common_names = first_per_key(name_counts, [DRUG], [desc("count"), asc("name")])
    words = regexp_extract_all("name", lit(f"[A-Z]{{{MIN_STEM_LENGTH},}}"), 0)
    stem_lengths = sequence(lit(MIN_STEM_LENGTH), length("word"))
    drug_stems = materialize(
        most_common_names.select(DRUG, explode(words).alias("word"))
        .select(
            DRUG,
            explode(transform(stem_lengths, lambda n: right("word", n))).alias("stem"),
        )
        .distinct()
    )
    shared_stems = drug_stems.groupBy("stem").count().filter(col("count") > 1)
    parent_stems = shared_stems.withColumn("stem", substr("stem", lit(2)))
    classified = semi_join(
        drug_stems, anti_join(shared_stems, parent_stems, ["stem", "count"]), ["stem"]
    )
    return _to_memberships(
        classified.select(DRUG, concat(lit("-"), "stem").alias("group")), "name stem"
    )


def build_snomed_groups(reactions: DataFrame) -> DataFrame:
    """Build event groups from SNOMED concepts that multiple reported terms map to."""
    group_col = "snomed_outcome_concept_id"
    pairs = reactions.select("outcome_concept_id", group_col).dropna().distinct()
    multi_term_groups = pairs.groupBy(group_col).count().filter(col("count") > 1)
    return _to_memberships(semi_join(pairs, multi_term_groups, [group_col]), "snomed")


def add_singleton_classes(
    memberships: DataFrame, reported_concepts: DataFrame
) -> DataFrame:
    """Filter memberships to reported concepts and add a singleton class for each unclassified one."""
    reported_concepts = reported_concepts.toDF("concept").dropna().distinct()
    singletons = anti_join(reported_concepts, memberships, ["concept"]).withColumn(
        "group", col("concept")
    )
    return semi_join(memberships, reported_concepts, ["concept"]).union(
        _to_memberships(singletons, "unclassed")
    )


def screen_groups(
    cdm: Tables, drug_classes: DataFrame, event_groups: DataFrame
) -> DataFrame:
    """Compute disproportionality per drug class and event group, counting a person once in each."""
    label = concat_ws(":", "origin", "group")

    def roll_up(table_name: str, concept_col: str, memberships: DataFrame) -> DataFrame:
        labels = memberships.groupBy(col("concept").alias(concept_col)).agg(
            collect_set(label).alias("labels")
        )
        facts = join_lookup(
            cdm[table_name].select(*PERSON_KEY, concept_col),
            labels,
            [concept_col],
            "inner",
        )
        return facts.withColumn(concept_col, explode("labels"))

    def summarize_groups(
        memberships: DataFrame, join_key: str, *output_cols: str
    ) -> DataFrame:
        return (
            memberships.groupBy(label, "group", "origin")
            .count()
            .toDF(join_key, *output_cols)
        )

    rolled_up_tables = {
        "drug_exposure": roll_up("drug_exposure", DRUG, drug_classes),
        "adverse_event": roll_up("adverse_event", _EVENT_CONCEPT_COLUMN, event_groups),
    }
    signals = screen_pairs(build_cohort(rolled_up_tables))
    class_cols = ["drug_class", "class_origin", "class_drugs"]
    group_cols = ["event_group", "group_origin", "group_events"]
    enriched = join_lookup(
        signals, summarize_groups(drug_classes, DRUG, *class_cols), [DRUG]
    )
    enriched = join_lookup(
        enriched, summarize_groups(event_groups, EVENT, *group_cols), [EVENT]
    )
    return enriched.select(*class_cols, *group_cols, *signals.columns[2:])


def drug_class_signals(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Screen drug classes against event groups at every level of their hierarchies.

    Hierarchies are read from ``drug_hierarchy`` and ``term_hierarchy`` in ``source``. If one is missing,
    drugs fall back to name stems and events to SNOMED concepts. Unclassified concepts are screened
    individually. Memberships are written to ``output`` as ``drug_classes`` and ``event_groups``.
    """
    inputs = read_inputs(spark, source)
    facts = derive_fact_tables(standard_tables(inputs))
    cdm = {
        "drug_exposure": facts["drug_exposure"].select(*PERSON_KEY, DRUG),
        "adverse_event": facts["adverse_event"].select(
            *PERSON_KEY, _EVENT_CONCEPT_COLUMN
        ),
    }
    cdm = materialize_tables(spark, cdm, cdm)

    def build_memberships(table_name: str) -> DataFrame:
        if find_table(spark, source, table_name):
            return build_hierarchy_classes(read_input(spark, source, table_name))
        if table_name == "drug_hierarchy":
            return build_stem_classes(facts["drug_exposure"])
        return build_snomed_groups(inputs["standard_case_outcome"])

    classes, groups = run_in_parallel(
        spark, build_memberships, ["drug_hierarchy", "term_hierarchy"]
    ).values()
    membership_tables = {
        "drug_classes": add_singleton_classes(
            classes, cdm["drug_exposure"].select(DRUG)
        ),
        "event_groups": add_singleton_classes(
            groups, cdm["adverse_event"].select(_EVENT_CONCEPT_COLUMN)
        ),
    }
    return screen_groups(cdm, **write_stage(spark, membership_tables, output))
