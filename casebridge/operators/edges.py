"""Build the CDM ``fact_relationship`` table: bidirectional drug-event and drug-indication edges."""

from collections.abc import Mapping
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from casebridge import concepts
from casebridge.operators.relational import pair_join, prevent_broadcast, union_all
from casebridge.options import STANDARD_OPTIONS, Options
from casebridge.schemas import CDM_TABLES, LINKED_TABLES, CdmTable
from casebridge.workspace import run_in_parallel

EDGE_ENDPOINTS = (1, 2)
ID_BUCKET_SIZE = 16


def _edge_struct(source: CdmTable, target: CdmTable, relationship_id: int) -> Column:
    return struct(
        lit(source.domain).alias("domain_concept_id_1"),
        col(source.id_column).alias("fact_id_1"),
        lit(target.domain).alias("domain_concept_id_2"),
        col(target.id_column).alias("fact_id_2"),
        lit(relationship_id).alias("relationship_concept_id"),
    )


def _build_bidirectional_edges(
    exposures: DataFrame,
    related_df: DataFrame,
    table_name: str,
    join_keys: list[str],
    forward_id: int,
    reverse_id: int,
) -> DataFrame:
    """Join once, selecting only keys and ids, and emit a forward and a reverse edge per pair."""
    drug = CDM_TABLES["drug_exposure"]
    related = CDM_TABLES[table_name]
    pairs = pair_join(
        exposures.select(*join_keys, drug.id_column),
        related_df.select(*join_keys, related.id_column),
        join_keys,
    )
    return pairs.select(
        inline(
            array(
                _edge_struct(drug, related, forward_id),
                _edge_struct(related, drug, reverse_id),
            )
        )
    )


def link_drug_event(
    exposures: DataFrame, observations: DataFrame, options: Options = STANDARD_OPTIONS
) -> DataFrame:
    """Build edges between each exposure and every adverse event of the same patient."""
    events = observations.filter(col("qualifier_concept_id") == concepts.ADVERSE_EVENT)
    relationship_ids = concepts.DRUG_TO_EVENT, concepts.EVENT_TO_DRUG
    return _build_bidirectional_edges(
        exposures, events, "observation", options.person_keys, *relationship_ids
    )


def link_drug_indication(
    exposures: DataFrame, conditions: DataFrame, options: Options = STANDARD_OPTIONS
) -> DataFrame:
    """Build edges between each exposure and the conditions of the same drug line."""
    relationship_ids = concepts.DRUG_TO_INDICATION, concepts.INDICATION_TO_DRUG
    return _build_bidirectional_edges(
        exposures,
        conditions,
        "condition_occurrence",
        options.line_keys,
        *relationship_ids,
    )


def build_fact_relationship(
    exposures: DataFrame,
    observations: DataFrame,
    conditions: DataFrame,
    options: Options = STANDARD_OPTIONS,
) -> DataFrame:
    """Build all four edge types from facts that already have surrogate ids."""
    facts_by_link_fn = {link_drug_event: observations, link_drug_indication: conditions}
    edges = run_in_parallel(
        exposures.sparkSession,
        lambda link_fn: link_fn(exposures, facts_by_link_fn[link_fn], options),
        facts_by_link_fn,
    )
    return union_all(edges.values())


def build_fact_index(cdm: Mapping[str, DataFrame], *extra_columns: str) -> DataFrame:
    """Return the domain, id, person, concept and ``extra_columns`` of every linkable fact."""
    return union_all(
        cdm[table_name].select(
            lit(CDM_TABLES[table_name].domain).alias("domain_concept_id"),
            col(CDM_TABLES[table_name].id_column).alias("fact_id"),
            "person_id",
            col(CDM_TABLES[table_name].concept_column).alias("concept_id"),
            *extra_columns,
        )
        for table_name in LINKED_TABLES
    )


def join_edge_endpoints(
    edges: DataFrame, fact_index: DataFrame, how: str = "left"
) -> DataFrame:
    """Join both endpoints of each edge to a fact index, suffixing new columns ``_1`` and ``_2``.

    Rows are shuffled in buckets of ``ID_BUCKET_SIZE`` consecutive ids. A patient's facts have
    adjacent ids, so their edges stay colocated and compress well. The index is broadcast only if the
    caller added a broadcast hint.
    """
    for endpoint in EDGE_ENDPOINTS:
        domain_col = f"domain_concept_id_{endpoint}"
        fact_col = f"fact_id_{endpoint}"
        facts = fact_index.toDF(
            *[f"{column}_{endpoint}" for column in fact_index.columns]
        )
        facts = facts.withColumnsRenamed({domain_col: "_domain", fact_col: "_fact"})
        same_bucket = f"{fact_col} div {ID_BUCKET_SIZE} = _fact div {ID_BUCKET_SIZE} AND {domain_col} = _domain"
        # Use range predicates: an equality predicate would add the id to the shuffle key.
        join_condition = expr(
            f"{same_bucket} AND {fact_col} >= _fact AND {fact_col} <= _fact"
        )
        edges = (
            prevent_broadcast(edges)
            .join(facts, join_condition, how)
            .drop("_domain", "_fact")
        )
    return edges


def filter_incident_edges(edges: DataFrame, facts: DataFrame) -> DataFrame:
    """Return edges with an endpoint in ``facts``, skipping files outside those facts' id ranges."""
    in_range = lit(False)
    id_ranges = facts.groupBy("domain_concept_id").agg(
        F.min("fact_id"), F.max("fact_id")
    )
    for (domain, min_id, max_id), endpoint in product(
        id_ranges.collect(), EDGE_ENDPOINTS
    ):
        is_domain = col(f"domain_concept_id_{endpoint}") == domain
        in_range |= is_domain & col(f"fact_id_{endpoint}").between(min_id, max_id)
    flagged_df = join_edge_endpoints(
        edges.filter(in_range), facts.withColumn("is_listed", lit(True))
    )
    return flagged_df.filter("is_listed_1 OR is_listed_2").select(*edges.columns)
