"""Tests for concept hierarchies and class-level signal detection."""

import random

import pytest
from casebridge.signals import classes
from casebridge.signals.disproportionality import disproportionality_signals
from casebridge.specs import expand_sql
from tests.odd_reports import generate_edge_case_reports
from tests.support import assert_matches_sql, make_df, make_records, rows, write_inputs

HIERARCHY_SCHEMA = "concept_id int, parent_concept_id int"


def test_class_rollup_covers_all_levels_and_unclassified_concepts(spark, reports):
    expected_sql = expand_sql("""
        WITH members AS (
            SELECT hierarchy, descendant_concept_id AS concept, ancestor_concept_id AS class
            FROM concept_ancestors
            QUALIFY count(*) OVER (PARTITION BY hierarchy, ancestor_concept_id) > 1
        )
        SELECT DISTINCT coalesce(x.class, drug_concept_id)::VARCHAR AS drug_class,
               if(x.class IS NULL, 'unclassed', 'hierarchy') AS class_origin,
               coalesce(y.class, event_concept_id)::VARCHAR AS event_group,
               count(DISTINCT person_id) OVER (PARTITION BY drug_class, event_group) AS a,
               count(DISTINCT person_id) OVER (PARTITION BY drug_class) - a AS b,
               count(DISTINCT person_id) OVER (PARTITION BY event_group) - a AS c,
               count(DISTINCT person_id) OVER () - a - b - c AS d
        FROM person_pairs
        LEFT JOIN members x ON x.hierarchy = 'drug' AND x.concept = drug_concept_id
        LEFT JOIN members y ON y.hierarchy = 'term' AND y.concept = event_concept_id
        QUALIFY a >= 3
    """)
    signals_df = classes.drug_class_signals(spark, reports)
    contingency_df = signals_df.select(
        "drug_class", "class_origin", "event_group", *"abcd"
    )
    assert_matches_sql(contingency_df, reports, expected_sql)
    assert ("unclassed", "unclassed") in rows(signals_df, "class_origin group_origin")


def test_most_specific_stem_class_separates_unrelated_drugs_with_same_suffix(spark):
    expected = {
        "cisplatin": "-PLATIN",
        "carboplatin": "-PLATIN",
        "atorvastatin": "-VASTATIN",
        "Apo Simvastatin 20 mg": "-VASTATIN",
        "nystatin": "-STATIN",
        "omeprazole": "-OMEPRAZOLE",
        "esomeprazole": "-OMEPRAZOLE",
        "aripiprazole": "-PIPRAZOLE",
        "brexpiprazole": "-PIPRAZOLE",
        "fluconazole": "-CONAZOLE",
        "ketoconazole": "-CONAZOLE",
        "lithium": "11",
    }
    exposures_df = make_df(
        spark, "drug_concept_id int, drug_source_value string", enumerate(expected)
    )
    members_df = classes.add_singleton_classes(
        classes.build_stem_classes(exposures_df), exposures_df.select("drug_concept_id")
    )
    by_stem_length = sorted(
        rows(members_df, "concept group"), key=lambda member: len(member[1])
    )
    assert dict(by_stem_length) == dict(enumerate(expected.values()))


@pytest.mark.parametrize("origin", ["hierarchy", "name stem"])
def test_detects_class_signal_without_pair_level_signals(spark, tmp_path, origin):
    # Synthetic reports that pair each of six related drugs with each of four related events once.
    rng = random.Random(7)
    pairs = [(drug, event) for drug in range(1, 7) for event in range(21, 25)]
    pairs += [(rng.randrange(10, 15), rng.randrange(30, 35)) for _ in range(300)]
    pairs += [(10, 21), (1, 30)]
    cases = [
        (str(i), str(i), "1", drug, event)
        for i, (drug, event) in enumerate(pairs, 1000)
    ]
    records = [
        row
        | {"drugname": f"{chr(64 + drug)}tinib" if drug < 10 else chr(64 + drug) * 5}
        | {"snomed_outcome_concept_id": 98 if event < 30 else None}
        for row, (drug, event) in zip(
            make_records(
                "primaryid caseid drug_seq standard_concept_id outcome_concept_id",
                *cases,
            ),
            pairs,
        )
    ]
    tables = dict.fromkeys(generate_edge_case_reports(), records)
    if origin == "hierarchy":
        hierarchy_columns = "concept_id parent_concept_id"
        tables["drug_hierarchy"] = make_records(
            hierarchy_columns, *[(drug, 99) for drug in range(1, 7)]
        )
        tables["term_hierarchy"] = make_records(
            hierarchy_columns, *[(event, 98) for event in range(21, 25)]
        )
    input_dir = write_inputs(tmp_path, **tables)

    assert (
        disproportionality_signals(spark, input_dir)
        .filter("drug_concept_id < 10")
        .isEmpty()
    )
    signals_df = classes.drug_class_signals(spark, input_dir).filter(
        "is_signal AND class_drugs > 1"
    )
    assert rows(signals_df, "class_origin class_drugs event_group group_events a") == [
        (origin, 6, "98", 4, 24)
    ]
