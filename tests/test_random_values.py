"""Fuzz tests that compare jobs with their SQL specs on synthetic, mostly malformed input."""

import random

import pytest

from casebridge.linkage.duplicates import suspected_duplicate_cases
from casebridge.plans import cleaning
from casebridge.specs import load_spec
from tests.odd_reports import AGE_UNITS, DURATION_UNITS
from tests.support import assert_matches_sql, write_inputs

CHARACTERS = "000111222" * 4 + "3456789" * 3 + "....-- \t\n,<>~`/+eY٣"


@pytest.fixture(scope="module")
def garbage(tmp_path_factory) -> str:
    rng = random.Random(11)

    def make_random_row(*columns: str) -> dict:
        return {
            c: "".join(rng.choices(CHARACTERS, k=rng.randint(0, 8))) for c in columns
        }

    id_columns = "primaryid", "caseid"
    demo = [
        make_random_row(*id_columns, "age", "wt", "event_dt")
        | {"age_cod": rng.choice(AGE_UNITS)}
        for _ in range(40_000)
    ]
    ther = [
        make_random_row(*id_columns, "start_dt", "end_dt", "dur")
        | {"dur_cod": rng.choice(DURATION_UNITS)}
        for _ in range(40_000)
    ]
    return write_inputs(tmp_path_factory.mktemp("garbage"), demo=demo, ther=ther)


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (cleaning.clean_age, "cleaned_ages"),
        (cleaning.clean_duration, "cleaned_durations"),
        (cleaning.clean_weight, "cleaned_weights"),
        (cleaning.derive_person_key, "person_keys"),
        (cleaning.duration_to_days, "durations_in_days"),
        (cleaning.impute_birth_year, "birth_years"),
        (cleaning.parse_partial_dates, "parsed_therapy_dates"),
        (cleaning.repair_event_date, "repaired_event_dates"),
    ],
)
def test_cleaning_rules_match_spec_on_random_text(spark, garbage, job, name):
    assert_matches_sql(job(spark, garbage), garbage, load_spec(name))


def test_finds_all_duplicates_when_reports_share_one_blocking_key(spark, tmp_path):
    rng = random.Random(12)
    blocking_key = {"event_dt": "20150310", "sex": "F", "occr_country": "US"}
    demo = [
        {
            "primaryid": str(n),
            "caseid": str(rng.randrange(9)),
            "age": rng.choice(["1", "2", None]),
        }
        for n in range(900)
    ]

    def generate_concept_rows(column: str, vocabulary_size: int) -> list[dict]:
        return [
            {
                "primaryid": report["primaryid"],
                column: int(vocabulary_size * rng.random() ** 2),
            }
            for report in demo
            for _ in range(rng.choice([0, 1, 1, 2, 3, 5, 9, 20]))
        ]

    input_dir = write_inputs(
        tmp_path,
        demo=[report | blocking_key for report in demo],
        unique_all_case=demo,
        standard_combined_drug_mapping=generate_concept_rows("standard_concept_id", 16),
        standard_case_outcome=generate_concept_rows("outcome_concept_id", 10),
    )
    pairs_df = suspected_duplicate_cases(spark, input_dir)
    assert_matches_sql(pairs_df, input_dir, load_spec("suspected_duplicates"))
