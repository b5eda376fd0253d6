"""Tests for estimates with no SQL equivalent, using brute force, injected patterns or held-out data."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from casebridge.analytics import onset, sketches
from casebridge.models import logistic, mortality, syndromes, triage
from casebridge.signals import empirical_bayes
from casebridge.signals.gamma_mixture import (
    DEFAULT_PRIOR,
    PRIOR_UPPER_BOUNDS,
    PRIOR_LOWER_BOUNDS,
    Prior,
    summarize_posterior,
)
from casebridge.sources.tables import read_stage
from casebridge.specs import expand_sql
from tests.odd_reports import generate_edge_case_reports
from tests.support import assert_matches_sql, make_df, rows, run_sql, write_inputs


@pytest.fixture(scope="module")
def larger(data_dir) -> str:
    return str(data_dir / "sf0.01")


def run_query(input_dir: str, sql: str) -> list[tuple]:
    return run_sql(input_dir, expand_sql(sql))[1]


def test_approx_case_counts_are_within_tolerance_per_file_and_overall(spark, larger):
    exact = run_query(
        larger,
        """SELECT as_name(drugname) AS name, filename, count(*), count(DISTINCT caseid)
           FROM drug WHERE name IS NOT NULL GROUP BY name, ROLLUP (filename) ORDER BY ALL""",
    )
    actual = rows(sketches.approx_cases_per_drug(spark, larger))
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in exact], rel=0.03
    )


def test_days_supply_quantiles_are_within_one_percent_rank_error(spark, larger):
    exact = run_query(
        larger,
        """SELECT drug_concept_id, route_concept_id, list(days_supply ORDER BY days_supply)
           FROM exposure_facts WHERE drug_concept_id IS NOT NULL AND days_supply > 0
           GROUP BY ALL ORDER BY ALL""",
    )
    actual = rows(sketches.approx_days_supply_quantiles(spark, larger))
    for row, (*group_key, days) in zip(actual, exact, strict=True):
        assert row[:5] == (*group_key, len(days), days[0], days[-1])
        for value, quantile in zip(row[5:], sketches.SUPPLY_QUANTILES.values()):
            min_rank = max(math.floor((quantile - 0.01) * len(days)), 1)
            assert (
                value in days[min_rank - 1 : math.ceil((quantile + 0.01) * len(days))]
            )


def assert_weibull_mle(onsets: list[int], shape: float, scale: float) -> None:
    """Assert that both partial derivatives of the Weibull log-likelihood are zero."""
    log_ratio = np.log((np.array(onsets) + 0.5) / scale)
    power = np.exp(shape * log_ratio)
    assert power.mean() == pytest.approx(1)
    assert shape * ((power - 1) * log_ratio).mean() == pytest.approx(1)


def test_weibull_fit_maximizes_likelihood(spark, reports):
    expected = run_query(
        reports,
        """SELECT drug_concept_id, list(onset)
           FROM (SELECT DISTINCT person_id, drug_concept_id, onset FROM onsets)
           GROUP BY ALL HAVING count(*) >= 20 AND min(onset) < max(onset) ORDER BY 1""",
    )
    actual = rows(onset.onset_weibull_fit(spark, reports))
    assert actual
    for (*drug_and_count, shape, scale, median), (drug, onsets) in zip(
        actual, expected, strict=True
    ):
        assert drug_and_count == [drug, len(onsets)]
        assert_weibull_mle(onsets, shape, scale)
        assert math.exp(-((median / scale) ** shape)) == pytest.approx(0.5)


def test_weibull_fit_handles_extreme_onsets(spark):
    onsets_by_drug = {
        1: [3650] * 999 + [3649],
        2: [0] * 30 + [3650],
        3: [5] * 30,
        4: [1, 2],
    }
    values = [
        (drug, days) for drug, onsets in onsets_by_drug.items() for days in onsets
    ]
    actual = rows(
        onset.fit_weibull(make_df(spark, "drug_concept_id int, onset int", values), 20)
    )
    assert [row[0] for row in actual] == [1, 2]
    for drug, _, shape, scale, _ in actual:
        assert_weibull_mle(onsets_by_drug[drug], shape, scale)


def log_likelihood(prior: Prior, counts: Counter) -> float:
    """Return the mean zero-truncated log-likelihood of the (observed, expected) count pairs."""

    def mixture_pmf(n: int, expected: float) -> float:
        components = (prior.weight, *prior[1:3]), (1 - prior.weight, *prior[3:])
        return sum(
            weight
            * math.exp(
                math.lgamma(shape + n)
                - math.lgamma(shape)
                - math.lgamma(n + 1)
                + shape * math.log(rate / (rate + expected))
                + n * math.log(expected / (rate + expected))
            )
            for weight, shape, rate in components
        )

    total = sum(
        k * math.log(mixture_pmf(n, e) / (1 - mixture_pmf(0, e)))
        for (n, e), k in counts.items()
    )
    return total / counts.total()


def integrated_posterior(
    prior: Prior, observed: int, expected: float
) -> tuple[float, float]:
    """Return the posterior geometric mean and 5th percentile by numerical integration on a fine grid."""
    log_rate = np.linspace(-25, 15, 400_001)
    log_densities = [
        math.log(weight)
        + shape * math.log(rate)
        - math.lgamma(shape)
        + (shape + observed) * log_rate
        - (rate + expected) * np.exp(log_rate)
        for weight, shape, rate in (
            (prior.weight, *prior[1:3]),
            (1 - prior.weight, *prior[3:]),
        )
    ]
    mass = np.exp(np.logaddexp(*log_densities) - np.max(log_densities))
    mass /= mass.sum()
    return np.exp(mass @ log_rate), np.exp(
        np.interp(0.05, mass.cumsum() - mass / 2, log_rate)
    )


@pytest.mark.parametrize(
    "prior", [DEFAULT_PRIOR, Prior(0.2, 0.001, 0.02, 1000.0, 990.0)]
)
def test_posterior_matches_numerical_integration(prior):
    pairs = [
        (1, 1e-4),
        (1, 300.0),
        (3, 0.2),
        (40, 5.0),
        (499, 480.0),
        (200_000, 90_000.0),
    ]
    actual = zip(*summarize_posterior(prior, *np.array(pairs).T))
    for pair, scores in zip(pairs, actual):
        assert scores == pytest.approx(integrated_posterior(prior, *pair), rel=1e-4)


def test_fitted_prior_is_local_maximum_on_unpooled_pairs(spark, reports, tmp_path):
    scored_df = empirical_bayes.empirical_bayes_signals(spark, reports, str(tmp_path))
    pairs_sql = """SELECT drug_concept_id, event_concept_id, a AS observed,
               (a + b) * (a + c) / (a + b + c + d) AS expected FROM pair_counts"""
    assert_matches_sql(
        scored_df.select(scored_df.columns[:4]), reports, expand_sql(pairs_sql)
    )

    actual = rows(scored_df)
    [prior] = {Prior(*row[6:]) for row in actual}
    assert rows(read_stage(spark, str(tmp_path))["gamma_prior"]) == [prior]
    counts = Counter(row[2:4] for row in actual)
    fitted_log_likelihood = log_likelihood(prior, counts)
    assert fitted_log_likelihood >= log_likelihood(DEFAULT_PRIOR, counts)
    for factors in 1 + 0.01 * np.concatenate([np.eye(5), -np.eye(5)]):
        perturbed_prior = Prior(
            *np.clip(prior * factors, PRIOR_LOWER_BOUNDS, PRIOR_UPPER_BOUNDS)
        )
        assert log_likelihood(perturbed_prior, counts) < fitted_log_likelihood + 1e-5
    for row in actual[::200]:
        assert row[4:6] == pytest.approx(
            integrated_posterior(prior, *row[2:4]), rel=1e-4
        )


def test_death_odds_ratios_match_newtons_method(spark, reports):
    patients = run_query(
        reports,
        """SELECT list(drug_concept_id),
                  coalesce(person_id IN (SELECT person_id FROM death_facts), false)
           FROM person_drugs GROUP BY person_id""",
    )
    drugs = sorted({drug for patient_drugs, _ in patients for drug in patient_drugs})
    x = np.array(
        [
            [drug in patient_drugs for drug in drugs] + [True]
            for patient_drugs, _ in patients
        ],
        dtype=float,
    )
    died = np.array([died for _, died in patients], dtype=float)
    penalty = np.diag([1.0] * len(drugs) + [0.0])
    beta = np.zeros(len(drugs) + 1)
    for _ in range(12):
        p = 1 / (1 + np.exp(-x @ beta))
        gradient = x.T @ (p - died) + penalty @ beta
        beta -= np.linalg.solve(x.T * (p * (1 - p)) @ x + penalty, gradient)

    actual = rows(mortality.adjusted_death_odds(spark, reports))
    assert [row[:3] for row in actual] == list(zip(drugs, x.sum(axis=0), died @ x))
    assert [row[3] for row in actual] == pytest.approx(np.exp(beta[:-1]), rel=1e-5)


@pytest.mark.parametrize(
    "job", [mortality.adjusted_death_odds, triage.predict_serious_outcome]
)
def test_raises_when_fit_does_not_converge(spark, reports, monkeypatch, job):
    monkeypatch.setattr(logistic, "MAX_ITERATIONS", 2)
    with pytest.raises(logistic.ConvergenceError):
        job(spark, reports)


def test_death_odds_ratios_are_one_without_deaths(spark):
    patients_df = make_df(
        spark, "drugs array<int>, died boolean", [([1, 2], False), ([2], False)]
    )
    assert rows(mortality.compute_death_odds_ratios(patients_df)) == [
        (1, 1, 0, 1.0),
        (2, 2, 0, 1.0),
    ]


def test_predicts_serious_outcome_for_held_out_reports(spark, larger):
    scored_df = triage.predict_serious_outcome(spark, larger)
    labels_sql = """
        SELECT primaryid,
               EXISTS (SELECT 1 FROM standard_case_outcome_category o
                       WHERE o.primaryid = d.primaryid
                         AND outc_code IN (SELECT outc_code FROM outcome_concepts)) AS serious,
               (fda_dt < '20210101') IS NOT true AS held_out
        FROM standard_demo d"""
    assert_matches_sql(scored_df.drop("score"), larger, expand_sql(labels_sql))

    serious, score = np.array(rows(scored_df.filter("held_out"), "serious score")).T
    roc_auc = (score[serious == 1, None] > score[serious == 0]).mean()
    assert roc_auc > 0.72


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    tables = generate_edge_case_reports()
    scores = rows(
        triage.predict_serious_outcome(spark, write_inputs(tmp_path / "all", **tables))
    )
    held_out_ids = {primaryid for primaryid, _, is_held_out, _ in scores if is_held_out}
    outcomes = tables["standard_case_outcome_category"]
    outcomes[:] = [row for row in outcomes if row["primaryid"] not in held_out_ids]
    masked_scores = rows(
        triage.predict_serious_outcome(
            spark, write_inputs(tmp_path / "blind", **tables)
        )
    )
    assert all(0 < row[3] < 1 for row in scores)
    assert [row[3] for row in masked_scores] == pytest.approx(
        [row[3] for row in scores], abs=1e-9
    )


def test_scores_reports_without_training_data(spark, example):
    assert rows(triage.predict_serious_outcome(spark, example), "score") == [(0.5,)] * 3


def test_recovers_injected_syndromes_and_their_drugs(spark):
    rng = random.Random(6)
    background = [([rng.randrange(5)], rng.sample(range(10), 2)) for _ in range(600)]
    injected = (
        [([77], [21, 22, 23])] * 30
        + [([78], [21, 22])] * 10
        + [([77, 79], [31, 32])] * 20
    )
    too_few_events = [([80], [21]), ([81], [])]
    values = [
        (i, d, sorted(e))
        for i, (d, e) in enumerate(background + injected + too_few_events)
    ]
    patients_df = make_df(
        spark, "person_id long, drugs array<int>, events array<int>", values
    )
    assert rows(
        syndromes.drugs_by_syndrome(
            patients_df, syndromes.discover_syndromes(patients_df)
        )
    ) == [
        (21, "21,22,23", 3, 40, 77, 30, 0.75),
        (21, "21,22,23", 3, 40, 78, 10, 0.25),
        (31, "31,32", 2, 20, 77, 20, 1.0),
        (31, "31,32", 2, 20, 79, 20, 1.0),
    ]


def test_syndrome_patient_counts_match_brute_force_on_realistic_data(spark, larger):
    patients = run_query(
        larger, "SELECT list(event_concept_id) FROM person_events GROUP BY person_id"
    )
    actual = set(
        rows(syndromes.reaction_syndromes(spark, larger), "events syndrome_persons")
    )
    syndrome_counts = [
        (set(map(int, events.split(","))), person_count)
        for events, person_count in actual
    ]
    assert len(syndrome_counts) > 1
    assert (
        max(
            Counter(event for events, _ in syndrome_counts for event in events).values()
        )
        == 1
    )
    for events, person_count in syndrome_counts:
        assert person_count == sum(
            len(events.intersection(patient_events)) >= 2
            for (patient_events,) in patients
        )
