"""Empirical Bayes shrinkage of each pair's reporting ratio, using a prior fitted to all pairs.

The model is the gamma-Poisson shrinker of DuMouchel, "Bayesian Data Mining in Large Frequency
Tables" (1999).
"""

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, floor, lit, log, pandas_udf

from casebridge.operators.persons import DRUG, EVENT
from casebridge.plans.analysis import get_analysis_tables
from casebridge.signals import contingency, gamma_mixture
from casebridge.signals.gamma_mixture import (
    DEFAULT_PRIOR,
    Prior,
    fit_prior,
    summarize_posterior,
)
from casebridge.sources.tables import overwrite_stage

# Pickle gamma_mixture by value with the task closure so executors don't need this package installed.
cloudpickle.register_pickle_by_value(gamma_mixture)

# Bin widths, on the natural log scale, of the grid used to aggregate pairs before fitting.
COUNT_GRID_STEP = 0.1
RATIO_GRID_STEP = 0.02


def estimate_prior(pairs: DataFrame) -> Prior:
    """Fit the prior to all pairs, binned on a fine logarithmic grid of count and reporting ratio.

    Only the bins are collected to the driver, and their number depends on the range of the values
    rather than the number of pairs. Bin means are cast to single precision so that floating-point
    summation order doesn't affect the optimizer.
    """
    observed = col("observed")
    expected = col("expected")
    bins = (
        pairs.groupBy(
            floor(log(observed) / COUNT_GRID_STEP),
            floor(log(observed / expected) / RATIO_GRID_STEP),
        )
        .agg(
            avg(observed).alias("observed"),
            avg(expected).alias("expected"),
            count("*").alias("pairs"),
        )
        .select(observed.cast("float"), expected.cast("float"), "pairs")
        .collect()
    )
    return fit_prior(*np.array(sorted(bins), dtype=float).T) if bins else DEFAULT_PRIOR


def score_pairs(pairs: DataFrame, prior: Prior) -> DataFrame:
    """Add the reporting ratio's posterior geometric mean (``ebgm``) and 5th percentile (``eb05``)."""

    @pandas_udf("ebgm double, eb05 double")
    def compute_scores(observed: pd.Series, expected: pd.Series) -> pd.DataFrame:
        unique_counts, inverse_index = np.unique(
            np.stack([observed, expected]), axis=1, return_inverse=True
        )
        ebgm, eb05 = summarize_posterior(prior, *unique_counts)
        return pd.DataFrame({"ebgm": ebgm[inverse_index], "eb05": eb05[inverse_index]})

    scored = pairs.withColumn("scores", compute_scores("observed", "expected"))
    return scored.select(*pairs.columns, "scores.*")


def empirical_bayes_signals(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Score every drug-event pair, shrinking estimates for rare pairs, and write the fitted prior."""
    tally = contingency.Tally.of(
        contingency.build_cohort(get_analysis_tables(spark, source))
    )
    pairs = tally.pairs().select(
        DRUG, EVENT, "observed", contingency.expected_pair_count().alias("expected")
    )
    prior = estimate_prior(pairs)
    prior_cols = [lit(value).alias(name) for name, value in prior._asdict().items()]
    overwrite_stage(
        spark.range(1, numPartitions=1).select(*prior_cols), output, "gamma_prior"
    )
    return score_pairs(pairs, prior).select("*", *prior_cols)
