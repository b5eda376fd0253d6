"""Estimate each drug's association with fatal reports, adjusted for concomitant drugs."""

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, explode, lit, size

from casebridge.models.logistic import fit_ridge
from casebridge.operators.persons import DRUG, collect_concept_sets
from casebridge.plans.analysis import get_analysis_tables
from casebridge.sources.tables import overwrite_stage
from casebridge.workspace import materialize

TOLERANCE = 1e-10


def fit_coefficients(regimens: DataFrame) -> DataFrame:
    """Fit one ridge logistic regression and return each drug's ``coefficient`` and the ``intercept``.

    The penalty corresponds to a standard normal prior on each coefficient. MLlib averages the loss
    over persons, so the penalty is also divided by the person count. The optimizer runs to the limit
    of double precision, where it may log a line search failure.
    """
    label_counts = dict(regimens.groupBy("died").sum("persons").collect())
    if len(label_counts) < 2:
        drugs = regimens.select(explode("drugs").alias(DRUG)).distinct()
        return drugs.selectExpr(DRUG, "0D AS coefficient", "double(NULL) AS intercept")

    training_df = regimens.withColumn("drugs", col("drugs").cast("array<string>"))
    reg_param = 1 / sum(label_counts.values())
    encoder, model = fit_ridge(
        training_df, "drugs", reg_param, TOLERANCE, labelCol="died", weightCol="persons"
    )
    coefficient_table = pyarrow.table(
        {
            DRUG: pyarrow.array(map(int, encoder.vocabulary), pyarrow.int32()),
            "coefficient": model.coefficients.toArray(),
        }
    )
    coefficients = regimens.sparkSession.createDataFrame(coefficient_table)
    return coefficients.withColumn("intercept", lit(model.intercept))


def compute_death_odds_ratios(
    patients: DataFrame, output: str | None = None
) -> DataFrame:
    """Compute each drug's person count, death count and adjusted odds ratio.

    ``patients`` must have ``drugs`` and ``died`` columns.
    """
    regimens = materialize(
        patients.filter(size("drugs") > 0)
        .groupBy("drugs", col("died").cast("int").alias("died"))
        .agg(count("*").alias("persons"))
    )
    coefficients = overwrite_stage(
        fit_coefficients(regimens), output, "death_coefficients"
    )
    counts = (
        regimens.withColumn(DRUG, explode("drugs"))
        .groupBy(DRUG)
        .agg(
            F.sum("persons").alias("persons"),
            F.sum(col("persons") * col("died")).alias("deaths"),
        )
    )
    odds_ratios = coefficients.select(
        DRUG, exp("coefficient").alias("adjusted_odds_ratio")
    )
    return counts.join(odds_ratios, DRUG)


def adjusted_death_odds(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate each drug's odds ratio for a fatal report, adjusted for other drugs; save the coefficients."""
    patients = collect_concept_sets(
        get_analysis_tables(spark, source), "drugs", "death_types"
    )
    return compute_death_odds_ratios(
        patients.withColumn("died", size("death_types") > 0), output
    )
