"""Train a seriousness classifier on historical reports to prioritize new reports for review."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    floor,
    lit,
    log2,
    size,
)

from casebridge.concepts import OUTCOMES
from casebridge.models.logistic import fit_ridge
from casebridge.operators.cleaning import clean_age
from casebridge.operators.relational import union_all
from casebridge.operators.standardize import REPORT_KEY
from casebridge.plans.standardize import standard_tables
from casebridge.sources.inputs import read_inputs
from casebridge.sources.tables import Tables, publish
from casebridge.workspace import materialize

MODEL_NAME = "seriousness_model"

# Ridge penalty relative to a single report's loss, so its effect shrinks as the training set grows.
L2_PENALTY = 10.0
TOLERANCE = 1e-6


def build_report_features(inputs: Tables) -> DataFrame:
    """Return each standard report with its ``serious`` label and ``traits`` features, e.g. ``sex=F``."""
    code_dfs = [
        inputs["standard_combined_drug_mapping"].select(
            *REPORT_KEY, "standard_concept_id"
        ),
        inputs["standard_case_outcome"].select(*REPORT_KEY, "outcome_concept_id"),
        inputs["standard_case_outcome_category"].select(*REPORT_KEY, "outc_code"),
    ]
    report_codes = (
        union_all(code_dfs)
        .groupBy(*REPORT_KEY)
        .agg(
            collect_set(concat(lit("drug="), "standard_concept_id")).alias("drugs"),
            collect_set(concat(lit("event="), "outcome_concept_id")).alias("events"),
            bool_or(col("outc_code").isin(*OUTCOMES)).alias("serious"),
        )
    )
    drugs, events = (coalesce(column, array()) for column in ("drugs", "events"))
    categorical_features = {
        "kind": col("rept_cod"),
        "sender": col("mfr_sndr"),
        "sex": col("sex"),
        "country": col("occr_country"),
        "age": concat("age_cod", floor(col("age_number") / 10)),
        "followup": col("caseversion") != "1",
        "drugs": ceil(log2(size(drugs))),
        "events": ceil(log2(size(events))),
    }
    feature_terms = [
        concat_ws("=", lit(name), value) for name, value in categorical_features.items()
    ]
    return (
        clean_age(standard_tables(inputs)["standard_demo"])
        .join(report_codes, REPORT_KEY, "left")
        .select(
            *REPORT_KEY,
            "fda_dt",
            coalesce("serious", lit(False)).alias("serious"),
            concat(array(*feature_terms), drugs, events).alias("traits"),
        )
    )


def train_model(reports: DataFrame) -> PipelineModel:
    """Fit a logistic regression, or predict the smoothed base rate if there are fewer than two classes."""
    label_counts = dict(reports.groupBy("serious").count().collect())
    n_reports = sum(label_counts.values())
    if len(label_counts) < 2:
        base_rate = (label_counts.get(True, 0) + 1) / (n_reports + 2)
        constant_scorer = SQLTransformer(
            statement=f"SELECT *, {base_rate}D AS score FROM __THIS__"
        )
        return PipelineModel([constant_scorer])
    training_df = reports.withColumn("label", col("serious").cast("double"))
    return PipelineModel(
        list(fit_ridge(training_df, "traits", L2_PENALTY / n_reports, TOLERANCE))
    )


def score(reports: DataFrame, model_path: str) -> DataFrame:
    """Add ``score``, the saved model's predicted probability of a serious outcome.

    Features not seen during training are ignored.
    """
    scored = PipelineModel.load(model_path).transform(reports)
    if "score" not in scored.columns:
        scored = scored.withColumn("score", vector_to_array(col("probability"))[1])
    return scored.select(*reports.columns, "score")


def predict_serious_outcome(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: str = "20210101",
) -> DataFrame:
    """Train on the reports received before ``cutoff``, save the model, and score all reports."""
    is_held_out = coalesce(col("fda_dt") >= cutoff, lit(True))
    features = build_report_features(read_inputs(spark, source))
    reports = materialize(features.withColumn("held_out", is_held_out))
    model = train_model(reports.filter(~col("held_out")))
    with publish(spark, output, [MODEL_NAME]) as paths:
        model.save(paths[MODEL_NAME])
    return score(reports, paths[MODEL_NAME]).select(
        *REPORT_KEY, "serious", "held_out", "score"
    )
