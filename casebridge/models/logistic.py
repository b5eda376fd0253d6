"""Ridge logistic regression on sets of categorical features, fitted to convergence."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

# Safety limit in case the optimizer never converges; reaching it raises an error.
MAX_ITERATIONS = 10_000


class ConvergenceError(RuntimeError):
    """Raised when a fit reaches the iteration limit without converging."""


def fit_ridge(
    df: DataFrame,
    input_col: str,
    reg_param: float,
    tolerance: float,
    **column_params: str,
) -> tuple[CountVectorizerModel, LogisticRegressionModel]:
    """Return a multi-hot encoder for ``input_col`` and the model fitted on the encoded features.

    ``reg_param`` is relative to the mean loss. ``column_params`` names the label column and an optional
    weight column. The distinct values are collected to the driver, as the model has a coefficient for
    each one.
    """
    distinct_rows = df.select(explode(input_col)).distinct().collect()
    vocabulary = sorted(term for (term,) in distinct_rows)
    encoder = CountVectorizerModel.from_vocabulary(
        vocabulary, input_col, "features", binary=True
    )
    model = LogisticRegression(
        regParam=reg_param,
        standardization=False,
        tol=tolerance,
        maxIter=MAX_ITERATIONS,
        **column_params,
    ).fit(encoder.transform(df))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ConvergenceError(
            f"The fit has not converged after {MAX_ITERATIONS} iterations"
        )
    return encoder, model
