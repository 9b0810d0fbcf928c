"""Logistic regression on named numeric columns."""

import warnings
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rollwatch.errors import ConvergenceWarning

# Floating-point sums across partitions vary slightly between runs; rounding keeps scores stable.
_SCORE_DIGITS = 8


def fit_classifier(
    df: DataFrame, features: Sequence[str], label: str, most_steps: int = 500
) -> LogisticRegressionModel:
    """Fit a logistic regression of the boolean ``label`` on ``features``, imputing nulls as 0.

    One all-zero example per class is added as a prior, so that training succeeds even on
    single-class or empty input. Emits a ``ConvergenceWarning`` if the fit does not converge
    within ``most_steps`` iterations.
    """
    prior_df = df.sparkSession.range(2, numPartitions=1).select(
        col("id").alias("label")
    )
    examples_df = df.select(*features, col(label).cast("long").alias("label"))
    training_df = _assemble_features(
        examples_df.unionByName(prior_df, allowMissingColumns=True), features
    )
    model = LogisticRegression(regParam=0.003, maxIter=most_steps, tol=1e-4).fit(
        training_df
    )
    if model.summary.totalIterations >= most_steps:
        warnings.warn(
            f"{label} was not learnt in {most_steps} steps", ConvergenceWarning, 2
        )
    return model


def with_score(
    df: DataFrame,
    model: LogisticRegressionModel,
    features: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Add ``output_column`` with the predicted probability of the positive class."""
    probability = F.round(vector_to_array("probability")[1], _SCORE_DIGITS)
    scored_df = model.transform(_assemble_features(df, features))
    return scored_df.select(*df.columns, probability.alias(output_column))


def _assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(df.na.fill(0.0, list(features)))
