"""Linear models that are fitted by MLlib and applied as plain column expressions."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit

from starloom.functions.numbers import total, sum_if
from starloom.operators.rows import collapse_duplicates
from starloom.sources.scratch import scratch_scope, stage

logger = logging.getLogger(__name__)

# A small ridge penalty keeps coefficients finite with constant features or perfect separation.
RIDGE_PENALTY = 1e-4


class EvaluationResult(NamedTuple):
    """A model's output and its evaluation metrics on held-out data."""

    rows: DataFrame
    quality: dict[str, float | None]


def log_evaluation(
    name: str, rows: DataFrame, **metrics: float | None
) -> EvaluationResult:
    """Log a model's evaluation metrics and return them with its output rows."""
    logger.info(
        "%s: %s", name, ", ".join(f"{key}={value}" for key, value in metrics.items())
    )
    return EvaluationResult(rows, metrics)


def _assemble_features(rows: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(rows)


def _linear_predictor(model, feature_cols: Sequence[str]) -> Column:
    weights = zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)
    return sum((col(name) * weight for name, weight in weights), lit(model.intercept))


@scratch_scope()
def fit_probability(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression and return the probability of label 1 as an expression.

    Duplicate rows are collapsed into one weighted row, which does not affect the fit. If either
    class is missing, returns the smoothed base rate.
    """
    weighted = stage(
        collapse_duplicates(train_df.select(label_col, *feature_cols), "weight"),
        seen=total("weight"),
        positive=sum_if(col(label_col) == 1, "weight"),
    )
    row_count = weighted.metrics["seen"]
    positive_count = weighted.metrics["positive"]
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))
    estimator = LogisticRegression(
        labelCol=label_col, weightCol="weight", regParam=RIDGE_PENALTY, tol=1e-5
    )
    log_odds = _linear_predictor(
        estimator.fit(_assemble_features(weighted.rows, feature_cols)), feature_cols
    )
    return F.round(1 / (1 + exp(-log_odds)), 6)


def fit_linear_regression(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, default: Column
) -> Column:
    """Fit least squares in one pass; return the prediction, or ``default`` for a constant label."""
    if not train_df.agg(F.min(label_col) < F.max(label_col)).first()[0]:
        return default
    estimator = LinearRegression(
        labelCol=label_col, solver="normal", regParam=RIDGE_PENALTY
    )
    return _linear_predictor(
        estimator.fit(_assemble_features(train_df, feature_cols)), feature_cols
    )


def evaluate_risk(
    name: str, predictions: DataFrame, label_col: str
) -> EvaluationResult:
    """Stage the predictions and compute the area under the ROC curve of their ``risk`` scores."""
    staged = stage(predictions, positive=total(label_col))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol=label_col, numBins=0
    )
    has_both_classes = 0 < staged.metrics["positive"] < staged.size
    return log_evaluation(
        name,
        staged.rows,
        auc=evaluator.evaluate(staged.rows) if has_both_classes else None,
    )
