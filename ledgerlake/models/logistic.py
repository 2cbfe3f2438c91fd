"""Logistic regression that returns the fitted model as a column expression, so scoring benefits from codegen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake import scratch


def fit_class_scores(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | None = None,
) -> dict[object, Column]:
    """Fit a multinomial model and return the logit (unnormalised log-probability) for each observed class.

    Features and label must not be null. Fitting is skipped if there are fewer than two classes.
    """
    examples_df = scratch.materialize(
        train_df.select(
            F.array(*[feature.cast("double") for feature in features]).alias("values"),
            label.alias("outcome"),
            F.lit(1 if weight is None else weight).cast("double").alias("weight"),
        )
    )
    classes = sorted(
        row["outcome"] for row in examples_df.select("outcome").distinct().collect()
    )
    if len(classes) < 2:
        return {class_label: F.lit(0.0) for class_label in classes}
    encoded_df = examples_df.withColumns(
        {
            "features": array_to_vector(F.col("values")),
            "label": F.array_position(F.lit(classes), F.col("outcome")) - 1,
        }
    )
    estimator = LogisticRegression(
        family="multinomial", weightCol="weight", regParam=1e-3, maxIter=50, tol=1e-4
    )
    model = estimator.fit(encoded_df)
    class_params = zip(
        model.coefficientMatrix.toArray().tolist(),
        model.interceptVector.toArray().tolist(),
    )
    return {
        class_label: sum(
            (feature.cast("double") * coef for feature, coef in zip(features, coefs)),
            F.lit(intercept),
        )
        for class_label, (coefs, intercept) in zip(classes, class_params)
    }


def probability(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column | None = None,
) -> Column:
    """Fit a model and return the probability that the boolean ``label`` is true, or 0.5 if ``train_df`` is empty."""
    scores = fit_class_scores(train_df, features, label, weight)
    if len(scores) < 2:
        return F.lit(float(next(iter(scores), 0.5)))
    return 1 / (1 + F.exp(scores[False] - scores[True]))


def fit_predict(
    train_df: DataFrame, features: Sequence[Column], label: Column, default: str
) -> Column:
    """Fit a model and return the most likely label, or ``default`` if ``train_df`` is empty."""
    scores = fit_class_scores(train_df, features, label) or {default: F.lit(0.0)}
    candidates = [
        F.struct(score.alias("score"), F.lit(class_label).alias("label"))
        for class_label, score in scores.items()
    ]
    return F.array_max(F.array(*candidates))["label"]
