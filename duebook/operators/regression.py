"""Linear models fitted with MLlib on all training data and scored as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, exp, lit


def learn_value(
    training_data: DataFrame,
    features: Sequence[Column],
    label: Column,
    *,
    untrained: Column,
    shrinkage: float,
    weight: Column | None = None,
) -> Column:
    """Predict ``label`` by ridge regression, or return ``untrained`` if there is no data to fit."""
    if training_data.isEmpty():
        return untrained
    ridge = LinearRegression(regParam=shrinkage, solver="normal", weightCol="weight")
    return _fit_linear_predictor(
        ridge, training_data, features, label, lit(1.0) if weight is None else weight
    )


def fit_logistic_probability(
    training_data: DataFrame,
    features: Sequence[Column],
    label: Column,
    *,
    shrinkage: float,
) -> Column:
    """Fit a logistic regression and return the probability of ``label`` given ``features``.

    With fewer than two classes, return the base rate, Laplace-smoothed to avoid 0 and 1.
    """
    count, positives = training_data.agg(F.count("*"), count_if(label)).first()
    if positives in (0, count):
        return lit((positives + 1) / (count + 2))
    logistic = LogisticRegression(
        regParam=shrinkage, maxIter=30, tol=1e-4, weightCol="weight"
    )
    return 1 / (
        1
        + exp(
            -_fit_linear_predictor(logistic, training_data, features, label, lit(1.0))
        )
    )


def _fit_linear_predictor(
    estimator: Estimator,
    training_data: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column,
) -> Column:
    values = [feature.cast("double") for feature in features]
    model = estimator.fit(
        training_data.select(
            array_to_vector(array(*values)).alias("features"),
            label.cast("double").alias("label"),
            weight.alias("weight"),
        )
    )
    terms = (
        value * coef
        for value, coef in zip(values, model.coefficients.toArray().tolist())
    )
    return sum(terms, lit(model.intercept))
