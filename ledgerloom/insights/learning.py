"""Fit, store, apply and evaluate the linear models."""

import uuid
from collections.abc import Mapping

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import null_to_zero
from ledgerloom.storage.files import Journal
from ledgerloom.storage.warehouse import Warehouse

RIDGE_PENALTY = 0.001
WEIGHT_DECIMALS = 5
SCORE_BINS = 10_000


def feature_array(features: Mapping[str, Column]) -> Column:
    """Assemble numeric and boolean features into the double array ``inputs``, with nulls as 0."""
    values = F.array(
        *[null_to_zero(value.cast("double")) for value in features.values()]
    )
    return values.alias("inputs", metadata={"names": list(features)})


def clip_symmetric(value: Column, bound: float) -> Column:
    """Clip the value to ``[-bound, bound]`` to limit the influence of outliers on a fit."""
    return F.when(value > bound, bound).when(value < -bound, -bound).otherwise(value)


def build_classifier() -> LogisticRegression:
    """Build the logistic regression estimator used for binary classification."""
    return LogisticRegression(
        family="binomial", regParam=RIDGE_PENALTY, maxIter=50, tol=1e-4
    )


def fit_and_save(
    warehouse: Warehouse, name: str, estimator: Estimator, examples_df: DataFrame
) -> Model:
    """Fit a model on ``inputs`` and ``label``, save it as the latest ``name`` and return it.

    Two all-zero examples, labelled 0 and 1, act as a weak prior. This keeps the fit defined when
    the training set is empty or contains only one label.
    """
    spark = warehouse.spark
    feature_names = examples_df.schema["inputs"].metadata["names"]
    prior_df = spark.range(0, 2, 1, 1).select(
        F.array_repeat(F.lit(0.0), len(feature_names)).alias("inputs"),
        F.col("id").alias("label"),
    )
    training_df = examples_df.select(*prior_df.columns).unionByName(prior_df)
    model = estimator.fit(training_df.withColumn("features", array_to_vector("inputs")))

    model_dir = f"{warehouse.root}/models/{name}"
    version = f"version={uuid.uuid4().hex[:8]}"
    model.save(f"{model_dir}/{version}")
    journal = Journal(spark, f"{model_dir}/_manifests")
    journal.add(journal.latest()[0] + 1, {"base": version, "inputs": feature_names})
    return model


def load_model(warehouse: Warehouse, name: str, model_class: type[Model]) -> Model:
    """Load the latest saved version of the named model."""
    model_dir = f"{warehouse.root}/models/{name}"
    _, manifest = Journal(warehouse.spark, f"{model_dir}/_manifests").latest()
    if not manifest:
        raise FileNotFoundError(f"no model has been saved at {model_dir}")
    return model_class.load(f"{model_dir}/{manifest['base']}")


def linear_score(model: Model) -> Column:
    """Return the intercept plus the weighted sum of ``inputs`` as a native Spark expression.

    The last digits of the fitted parameters depend on task completion order, so they are rounded
    to make scores reproducible across runs.
    """
    weights = model.coefficients.toArray().round(WEIGHT_DECIMALS).tolist()
    terms = (F.col("inputs")[i] * weight for i, weight in enumerate(weights))
    return sum(terms, F.lit(round(model.intercept, WEIGHT_DECIMALS)))


def with_probability(model: Model, df: DataFrame) -> DataFrame:
    """Add the classifier's predicted ``probability`` of label 1."""
    return df.withColumn("probability", 1 / (1 + F.exp(-linear_score(model))))


def evaluate_ranking(scored_df: DataFrame) -> DataFrame:
    """Return one row with the ``positives`` and ``negatives`` counts and the ``area_under_roc``.

    Probabilities are aggregated into a fixed number of bins to avoid sorting the full dataset.
    """
    bins_df = scored_df.groupBy(
        F.round(F.col("probability") * SCORE_BINS).alias("bin")
    ).agg(
        F.count_if(F.col("label") == 1).alias("ones"),
        F.count_if(F.col("label") == 0).alias("zeros"),
    )
    negatives_below = F.sum("zeros").over(Window.orderBy("bin")) - F.col("zeros") / 2
    positives = null_to_zero(F.sum("ones"))
    negatives = null_to_zero(F.sum("zeros"))
    auc = F.try_divide(F.sum("won"), positives.cast("double") * negatives)
    return bins_df.withColumn("won", F.col("ones") * negatives_below).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        auc.alias("area_under_roc"),
    )
