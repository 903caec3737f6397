"""Models that predict offer acceptance and token sale prices.

Both are trained on offers made before a cutoff and evaluated on later offers. Outcomes of later
offers never leak into the model or its features. With ``reuse_model``, training is skipped and the
model and price statistics saved by an earlier run are applied.
"""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.offers import (
    is_issued_currency,
    is_accepted,
    is_cancelled,
    offer_time,
    price_drops,
)
from ledgerloom.functions.times import parse_hour
from ledgerloom.insights.estimates import QUANTILE_ACCURACY
from ledgerloom.insights.learning import (
    RIDGE_PENALTY,
    build_classifier,
    clip_symmetric,
    feature_array,
    fit_and_save,
    linear_score,
    load_model,
    evaluate_ranking,
    with_probability,
)
from ledgerloom.insights.price_levels import (
    log_price,
    compute_price_statistics,
    with_price_levels,
)
from ledgerloom.settings import TRAINING_CUTOFF_HOUR
from ledgerloom.sources.inputs import Inputs
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.warehouse import Warehouse

# Clip deviations from the expected log price at this bound; larger ones add no information.
MAX_LOG_DEVIATION = 3.0


def deduplicate_and_label_offers(offers_df: DataFrame, cutoff: int) -> DataFrame:
    """Deduplicate offers by ``tx_hash``, dropping those without a timestamp.

    ``label`` is 1 if accepted and 0 if cancelled; ``is_early`` marks offers before the cutoff.
    """
    label = F.when(is_accepted(), 1).when(is_cancelled(), 0)
    deduped_df = offers_df.groupBy("tx_hash").agg(
        *[
            F.min(name).alias(name)
            for name in ("nft_token_id", "issuer", "taxon", "is_sell_offer")
        ],
        F.bool_or(F.isnotnull("destination")).alias("is_private"),
        F.bool_or(is_issued_currency()).alias("in_issued_currency"),
        F.max(price_drops()).alias("price"),
        F.max(label).alias("label"),
        (F.min(offer_time()) < cutoff).alias("is_early"),
    )
    return deduped_df.filter(F.isnotnull("is_early")).withColumn(
        "log_price", log_price(F.col("price"))
    )


def acceptance_features() -> Column:
    """Build acceptance features from the information available when an offer is created.

    Asks and bids have separate price features, since low asks and high bids tend to be accepted.
    """
    is_ask = F.col("is_sell_offer")
    token_deviation = clip_symmetric(
        F.col("log_price") - F.col("token_level"), MAX_LOG_DEVIATION
    )
    project_deviation = clip_symmetric(
        F.col("log_price") - F.col("project_level"), MAX_LOG_DEVIATION
    )
    return feature_array(
        {
            "is_ask": is_ask,
            "is_private": F.col("is_private"),
            "is_gift": is_ask & (F.col("price") == 0),
            "is_unpriced": F.isnull("price"),
            "in_issued_currency": F.col("in_issued_currency"),
            "ask_over_token": F.when(is_ask, token_deviation),
            "ask_over_project": F.when(is_ask, project_deviation),
            "bid_over_token": F.when(~is_ask, token_deviation),
            "bid_over_project": F.when(~is_ask, project_deviation),
        }
    )


def price_features() -> Column:
    """Build price features: offer flags and each grain's premium over its parent grain.

    The model learns how much weight to give each premium.
    """
    return feature_array(
        {
            "is_ask": F.col("is_sell_offer"),
            "is_private": F.col("is_private"),
            "issuer_premium": F.col("issuer_level") - F.col("market_level"),
            "project_premium": F.col("project_level") - F.col("issuer_level"),
            "token_premium": F.col("token_level") - F.col("project_level"),
        }
    )


def evaluate_price_predictions(
    predictions_df: DataFrame, training_df: DataFrame
) -> DataFrame:
    """Return one row with the mean absolute log error of the model and of a median baseline."""
    median = training_df.agg(
        F.percentile_approx("price", 0.5, QUANTILE_ACCURACY)
    ).scalar()
    return predictions_df.withColumn("median_price", median).selectExpr(
        "count(*) AS offers",
        "avg(abs(ln(predicted_price / price))) AS model_error",
        "avg(abs(ln(median_price / price))) AS median_error",
    )


def offer_acceptance_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = TRAINING_CUTOFF_HOUR,
    reuse_model: bool = False,
) -> DataFrame:
    """Train an accepted-versus-cancelled classifier and score offers from ``cutoff`` onwards."""
    warehouse = Warehouse(spark, out_dir)
    offers_df = Inputs(spark, data_dir).read("nft_offers")
    enriched_df = _with_fitted_price_levels(
        warehouse, "offer_price_levels", offers_df, cutoff, reuse_model
    )
    examples_df = materialize(
        enriched_df.select("tx_hash", "is_early", "label", acceptance_features())
    )

    if not reuse_model:
        training_df = examples_df.filter("is_early AND label IS NOT NULL")
        fit_and_save(warehouse, "offer_acceptance", build_classifier(), training_df)
    model = load_model(warehouse, "offer_acceptance", LogisticRegressionModel)
    scored_df = with_probability(model, examples_df.filter("NOT is_early"))
    warehouse.findings("offer_acceptance_quality").replace(evaluate_ranking(scored_df))
    return scored_df.select("tx_hash", "label", "probability")


def sale_price_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = TRAINING_CUTOFF_HOUR,
    reuse_model: bool = False,
) -> DataFrame:
    """Train a price model and predict prices, in drops, of sales offered from ``cutoff`` on."""
    warehouse = Warehouse(spark, out_dir)
    sales_df = (
        Inputs(spark, data_dir)
        .read("nft_offers")
        .filter(is_accepted() & (price_drops() > 0))
    )
    enriched_df = _with_fitted_price_levels(
        warehouse, "sale_price_levels", sales_df, cutoff, reuse_model
    )
    residual = clip_symmetric(
        F.col("log_price") - F.col("token_level"), MAX_LOG_DEVIATION
    ).alias("label")
    examples_df = materialize(
        enriched_df.select(
            "tx_hash", "is_early", "price", "token_level", residual, price_features()
        )
    )

    training_df = examples_df.filter("is_early")
    if not reuse_model:
        estimator = LinearRegression(regParam=RIDGE_PENALTY, solver="normal")
        fit_and_save(warehouse, "sale_price", estimator, training_df)
    model = load_model(warehouse, "sale_price", LinearRegressionModel)
    prediction = F.exp(
        F.col("token_level") + clip_symmetric(linear_score(model), MAX_LOG_DEVIATION)
    )
    predictions_df = examples_df.filter("NOT is_early").select(
        "tx_hash", "price", prediction.alias("predicted_price")
    )
    warehouse.findings("sale_price_quality").replace(
        evaluate_price_predictions(predictions_df, training_df)
    )
    return predictions_df


def _with_fitted_price_levels(
    warehouse: Warehouse,
    dataset_name: str,
    offers_df: DataFrame,
    cutoff: str,
    reuse_stats: bool,
) -> DataFrame:
    """Deduplicate and label offers, then add price levels fitted on the pre-cutoff offers.

    The statistics are written to ``dataset_name``, or only read from it with ``reuse_stats``.
    """
    deduped_df = materialize(
        deduplicate_and_label_offers(offers_df, parse_hour(cutoff))
    )
    stats_dataset = warehouse.dataset(dataset_name)
    if not reuse_stats:
        stats_dataset.replace(compute_price_statistics(deduped_df.filter("is_early")))
    return with_price_levels(
        deduped_df, stats_dataset.read(), is_counted=F.col("is_early")
    )
