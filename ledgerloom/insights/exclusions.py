"""Detect open offers that resemble those on the exclusion list.

The list is maintained manually, so it is incomplete. A classifier learns to separate listed offers
from other open offers, and unlisted offers with high scores are likely omissions. A third of the
offers are held out from training, and model metrics are computed only on that holdout set.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.offers import is_accepted, is_open, offer_time, price_drops
from ledgerloom.insights.learning import (
    build_classifier,
    feature_array,
    fit_and_save,
    evaluate_ranking,
    with_probability,
)
from ledgerloom.insights.price_levels import (
    log_price,
    compute_price_statistics,
    with_price_levels,
)
from ledgerloom.operators.joins import flag_matches, lookup
from ledgerloom.operators.picks import top_per_key
from ledgerloom.ownership.transfers import build_transfers
from ledgerloom.session import run_concurrently
from ledgerloom.sources.inputs import Inputs
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.warehouse import Warehouse

# Prices within a factor of exp(NORMAL_LOG_DEVIATION) of the project's sale price level are normal.
NORMAL_LOG_DEVIATION = 0.5
NUM_FOLDS = 3

_OFFER_ATTRIBUTE_COLUMNS = ["nft_token_id", "issuer", "taxon", "is_sell_offer"]


def risk_features() -> dict[str, Column]:
    """Return the model features. Each is 0 for a normal offer, and its name is the reason code."""
    is_sell = F.col("is_sell_offer")
    log_deviation = F.col("log_price") - F.col("project_level")

    def excess_deviation(deviation: Column) -> Column:
        return F.when(
            deviation > NORMAL_LOG_DEVIATION, F.log1p(deviation - NORMAL_LOG_DEVIATION)
        )

    return {
        "already_accepted": F.col("is_taken"),
        "token_burned": F.col("is_burned"),
        "token_sold_since": F.col("last_sale_at") > F.col("made_at"),
        "ask_far_below_market": F.when(is_sell, excess_deviation(-log_deviation)),
        "ask_far_above_market": F.when(is_sell, excess_deviation(log_deviation)),
        "bid_far_above_market": F.when(~is_sell, excess_deviation(log_deviation)),
    }


def build_open_offer_features(
    offers: DataFrame, accepts: DataFrame, burns: DataFrame, excluded: DataFrame
) -> DataFrame:
    """Build one row of risk features per open offer index, with ``label`` 1 if it is excluded."""
    open_offers = (
        offers.filter(is_open() & F.isnotnull("offer_index"))
        .groupBy("offer_index")
        .agg(
            *[F.min(name).alias(name) for name in _OFFER_ATTRIBUTE_COLUMNS],
            F.max(price_drops()).alias("price"),
            F.min(offer_time()).alias("made_at"),
        )
        .withColumn("log_price", log_price(F.col("price")))
    )
    accepted_indexes = accepts.select(
        F.explode(F.array("buy_offer", "sell_offer")).alias("offer_index")
    )
    last_sales = (
        build_transfers(accepts, offers).groupBy("nft_token_id").agg(F.max("time"))
    )
    sales = offers.filter(is_accepted()).withColumn(
        "log_price", log_price(price_drops())
    )

    open_offers = flag_matches(open_offers, excluded, ["offer_index"], "is_listed")
    open_offers = flag_matches(
        open_offers, accepted_indexes, ["offer_index"], "is_taken"
    )
    open_offers = flag_matches(open_offers, burns, ["nft_token_id"], "is_burned")
    open_offers = lookup(
        open_offers, last_sales.toDF("nft_token_id", "last_sale_at"), ["nft_token_id"]
    )
    open_offers = with_price_levels(
        open_offers, materialize(compute_price_statistics(sales)), F.lit(False)
    )
    label = F.col("is_listed").cast("int").alias("label")
    features = feature_array(risk_features())
    return open_offers.select(
        "offer_index", *_OFFER_ATTRIBUTE_COLUMNS, "price", label, features
    )


def flag_suspicious_offers(
    scored: DataFrame, weights: list[float], min_lift: float
) -> DataFrame:
    """Flag priced offers whose probability is at least ``min_lift`` times the training base rate.

    ``reason`` is the feature that contributes most to an offer's score. Its contribution must be
    positive for the offer to be flagged.
    """
    contributions = [
        F.struct((F.col("inputs")[i] * weight).alias("pull"), F.lit(name).alias("name"))
        for i, (name, weight) in enumerate(zip(risk_features(), weights, strict=True))
    ]
    lift = F.try_divide(
        "probability", scored.filter(~_is_holdout()).agg(F.avg("label")).scalar()
    )
    is_flagged = F.expr("price > 0 AND strongest.pull > 0") & (
        F.col("lift") >= min_lift
    )
    return scored.withColumns(
        {"lift": lift, "strongest": F.greatest(*contributions)}
    ).withColumns({"reason": F.col("strongest.name"), "is_flagged": is_flagged})


def compute_price_effects(unlisted: DataFrame) -> DataFrame:
    """Return each offer that sets its token's floor or best bid, with the next-best price.

    That price, ``price_without``, is null if the offer is the only one on its side of the book.
    """
    side_key = ["nft_token_id", "is_sell_offer"]
    best_price_order = [F.expr("IF(is_sell_offer, price, -price)"), "offer_index"]
    quotes = unlisted.filter("price <> 0 OR (price = 0 AND NOT is_sell_offer)")
    return (
        top_per_key(quotes, side_key, best_price_order, 2, "place")
        .groupBy(*side_key)
        .agg(
            F.min_by("offer_index", "place").alias("offer_index"),
            F.expr("max(IF(place = 2, price, NULL)) AS price_without"),
        )
        .select("offer_index", F.lit(True).alias("is_best"), "price_without")
    )


def propose_exclusions(flagged: DataFrame) -> DataFrame:
    """Return flagged offers not yet on the exclusion list, with their impact on token prices.

    ``price_effect`` is the change in the floor or best bid if only this offer is excluded. It is 0
    unless the offer alone sets that price (``sets_price``), and null if no price would remain.
    """
    unlisted = flagged.filter("label = 0")
    return (
        unlisted.filter("is_flagged")
        .join(compute_price_effects(unlisted), "offer_index", "left")
        .selectExpr(
            "offer_index",
            *_OFFER_ATTRIBUTE_COLUMNS,
            "price",
            "probability",
            "lift",
            "reason",
            "is_best IS TRUE AND price IS DISTINCT FROM price_without AS sets_price",
            "IF(is_best, price_without - price, 0) AS price_effect",
        )
    )


def evaluate_holdout(flagged: DataFrame) -> DataFrame:
    """Run ``evaluate_ranking`` on the holdout set and add base rate, flagged count and precision."""
    holdout = flagged.filter(_is_holdout())
    metrics = holdout.selectExpr(
        "struct(avg(label) AS base_rate, count_if(is_flagged) AS flagged,"
        " avg(IF(is_flagged, label, NULL)) AS precision)"
    )
    return (
        evaluate_ranking(holdout)
        .withColumn("shares", metrics.scalar())
        .select("positives", "negatives", "area_under_roc", "shares.*")
    )


def exclusion_candidates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_lift: float = 2.0,
) -> DataFrame:
    """Propose open offers for the exclusion list, with a score, top reason and price impact."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    ledger_tables = map(inputs.read, ("nft_offers", "nft_accepts", "nft_burns"))
    excluded = inputs.listed("excluded_offers", "offer_index")
    features = materialize(build_open_offer_features(*ledger_tables, excluded))

    model = fit_and_save(
        warehouse, "exclusions", build_classifier(), features.filter(~_is_holdout())
    )
    weights = model.coefficients.toArray().tolist()
    flagged = flag_suspicious_offers(
        with_probability(model, features), weights, min_lift
    )
    candidates, _ = run_concurrently(
        spark,
        lambda: warehouse.export("exclusion_candidates").replace(
            propose_exclusions(flagged)
        ),
        lambda: warehouse.findings("exclusion_model_quality").replace(
            evaluate_holdout(flagged)
        ),
    )
    return candidates


def _is_holdout() -> Column:
    return F.crc32("offer_index") % NUM_FOLDS == 0
