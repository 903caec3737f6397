"""Tests that compare sketch estimates with exact results and evaluate models on held-out offers."""

import math
import statistics
from collections import defaultdict
from random import Random

import numpy as np
import pytest

from ledgerloom.catalog import JOBS
from ledgerloom.functions.times import DAY, LEDGER_EPOCH, parse_hour
from ledgerloom.insights.estimates import (
    QUANTILES,
    approx_active_accounts,
    approx_holders,
    approx_sale_quantiles,
    find_active_accounts,
    estimate_holders,
)
from ledgerloom.insights.exclusions import exclusion_candidates
from ledgerloom.insights.offer_models import offer_acceptance_model, sale_price_model
from ledgerloom.insights.segments import trader_segments
from ledgerloom.settings import TRAINING_CUTOFF_HOUR
from ledgerloom.statements import with_dependencies
from tests.building import accept, burn, read_json_records, listed, offer, write_tables
from tests.comparing import assert_same_rows, connect

CUTOFF = parse_hour(TRAINING_CUTOFF_HOUR)


def run_exact_query(data_dir, dependencies, sql):
    with connect(data_dir) as connection:
        return connection.sql(
            with_dependencies(f"-- uses: {dependencies}\n{sql}")
        ).fetchall()


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_holder_estimates(spark, data_dir):
    exact_counts = run_exact_query(
        data_dir,
        "list_entries",
        """SELECT hour_key, issuer, count(*), count(DISTINCT entry.token_owner) FROM list_entries
        WHERE entry.token_owner IS NOT NULL GROUP BY hour_key, ROLLUP (issuer)""",
    )
    estimates = {
        row[:3]: row.holders for row in approx_holders(spark, data_dir).collect()
    }
    assert estimates == {row[:3]: approx_count(row[3]) for row in exact_counts}


def test_market_holder_estimate_deduplicates_owners_across_collections(spark):
    pages_df = spark.range(400_000).selectExpr(
        "'hour' AS hour_key",
        "string(id % 2) AS issuer",
        "array(struct(string(id DIV 2) AS token_owner)) AS nfts",
    )
    assert [row.holders for row in estimate_holders(pages_df).collect()] == [
        approx_count(200_000)
    ] * 3


def test_active_account_estimates(spark, data_dir, out_dir):
    accounts_by_day = defaultdict(list)
    for account, timestamp in run_exact_query(
        data_dir,
        "typed_offers",
        f"""SELECT account, made_at FROM typed_offers WHERE made_at IS NOT NULL UNION ALL
        SELECT account, ledger_date + {LEDGER_EPOCH} FROM (
          FROM nft_accepts UNION ALL BY NAME FROM nft_cancels UNION ALL BY NAME FROM nft_burns)""",
    ):
        accounts_by_day[timestamp - timestamp % DAY].append(account)

    def expected_count(start, end):
        return approx_count(
            len(
                {
                    address
                    for day in accounts_by_day
                    if start <= day <= end
                    for address in accounts_by_day[day]
                }
            )
        )

    estimates = approx_active_accounts(spark, data_dir, out_dir).collect()
    assert {row.day_start: row[1:] for row in estimates} == {
        day: (
            len(accounts_by_day[day]),
            expected_count(day, day),
            expected_count(day - 6 * DAY, day),
        )
        for day in accounts_by_day
    }
    january = find_active_accounts(spark, out_dir, "2024-01-01", "2024-01-31").first()
    assert january.accounts == expected_count(
        parse_hour("2024-01-01-00"), parse_hour("2024-01-31-00")
    )


def test_sale_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    groups = run_exact_query(
        data_dir,
        "typed_offers",
        """SELECT issuer, taxon, list(drops::DOUBLE ORDER BY drops) FROM typed_offers
        WHERE accept_offer_hash IS NOT NULL AND drops > 0 GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row for row in approx_sale_quantiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(groups)
    for issuer, taxon, prices in groups:
        row, count = estimates[issuer, taxon], len(prices)
        assert row.offers == count
        for name, quantile in QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            assert (
                row[name]
                in prices[min_rank - 1 : math.ceil((quantile + 0.01) * count) + 1]
            )


def test_trader_segments_have_exact_features_and_compact_clusters(
    spark, data_dir, warehouse
):
    rows = trader_segments(spark, data_dir, warehouse.root).collect()
    expected_features = run_exact_query(
        data_dir,
        "typed_offers",
        """SELECT account, count(DISTINCT tx_hash) FILTER (is_sell_offer),
          count(DISTINCT tx_hash) FILTER (NOT is_sell_offer),
          count(DISTINCT tx_hash) FILTER (accept_offer_hash IS NOT NULL),
          count(DISTINCT tx_hash) FILTER (cancel_offer_hash IS NOT NULL), count(DISTINCT issuer)
        FROM typed_offers GROUP BY account""",
    )
    assert_same_rows([row[:6] for row in rows], expected_features)

    points = np.log1p([row[1:6] for row in rows])
    _, segments, sizes = np.unique([row.segment for row in rows], False, True, True)
    centroids = np.array(
        [points[segments == n].mean(axis=0) for n in range(len(sizes))]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert {row.segment for row in rows} <= set(range(5))
    assert ((points - centroids[segments]) ** 2).sum() <= (
        (points - points.mean(0)) ** 2
    ).sum() / 2
    assert (distances.argmin(axis=1) == segments).mean() >= 0.9

    exported = sorted(
        read_json_records(warehouse.export("trader_segments")),
        key=lambda d: d["segment"],
    )
    assert [segment["accounts"] for segment in exported] == list(sizes)
    assert np.allclose(
        [list(segment["centre"].values()) for segment in exported], centroids
    )


def test_acceptance_model_ranks_accepted_offers_above_cancelled(
    spark, sample_dir, warehouse
):
    predictions = offer_acceptance_model(spark, sample_dir, warehouse.root).collect()
    accepted, cancelled = (
        np.array([row.probability for row in predictions if row.label == label])
        for label in (1, 0)
    )
    auc = (np.sign(accepted[:, None] - cancelled).mean() + 1) / 2
    assert auc >= 0.7
    [metrics] = read_json_records(warehouse.findings("offer_acceptance_quality"))
    assert metrics == {
        "positives": len(accepted),
        "negatives": len(cancelled),
        "area_under_roc": pytest.approx(auc, abs=0.001),
    }


def test_price_model_outperforms_median_baseline(spark, sample_dir, warehouse):
    predictions = sale_price_model(spark, sample_dir, warehouse.root).collect()
    model_error = statistics.mean(
        abs(math.log(row.predicted_price / row.price)) for row in predictions
    )
    [(median,)] = run_exact_query(
        sample_dir,
        "typed_offers",
        f"""SELECT median(drops)::DOUBLE FROM typed_offers
        WHERE accept_offer_hash IS NOT NULL AND drops > 0 AND made_at < {CUTOFF}""",
    )
    baseline_error = statistics.mean(
        abs(math.log(median / row.price)) for row in predictions
    )
    assert model_error <= 0.6 * baseline_error
    [metrics] = read_json_records(warehouse.findings("sale_price_quality"))
    assert metrics["model_error"] == pytest.approx(model_error)
    assert metrics["median_error"] == pytest.approx(baseline_error, rel=0.05)


def test_models_score_every_holdout_offer_in_messy_data(spark, messy_dir):
    holdout_sql = (
        f"FROM typed_offers {{}} GROUP BY tx_hash HAVING min(made_at) >= {CUTOFF}"
    )
    label_sql = "CASE WHEN count(accept_offer_hash) THEN 1 WHEN count(cancel_offer_hash) THEN 0 END"
    scored = offer_acceptance_model(spark, messy_dir).collect()
    labels = run_exact_query(
        messy_dir,
        "typed_offers",
        f"SELECT tx_hash, {label_sql} {holdout_sql.format('')}",
    )
    assert_same_rows([row[:2] for row in scored], labels)
    assert all(0 <= row.probability <= 1 for row in scored)

    sales_sql = holdout_sql.format("WHERE accept_offer_hash IS NOT NULL AND drops > 0")
    predictions = sale_price_model(spark, messy_dir).collect()
    prices = run_exact_query(
        messy_dir, "typed_offers", f"SELECT tx_hash, max(drops)::DOUBLE {sales_sql}"
    )
    assert_same_rows([row[:2] for row in predictions], prices)
    assert all(0 < row.predicted_price < math.inf for row in predictions)


@pytest.mark.parametrize(
    ("model", "hindsight"),
    [
        (
            offer_acceptance_model,
            {"accept_offer_hash": None, "cancel_offer_hash": "other"},
        ),
        (sale_price_model, {"amount": "123456", "xrp_amount": "123456"}),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(spark, tmp_path, model, hindsight):
    rng = Random(5)

    def make_offers(day_offset, outcome_columns):
        date = str(CUTOFF - LEDGER_EPOCH + day_offset * DAY)
        return [
            offer(f"T{n % 9}", rng.randrange(1, 99), ledger_date=date, **{column: "X"})
            for n, column in enumerate(rng.choices(outcome_columns, k=60))
        ]

    train_rows = make_offers(-1, ["accept_offer_hash", "cancel_offer_hash"])
    holdout_rows = make_offers(0, ["accept_offer_hash"])
    predictions = []
    for name, overrides in (("as it was", {}), ("altered", hindsight)):
        rows = train_rows + [{**row, **overrides} for row in holdout_rows]
        rng.shuffle(rows)
        result_df = model(spark, write_tables(tmp_path / name, nft_offers=rows))
        predictions.append({row[0]: row[2] for row in result_df.collect()})
    assert len(predictions[0]) == len(holdout_rows)
    assert predictions[0] == predictions[1]


@pytest.mark.parametrize("model", [offer_acceptance_model, sale_price_model])
def test_saved_model_reproduces_predictions_without_training_data(
    spark, tmp_path, out_dir, model
):
    outcomes = [{"accept_offer_hash": "A"}, {"cancel_offer_hash": "C"}]
    train_rows = [
        offer(f"T{n % 4}", n + 1, ledger_date="1", **outcomes[n > 9]) for n in range(20)
    ]
    holdout_rows = [offer(f"T{n}", 5 * n + 1, accept_offer_hash="A") for n in range(5)]
    expected_df = model(
        spark,
        write_tables(tmp_path / "all", nft_offers=train_rows + holdout_rows),
        out_dir,
    )
    holdout_dir = write_tables(tmp_path / "late", nft_offers=holdout_rows)
    assert_same_rows(
        model(spark, holdout_dir, out_dir, reuse_model=True).collect(),
        expected_df.collect(),
    )


def test_proposes_offers_held_out_from_exclusion_list(spark, land):
    accepted = [offer(f"T{n}", 75 + n, offer_index=f"taken{n}") for n in range(29)]
    accepted.append(offer("alone", offer_index="taken29"))
    burned = [offer("burned", offer_index=f"burned{n}") for n in range(30)]
    data_dir = land(
        nft_offers=[*accepted, *burned, *[offer(f"T{n}") for n in range(300)]],
        nft_accepts=[accept(f"A{n}", sell_offer=f"taken{n}") for n in range(30)],
        nft_burns=[burn("burned")],
        id_lists=listed("excluded_offers", *[f"taken{n}" for n in range(20)]),
    )
    candidates = exclusion_candidates(spark, data_dir).orderBy("offer_index").collect()
    reasons = {row.offer_index: row.reason for row in candidates}
    assert reasons == {f"taken{n}": "already_accepted" for n in range(20, 30)}
    # Each token's other offer has an ask price of 100.
    assert [row.price_effect for row in candidates] == [5, 4, 3, 2, 1, 0, 0, 0, 0, None]
    assert [row.sets_price for row in candidates] == [True] * 5 + [False] * 4 + [True]


def test_exclusion_model_holdout_precision_exceeds_base_rate(
    spark, sample_dir, warehouse
):
    exclusion_candidates(spark, sample_dir, warehouse.root)
    [metrics] = read_json_records(warehouse.findings("exclusion_model_quality"))
    assert metrics["flagged"] >= 10
    assert metrics["precision"] > 3 * metrics["base_rate"]


@pytest.mark.parametrize(
    "name",
    ["offer_acceptance_model", "sale_price_model", "trader_segments", "trader_rank"],
)
def test_single_offer_without_training_data_returns_finite_values(spark, land, name):
    data_dir = land(
        nft_offers=[offer(accept_offer_hash="A")], nft_accepts=[accept("A")]
    )
    rows = JOBS[name](spark, data_dir).collect()
    assert rows
    assert all(math.isfinite(value) for row in rows for value in row[1:])


@pytest.mark.parametrize(
    "name", ["exclusion_candidates", "trader_segments", "trader_rank"]
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).isEmpty()
