"""Tests for table maintenance jobs: data preservation, data quality reports and idempotency."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.catalog import JOBS
from ledgerloom.offers.conversion import native_amount_fill, offer_amount_conversion
from ledgerloom.offers.currencies import CURRENCIES, currency_price_refresh
from ledgerloom.offers.validation import offers_typed_load
from ledgerloom.ownership.activity import (
    CURRENT_OWNERS,
    OWNER_ACTIVITY,
    current_owner_catchup,
    owner_activity_catchup,
)
from ledgerloom.settings import INPUT_PATH
from ledgerloom.sources.inputs import Inputs, SchemaError
from ledgerloom.statements import build_statement
from ledgerloom.summaries.burns import burn_flag_backfill
from ledgerloom.summaries.prices import token_price_backfill
from ledgerloom.summaries.tables import TOKEN_PRICES, TOKEN_VOLUMES
from ledgerloom.summaries.volumes import token_volume_backfill
from tests.building import (
    LEDGER_NOW,
    NOW,
    accept,
    burn,
    change,
    read_json_records,
    offer,
    response,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows


def ticker_response(key, price, **overrides):
    return response("ticker", key, {"pairs": [{"price_mid": price}]}, **overrides)


@pytest.mark.parametrize(
    ("name", "spec"),
    [
        ("token_price_backfill", TOKEN_PRICES),
        ("token_volume_backfill", TOKEN_VOLUMES),
        ("price_summary_upsert", TOKEN_PRICES),
        ("burn_flag_backfill", TOKEN_VOLUMES),
        ("currency_price_refresh", CURRENCIES),
        ("current_owner_catchup", CURRENT_OWNERS),
    ],
)
def test_job_is_idempotent(spark, messy_dir, warehouse, name, spec):
    JOBS[name](spark, messy_dir, warehouse.root)
    first_run_rows = warehouse.table(spec).read().collect()
    JOBS[name](spark, messy_dir, warehouse.root)
    assert first_run_rows
    assert_same_rows(warehouse.table(spec).read().collect(), first_run_rows)


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("native_amount_fill", "xrp_amount"),
        ("offer_amount_conversion", "xrp_amount"),
        ("offer_index_repair", "offer_index"),
    ],
)
def test_repair_fills_only_target_column_nulls_idempotently(
    spark, messy_dir, warehouse, name, column
):
    exported_df = Inputs(spark, messy_dir).read("nft_offers")
    JOBS[name](spark, messy_dir, warehouse.root)
    stored_df = warehouse.dataset("offers").read()
    assert stored_df.columns == exported_df.columns
    assert_same_rows(
        stored_df.drop(column).collect(), exported_df.drop(column).collect()
    )
    assert {row[column] for row in exported_df.exceptAll(stored_df).collect()} == {None}

    JOBS[name](spark, messy_dir, warehouse.root)
    assert_same_rows(warehouse.dataset("offers").read().collect(), stored_df.collect())


@pytest.mark.parametrize(
    "name",
    [
        "price_summary_upsert",
        "burn_flag_backfill",
        "currency_price_refresh",
        "current_owner_catchup",
        "offer_details_load",
        "project_price_run",
    ],
)
def test_interrupted_job_is_safe_to_retry(
    spark, messy_dir, out_dir, despite_stops, name
):
    result_df = despite_stops(lambda: JOBS[name](spark, messy_dir, out_dir))
    assert_matches_sql(result_df, build_statement(name), messy_dir)


def test_conversions_are_cumulative_and_report_missing_quotes(spark, land, warehouse):
    usd_fields = {"xrp_amount": None, "currency": "USD"}
    data_dir = land(
        nft_offers=[
            offer("native", 7, xrp_amount=None),
            offer("quoted", 1.5, **usd_fields, amount_issuer="rX"),
            offer("absurd", "1e80", **usd_fields, amount_issuer="rX"),
            offer("unquoted", 1.5, **usd_fields, amount_issuer="rY"),
        ],
        api_responses=[
            ticker_response("USD.rX", 2),
            ticker_response("USD.rY", 3),
            ticker_response("USD.rY", 4, status=502),
        ],
    )
    native_amount_fill(spark, data_dir, warehouse.root)
    offer_amount_conversion(spark, data_dir, warehouse.root)

    amounts = dict(
        warehouse.dataset("offers")
        .read()
        .select("nft_token_id", "xrp_amount")
        .collect()
    )
    assert float(amounts.pop("absurd")) == pytest.approx(2e86)
    assert amounts == {"native": "7", "quoted": "3000000.000000", "unquoted": None}
    findings = read_json_records(warehouse.findings("pairs_without_quote"))
    assert [pair["request_key"] for pair in findings] == ["USD.rY"]


def test_downstream_jobs_can_read_maintained_offers(spark, configure, land, warehouse):
    data_dir = land(nft_offers=[offer(drops=7, xrp_amount=None)])
    native_amount_fill(spark, data_dir, warehouse.root)
    configure({INPUT_PATH.format(table="nft_offers"): warehouse.dataset("offers").path})
    assert token_price_backfill(spark, data_dir).first().floor_price == 7


def test_merge_preserves_columns_missing_from_change_feed(spark, land, warehouse):
    existing_offer = offer("known", memos="AB")
    data_dir = land(
        nft_offers=[existing_offer, existing_offer],
        offer_changes=[
            change(2, existing_offer, xrp_amount=None),
            change(1, offer("new", 5)),
        ],
    )
    for _ in range(2):
        JOBS["offers_merge_changes"](spark, data_dir, warehouse.root)
        stored_df = (
            warehouse.dataset("offers")
            .read()
            .select("nft_token_id", "xrp_amount", "memos")
        )
        assert_same_rows(
            stored_df.collect(), [("known", None, "AB"), ("new", "5", None)]
        )


def test_invalid_offers_are_quarantined_with_raw_values(spark, land, warehouse):
    data_dir = land(nft_offers=[offer(drops="15e-1"), offer(xrp_amount="NaN")])
    offers_typed_load(spark, data_dir, warehouse.root)
    typed_df = (
        warehouse.dataset("typed_offers").read().select("xrp_amount", "created_at")
    )
    assert typed_df.collect() == [(Decimal("1.5"), NOW - 1000)]
    quarantined_df = (
        warehouse.dataset("quarantined_offers").read().select("xrp_amount", "problem")
    )
    assert quarantined_df.collect() == [("NaN", "bad_xrp_amount")]


def test_export_with_missing_column_raises_schema_error(spark, messy_dir, tmp_path):
    offers_df = Inputs(spark, messy_dir).read("nft_offers")
    offers_df.drop("xrp_amount").write.parquet(str(tmp_path / "nft_offers.parquet"))
    with pytest.raises(SchemaError, match="lacks the columns xrp_amount"):
        offers_typed_load(spark, str(tmp_path))


def test_summary_and_burn_flag_backfills_preserve_each_others_columns(
    spark, land, warehouse
):
    data_dir = land(
        nft_offers=[offer(drops=9), offer(drops=2.5, accept_offer_hash="A")],
        nft_burns=[burn("T")],
    )
    burn_flag_backfill(spark, data_dir, warehouse.root)
    land(nft_offers=[offer(drops=4, taxon=2), offer(drops=2.5, accept_offer_hash="A")])
    token_price_backfill(spark, data_dir, warehouse.root)
    token_volume_backfill(spark, data_dir, warehouse.root)

    prices_df = (
        warehouse.table(TOKEN_PRICES).read().select("floor_price", "burn_offer_hash")
    )
    volumes_df = (
        warehouse.table(TOKEN_VOLUMES).read().select("volume", "burn_offer_hash")
    )
    assert prices_df.collect() + volumes_df.collect() == [(4, "B"), (5, "B")]
    [conflict] = read_json_records(warehouse.findings("disputed_token_prices"))
    assert (conflict["nft_token_id"], conflict["taxon"], conflict["other_taxon"]) == (
        "T",
        1,
        2,
    )
    assert read_json_records(warehouse.findings("disputed_token_volumes")) == []


def test_currency_refresh_updates_price_and_preserves_issuer(spark, land, warehouse):
    data_dir = land(nft_offers=[offer(currency="USD", amount_issuer="rX")])
    currency_price_refresh(spark, data_dir, warehouse.root)
    assert [
        row["currency"]
        for row in read_json_records(warehouse.findings("failed_quotes"))
    ] == ["USD"]

    older_offer = offer(currency="USD", amount_issuer="rY", ledger_date="1")
    land(nft_offers=[older_offer], api_responses=[ticker_response("USD.rX", 0.00005)])
    refreshed_df = currency_price_refresh(
        spark, data_dir, warehouse.root, "2024-01-31-01"
    )
    assert refreshed_df.collect() == [
        ("USD", "rX", "USD", Decimal("0.0001"), NOW + 3600)
    ]
    assert read_json_records(warehouse.findings("failed_quotes")) == []


def test_catchup_repairs_missing_activity_rows_and_wrong_timestamps(
    spark, messy_dir, warehouse
):
    expected_df = owner_activity_catchup(spark, messy_dir)
    corrupted_df = expected_df.filter("owner_address < 'bo'").withColumn(
        "activity_time", F.lit(0)
    )
    warehouse.table(OWNER_ACTIVITY).reset(corrupted_df)
    repaired_rows = owner_activity_catchup(spark, messy_dir, warehouse.root).collect()
    assert_same_rows(repaired_rows, expected_df.collect())

    logged_hashes = {row.accept_offer_tx_hash for row in repaired_rows}
    accept_hashes = {
        row.accept_hash
        for row in Inputs(spark, messy_dir).read("nft_accepts").collect()
    }
    findings = read_json_records(warehouse.findings("accepts_without_offer"))
    assert sorted(row["accept_hash"] for row in findings) == sorted(
        accept_hashes - logged_hashes
    )


def test_replaying_older_accepts_preserves_latest_owner(spark, tmp_path, warehouse):
    for buyer, date in (("newer", LEDGER_NOW), ("older", LEDGER_NOW - 1)):
        data_dir = write_tables(
            tmp_path / buyer,
            nft_offers=[offer(accept_offer_hash=buyer)],
            nft_accepts=[accept(buyer, buyer, date)],
        )
        owners_df = current_owner_catchup(spark, data_dir, warehouse.root)
        assert owners_df.collect() == [("T", "newer", NOW, "newer")]

    activity_ids_df = warehouse.table(CURRENT_OWNERS).read().select("activity_id")
    activity_df = (
        warehouse.table(OWNER_ACTIVITY).read().join(activity_ids_df, "activity_id")
    )
    assert activity_df.select("owner_address", "action").collect() == [
        ("newer", "Acquired")
    ]
