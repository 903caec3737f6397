"""Paginated trading activity and holdings for each account, newest first."""

import base64
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.offers import is_accepted
from ledgerloom.operators.ordered import OrderedGroups
from ledgerloom.ownership.activity import build_activity_rows
from ledgerloom.ownership.transfers import get_latest_transfers, build_transfers
from ledgerloom.sources.inputs import Inputs
from ledgerloom.storage.datasets import LookupDataset
from ledgerloom.storage.warehouse import Warehouse

PAGE_SIZE = 10

# Response item key -> stored column name.
_ACTIVITY_ITEM_FIELDS = {
    "account": "account",
    "token_id": "nft_token_id",
    "action": "action",
    "timestamp": "activity_time",
}
_HOLDING_ITEM_FIELDS = {"token_id": "nft_token_id", "acquired_at": "acquired_at"}


def write_activity_pages(
    warehouse: Warehouse, activity: DataFrame, account_groups: OrderedGroups
) -> DataFrame:
    """Store and return all pages of every account's distinct acquisitions and sales."""
    select_exprs = (
        "owner_address AS account",
        "nft_token_id",
        "action",
        "activity_time",
    )
    sort_order = [F.desc("activity_time"), "nft_token_id", "action"]
    items = activity.selectExpr(*select_exprs).distinct()
    return _get_activity_dataset(warehouse).store_numbered(
        items, account_groups, sort_order, _page_number()
    )


def write_holdings_pages(
    warehouse: Warehouse, owners: DataFrame, account_groups: OrderedGroups
) -> DataFrame:
    """Store and return all pages of every account's holdings (tokens it was the last to buy)."""
    holdings = owners.selectExpr(
        "owner_address AS account", "nft_token_id", "acquired_at"
    )
    sort_order = [F.desc("acquired_at"), "nft_token_id"]
    return _get_holdings_dataset(warehouse).store_numbered(
        holdings, account_groups, sort_order, _page_number()
    )


def account_activity_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store every account's acquisitions and sales for lookup by account."""
    accepts, offers = map(Inputs(spark, data_dir).read, ("nft_accepts", "nft_offers"))
    activity = build_activity_rows(build_transfers(accepts, offers))
    return write_activity_pages(
        Warehouse(spark, out_dir), activity, _build_account_groups(accepts, offers)
    )


def account_holdings_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store every account's tokens and their acquisition times for lookup by account."""
    accepts, offers = map(Inputs(spark, data_dir).read, ("nft_accepts", "nft_offers"))
    owners = get_latest_transfers(build_transfers(accepts, offers)).withColumnsRenamed(
        {"buyer": "owner_address", "time": "acquired_at"}
    )
    return write_holdings_pages(
        Warehouse(spark, out_dir), owners, _build_account_groups(accepts, offers)
    )


def find_activity_page(
    spark: SparkSession, out_dir: str, account: str, page: int = 1
) -> str:
    """Return a page of an account's activity as a base64 JSON array, empty past the last page."""
    return _encode_page_body(
        _get_activity_dataset(Warehouse(spark, out_dir)),
        account,
        page,
        _ACTIVITY_ITEM_FIELDS,
    )


def find_holdings_page(
    spark: SparkSession, out_dir: str, account: str, page: int = 1
) -> str:
    """Return a page of an account's holdings as a base64 JSON array, empty past the last page."""
    return _encode_page_body(
        _get_holdings_dataset(Warehouse(spark, out_dir)),
        account,
        page,
        _HOLDING_ITEM_FIELDS,
    )


def _build_account_groups(accepts: DataFrame, offers: DataFrame) -> OrderedGroups:
    makers = offers.filter(is_accepted()).select("account")
    return OrderedGroups(makers.unionByName(accepts.select("account")), ["account"])


def _page_number() -> Column:
    return F.expr(f"(seq - 1) DIV {PAGE_SIZE} + 1 AS page")


def _encode_page_body(
    dataset: LookupDataset, account: str, page: int, item_fields: dict[str, str]
) -> str:
    if page < 1:
        raise ValueError(f"pages count from 1, so there is no page {page}")
    rows = (
        dataset.find(account)
        .filter(F.col("page") == page)
        .orderBy("seq")
        .take(PAGE_SIZE)
    )
    items = [{key: row[column] for key, column in item_fields.items()} for row in rows]
    return base64.b64encode(json.dumps(items).encode()).decode()


def _get_activity_dataset(warehouse: Warehouse) -> LookupDataset:
    return warehouse.lookup("account_activity", "account")


def _get_holdings_dataset(warehouse: Warehouse) -> LookupDataset:
    return warehouse.lookup("account_holdings", "account")
