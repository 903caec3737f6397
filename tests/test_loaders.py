"""Tests for loading API responses and manually maintained files. Malformed bodies are synthetic."""

import json

import pytest

from ledgerloom.loaders.addresses import ADDRESS_DETAILS, address_details_load
from ledgerloom.loaders.issuer_sheet import load_issuer_sheet
from ledgerloom.loaders.offer_books import offer_book_load, offer_details_load
from ledgerloom.loaders.transactions import (
    TX_RESULTS,
    combine_transactions,
    index_transactions,
)
from ledgerloom.sources.delimited import read_id_column, read_issuer_sheet
from ledgerloom.sources.inputs import SchemaError
from tests.building import read_json_records, listed, response, sheet_row
from tests.comparing import assert_same_rows

SHEET_HEADER = "Sheet_Row,Issuer_Account,Taxon,Project_Name,Website_URL,Twitter_URL"


@pytest.fixture
def text_file(tmp_path):
    def write(text):
        (tmp_path / "list.txt").write_bytes(text.encode())
        return str(tmp_path / "list.txt")

    return write


def read_reported_problems(warehouse, report_name, key_column="request_key"):
    return {
        (row[key_column], row["problem"])
        for row in read_json_records(warehouse.findings(report_name))
    }


def book(*offer_ids):
    return {
        "data": {
            "offers": [{"sell": [{"OfferID": offer_id} for offer_id in offer_ids]}]
        }
    }


def transaction(tx_hash, **result):
    return response("tx", tx_hash, {"result": result})


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_issuer_sheet_load_preserves_raw_values_and_reports_issues(
    spark, text_file, warehouse, line_end
):
    lines = [
        SHEET_HEADER,
        '1,rA,4294967295," Two, ""big""\nlines ",,https://social.example/Ann',
        "2,rA,,again,,https://social.example/Ann/",
        '3,"",,,,bare',
        "4,rB ,0,,,",
    ]
    sheet_df = load_issuer_sheet(spark, text_file(line_end.join(lines)), warehouse.root)
    assert_same_rows(
        sheet_df.drop("website_url", "twitter_url").collect(),
        [
            (1, "rA", 2**32 - 1, ' Two, "big"\nlines ', "Ann", True),
            (2, "rA", None, "again", None, False),
            (3, None, None, None, "bare", False),
            (4, "rB ", 0, None, None, True),
        ],
    )
    issues = dict(read_reported_problems(warehouse, "sheet_slips", "sheet_row"))
    assert issues == {2: "repeated", 3: "blank", 4: "padded"}


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (
            SHEET_HEADER.replace("Taxon", "Series") + "\n1,rA,1,,,",
            "header does not conform",
        ),
        (SHEET_HEADER + "\n1,rA,one,,,", "MALFORMED_RECORD"),
    ],
)
def test_read_issuer_sheet_rejects_invalid_header_or_taxon(
    spark, text_file, text, complaint
):
    with pytest.raises(Exception, match=complaint):
        read_issuer_sheet(spark, text_file(text)).collect()


def test_read_id_column_raises_on_missing_column(spark, text_file):
    with pytest.raises(SchemaError, match="no column HASH"):
        read_id_column(spark, text_file("ID\nH1\n"), "HASH", ",")


def test_offer_book_load_reports_unusable_pages_and_writes_valid_ones(
    spark, land, warehouse
):
    pages = [
        response("project_offers", "rA/1", book("I1")),
        response("project_offers", "rA/2", book("I2"), status=429),
        response("project_offers", "rA/3", '{"data": {"off'),
    ]
    data_dir = land(api_responses=pages, issuer_sheet=[sheet_row(1, "rA")])
    offer_book_load(spark, data_dir, warehouse.root)
    assert [
        row["offer_id"] for row in read_json_records(warehouse.export("book_offers"))
    ] == ["I1"]
    unusable_pages = read_reported_problems(warehouse, "unusable_book_pages")
    assert unusable_pages == {("rA/2", "failed"), ("rA/3", "unreadable")}


def test_stored_offer_document_is_never_overwritten(spark, land, warehouse):
    late_response = response("offer_detail", "I1", {"copy": "landed late"})
    data_dir = land(
        issuer_sheet=[sheet_row(1, "rA")],
        api_responses=[
            response("project_offers", "rA/1", book("I1", "I2")),
            response("offer_detail", "I1", {"copy": "stored"}),
        ],
    )
    first_run_df = offer_details_load(spark, data_dir, warehouse.root).select(
        "offer_id", "to_fetch"
    )
    assert dict(first_run_df.collect()) == {"I1": False, "I2": True}

    land(api_responses=[late_response, response("offer_detail", "I2", {"copy": "new"})])
    assert (
        offer_details_load(spark, data_dir, warehouse.root).filter("to_fetch").isEmpty()
    )
    exported = read_json_records(warehouse.export("offer_documents"))
    assert sorted(row["details"]["copy"] for row in exported) == ["new", "stored"]


def test_failed_transactions_are_loaded_on_a_later_run(
    spark, land, text_file, warehouse
):
    hashes_path = text_file("NOTE\tHASH\na\tH1\nb\tH1\nc\tH2\nd\tH3\n")
    result = {"Account": "ann", "NFTokenID": "T", "date": "not a number"}
    data_dir = land(
        api_responses=[transaction("H1", **result), response("tx", "H2", None, 504)]
    )

    combined_df = combine_transactions(spark, data_dir, hashes_path, warehouse.root)
    rows = combined_df.orderBy("tx_hash").collect()
    assert [row.state for row in rows] == ["dumped", "dumped", "failed", "pending"]
    assert rows[0][2:6] == ("ann", "T", None, None)
    assert json.loads(rows[0].result_json) == result

    land(
        api_responses=[
            transaction("H1", Account="bo"),
            transaction("H2", error="txnNotFound"),
        ]
    )
    combine_transactions(spark, data_dir, hashes_path, warehouse.root)
    assert_same_rows(
        warehouse.table(TX_RESULTS)
        .read()
        .select("tx_hash", "state", "account", "error")
        .collect(),
        [("H1", "dumped", "ann", None), ("H2", "dumped", None, "txnNotFound")],
    )
    assert len(read_json_records(warehouse.export("transactions"))) == 4


def test_transaction_index_inserts_only_missing_hashes(
    spark, land, text_file, warehouse
):
    hashes_path = text_file("hash\nH1\nH2\nH2\n")
    data_dir = land(
        api_responses=[
            transaction("H1", NFTokenID="T", meta={"offer_id": "I1"}),
            transaction("H2", NFTokenID="U"),
            transaction("unlisted", NFTokenID="V", meta={}),
        ]
    )
    index_df = index_transactions(spark, data_dir, hashes_path, warehouse.root)
    assert index_df.collect() == [("H1", "I1", "T")]
    assert read_reported_problems(warehouse, "unusable_transactions") == {
        ("H2", "incomplete")
    }

    land(
        api_responses=[transaction(key, NFTokenID="U", meta={}) for key in ("H1", "H2")]
    )
    index_df = index_transactions(spark, data_dir, hashes_path, warehouse.root)
    assert_same_rows(index_df.collect(), [("H1", "I1", "T"), ("H2", None, "U")])


def test_addresses_are_loaded_once(spark, land, warehouse):
    keys = "xAddress inception initial_balance genesis service username verified_domain ledger_info"
    required_fields = dict.fromkeys(keys.split())
    data_dir = land(
        id_lists=listed("addresses", "new", "old", "partial")
        + listed("loaded_addresses", "old"),
        api_responses=[
            response("address", "new", {**required_fields, "address": "new"}),
            response("address", "old", {**required_fields, "address": "old"}),
            response("address", "partial", {"address": "partial"}),
        ],
    )
    assert address_details_load(spark, data_dir, warehouse.root).collect() == [
        ("new", *[None] * 8)
    ]
    assert address_details_load(spark, data_dir, warehouse.root).isEmpty()
    assert warehouse.table(ADDRESS_DETAILS).read().count() == 1
    assert read_reported_problems(warehouse, "unusable_addresses") == {
        ("partial", "incomplete")
    }
    exported = read_json_records(warehouse.export("loaded_addresses"))
    assert sorted(row["address"] for row in exported) == ["new", "old"]
