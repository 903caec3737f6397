"""Schemas of the input tables."""

# Columns shared by the offer export and the change feed.
OFFER_STATE_COLUMNS = {
    "offer_index": "string",
    "tx_hash": "string",
    "account": "string",
    "nft_token_id": "string",
    "issuer": "string",
    "taxon": "bigint",
    "is_sell_offer": "boolean",
    "amount": "string",
    "currency": "string",
    "amount_issuer": "string",
    "xrp_amount": "string",
    "ledger_date": "string",
    "accept_offer_hash": "string",
    "cancel_offer_hash": "string",
}

# Columns present only in the offer export.
OFFER_DETAIL_COLUMNS = {
    "destination": "string",
    "token_owner": "string",
    "fee": "string",
    "transfer_fee": "bigint",
    "flags": "bigint",
    "ledger_index": "bigint",
    "uri": "string",
    "meta": "string",
    "memos": "string",
}

TABLE_SCHEMAS = {
    "nft_offers": {**OFFER_STATE_COLUMNS, **OFFER_DETAIL_COLUMNS},
    "offer_changes": {
        "change_id": "bigint",
        "op": "string",
        "changed_at": "timestamp",
        **OFFER_STATE_COLUMNS,
        "old_accept_offer_hash": "string",
    },
    "nft_accepts": {
        "accept_hash": "string",
        "account": "string",
        "buy_offer": "string",
        "sell_offer": "string",
        "ledger_date": "bigint",
    },
    "nft_cancels": {
        "cancel_hash": "string",
        "account": "string",
        "ledger_date": "bigint",
    },
    "nft_burns": {
        "burn_hash": "string",
        "nft_token_id": "string",
        "account": "string",
        "ledger_date": "bigint",
    },
    "issuer_sheet": {
        "sheet_row": "bigint",
        "issuer_account": "string",
        "taxon": "bigint",
        "project_name": "string",
        "website_url": "string",
        "twitter_url": "string",
    },
    "token_dumps": {
        "page_id": "bigint",
        "hour_key": "string",
        "issuer": "string",
        "nfts": (
            "array<struct<nft_token_id:string,issuer:string,token_owner:string,taxon:bigint,"
            "token_sequence:bigint,transfer_fee:bigint,flags:bigint,uri:string>>"
        ),
    },
    "collection_snapshots": {
        "line_id": "bigint",
        "hour_key": "string",
        "issuer": "string",
        "project_name": "string",
        "website": "string",
        "twitter": "string",
        "pricexrp": "double",
        "floor_price_xrp": "double",
        "mid_price_xrp": "double",
        "max_buy_offer_xrp": "double",
        "market_cap": "double",
        "volume": "bigint",
        "supply": "bigint",
        "circulation": "bigint",
        "holder_count": "bigint",
        "tokens_held": "bigint",
    },
    "price_objects": {"object_key": "string", "body": "string"},
    "social_posts": {
        "post_id": "bigint",
        "user_id": "bigint",
        "user_name": "string",
        "profile_image_url": "string",
        "created_at": "string",
        "post_text": "string",
        "public_metrics": "struct<retweet_count:bigint,reply_count:bigint,like_count:bigint>",
        "fetched_at": "timestamp",
    },
    "api_responses": {
        "response_id": "bigint",
        "endpoint": "string",
        "request_key": "string",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    "id_lists": {"listed_id": "string", "list_name": "string"},
}
