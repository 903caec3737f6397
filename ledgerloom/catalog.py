"""Registry of the jobs and point lookups exposed by the CLI, keyed by name."""

from collections.abc import Callable

from ledgerloom.audits.links import ledger_link_audit
from ledgerloom.audits.reconciliation import (
    offer_book_reconciliation,
    owner_reconciliation,
    volume_reconciliation,
)
from ledgerloom.insights.estimates import (
    approx_active_accounts,
    approx_holders,
    approx_sale_quantiles,
    find_active_accounts,
)
from ledgerloom.insights.exclusions import exclusion_candidates
from ledgerloom.insights.offer_models import offer_acceptance_model, sale_price_model
from ledgerloom.insights.segments import trader_segments
from ledgerloom.insights.trade_graph import trader_clusters, trader_rank
from ledgerloom.loaders.addresses import address_details_load
from ledgerloom.loaders.backlog import ids_to_fetch
from ledgerloom.loaders.issuer_sheet import load_issuer_sheet
from ledgerloom.loaders.offer_books import offer_book_load, offer_details_load
from ledgerloom.loaders.transactions import combine_transactions, index_transactions
from ledgerloom.lookups.accounts import (
    account_activity_pages,
    account_holdings_pages,
    find_activity_page,
    find_holdings_page,
)
from ledgerloom.lookups.projects import find_project_page, project_page_lookup
from ledgerloom.lookups.token_history import (
    find_token_history,
    find_token_payload,
    token_history,
    token_history_payload,
)
from ledgerloom.market.archive import snapshot_archive_publish, snapshot_gaps
from ledgerloom.market.collection_table import collection_table_dump
from ledgerloom.market.depth import project_book_depth
from ledgerloom.market.floor_history import project_floor_history
from ledgerloom.market.graphs import (
    issuer_series_change,
    issuer_series_cuts,
    market_change,
    market_graphs,
)
from ledgerloom.market.holders import (
    account_portfolio_value,
    related_collections,
    top_holders,
)
from ledgerloom.market.price_files import dumped_price_files, find_price_files
from ledgerloom.market.prices import (
    find_issuer_price,
    find_project_price,
    issuer_price_dump,
    project_price_dump,
)
from ledgerloom.market.project_graphs import project_day_change, project_floor_graph
from ledgerloom.market.ranking import collection_day_change, collection_rank
from ledgerloom.market.sales import sales_change, sales_graph, sales_total_dump
from ledgerloom.market.snapshots import collection_snapshot_dump
from ledgerloom.market.token_lists import (
    find_issuer_tokens,
    find_token_list,
    issuer_taxon_dump,
    issuer_tokens,
    project_token_listing,
    token_dump_diff,
    token_holdings_dump,
)
from ledgerloom.market.trades import broker_margins, project_daily_candles
from ledgerloom.market.volumes import project_volume_dump, volume_rollup
from ledgerloom.offers.changes import accept_transitions
from ledgerloom.offers.conversion import (
    native_amount_fill,
    offer_amount_conversion,
    sale_value_asof,
    unpriced_pairs,
)
from ledgerloom.offers.currencies import currency_price_refresh
from ledgerloom.offers.repair import offer_index_repair
from ledgerloom.offers.store import offers_merge_changes
from ledgerloom.offers.validation import offers_typed_load
from ledgerloom.ownership.activity import current_owner_catchup, owner_activity_catchup
from ledgerloom.ownership.chains import ownership_spans, round_trip_trades
from ledgerloom.ownership.holder_history import holder_count_history
from ledgerloom.ownership.profits import trader_profit
from ledgerloom.plans.live_run import live_account_pages, live_market_run
from ledgerloom.plans.market_run import hourly_market_run
from ledgerloom.plans.project_run import project_price_run
from ledgerloom.social.attention import collection_social
from ledgerloom.social.graphs import handle_social_rolling, social_change, social_graphs
from ledgerloom.social.posts import last_posts, profile_images, social_posts_dump
from ledgerloom.storage.warehouse import find_superseded_folders
from ledgerloom.streaming.application import ledger_summaries_stream
from ledgerloom.streaming.burns import burn_flag_stream
from ledgerloom.streaming.currencies import currency_registry_stream
from ledgerloom.streaming.ownership import (
    current_owner_stream,
    late_link_activity_stream,
)
from ledgerloom.streaming.prices import issuer_price_stream, price_summary_stream
from ledgerloom.streaming.sales import hourly_sales_stream, token_sales_stream
from ledgerloom.streaming.volumes import token_volume_stream
from ledgerloom.summaries.burns import burn_flag_backfill
from ledgerloom.summaries.overview import token_market_summary
from ledgerloom.summaries.prices import (
    price_summary_upsert,
    token_price_backfill,
    token_price_excluding,
)
from ledgerloom.summaries.rollup import project_summary_rollup
from ledgerloom.summaries.sales import token_sales_backfill
from ledgerloom.summaries.volumes import token_volume_backfill


def _index_by_name(*functions: Callable) -> dict[str, Callable]:
    return {function.__name__: function for function in functions}


JOBS = _index_by_name(
    # Hourly runs
    hourly_market_run,
    project_price_run,
    live_market_run,
    # Market
    snapshot_archive_publish,
    snapshot_gaps,
    collection_table_dump,
    project_floor_history,
    market_graphs,
    market_change,
    issuer_series_change,
    issuer_series_cuts,
    top_holders,
    related_collections,
    account_portfolio_value,
    dumped_price_files,
    issuer_price_dump,
    project_price_dump,
    project_floor_graph,
    project_day_change,
    collection_rank,
    collection_day_change,
    sales_total_dump,
    sales_graph,
    sales_change,
    collection_snapshot_dump,
    token_holdings_dump,
    issuer_taxon_dump,
    issuer_tokens,
    project_token_listing,
    token_dump_diff,
    project_daily_candles,
    broker_margins,
    project_book_depth,
    project_volume_dump,
    volume_rollup,
    # Social
    collection_social,
    social_graphs,
    social_change,
    handle_social_rolling,
    social_posts_dump,
    profile_images,
    last_posts,
    # Token summaries
    burn_flag_backfill,
    token_market_summary,
    token_price_backfill,
    token_price_excluding,
    price_summary_upsert,
    project_summary_rollup,
    token_sales_backfill,
    token_volume_backfill,
    # Offers
    offers_merge_changes,
    accept_transitions,
    native_amount_fill,
    offer_amount_conversion,
    unpriced_pairs,
    sale_value_asof,
    currency_price_refresh,
    offer_index_repair,
    offers_typed_load,
    # Ownership
    owner_activity_catchup,
    current_owner_catchup,
    ownership_spans,
    round_trip_trades,
    trader_profit,
    holder_count_history,
    # Lookups
    account_activity_pages,
    account_holdings_pages,
    token_history,
    token_history_payload,
    live_account_pages,
    project_page_lookup,
    # Loaders
    address_details_load,
    ids_to_fetch,
    load_issuer_sheet,
    offer_book_load,
    offer_details_load,
    combine_transactions,
    index_transactions,
    # Streams
    ledger_summaries_stream,
    burn_flag_stream,
    currency_registry_stream,
    current_owner_stream,
    late_link_activity_stream,
    price_summary_stream,
    issuer_price_stream,
    token_sales_stream,
    hourly_sales_stream,
    token_volume_stream,
    # Audits
    ledger_link_audit,
    owner_reconciliation,
    offer_book_reconciliation,
    volume_reconciliation,
    # Insights
    approx_holders,
    approx_active_accounts,
    approx_sale_quantiles,
    exclusion_candidates,
    offer_acceptance_model,
    sale_price_model,
    trader_segments,
    trader_clusters,
    trader_rank,
)

LOOKUPS = _index_by_name(
    find_price_files,
    find_issuer_price,
    find_project_price,
    find_project_page,
    find_issuer_tokens,
    find_token_list,
    find_activity_page,
    find_holdings_page,
    find_token_history,
    find_token_payload,
    find_active_accounts,
    find_superseded_folders,
)
