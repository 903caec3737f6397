"""Streaming updates of token burn flags."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.streaming.runtime import (
    CATCH_UP_TRIGGER,
    StreamingSummary,
    TriggerConfig,
    Streams,
)
from ledgerloom.summaries.burns import (
    get_burn_flags,
    ensure_summaries,
    update_burn_flags,
    get_latest_burns,
)
from ledgerloom.summaries.tables import TOKEN_BURNS


def live_burn_flags(streams: Streams) -> StreamingSummary:
    """Flag burned tokens in all stored summaries. The state store holds each token's last burn."""
    warehouse = streams.warehouse

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        update_burn_flags(warehouse, warehouse.table(TOKEN_BURNS).put(batch_df))

    burns = get_latest_burns(streams.source("nft_burns"))
    return StreamingSummary("burn_flags", burns, process_batch, keeps_state=True)


def burn_flag_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Flag tokens in the stored price and volume summaries as their burns arrive."""
    streams = Streams(spark, data_dir, out_dir, pace)
    ensure_summaries(streams.warehouse, streams.inputs)
    streams.run(live_burn_flags)
    return get_burn_flags(streams.warehouse, streams.inputs.read("nft_offers"))
