"""Streaming traded volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import null_to_zero
from ledgerloom.streaming.runtime import (
    CATCH_UP_TRIGGER,
    StreamingSummary,
    TriggerConfig,
    Streams,
)
from ledgerloom.summaries.burns import with_burn_flags
from ledgerloom.summaries.tables import (
    LAST_ADDED_BATCH,
    TOKEN_KEY,
    TOKEN_VOLUMES,
    VOLUME_ADDITIONS,
    build_backfill_marker,
)
from ledgerloom.summaries.volumes import (
    sum_volumes_by_token,
    store_volumes,
    token_volumes,
    filter_volume_additions,
)


def live_token_volumes(streams: Streams) -> StreamingSummary:
    """Backfill volumes from the export and build the stream that adds newly accepted offers.

    An update adds volume when it changes the accept hash from null to non-null. Replacing or
    clearing a hash has no effect, but setting it again adds the amount again. If changes are
    pending on the first run, the export and the first micro-batch are aggregated in one pass.
    """
    warehouse = streams.warehouse
    volumes_table = warehouse.table(TOKEN_VOLUMES)
    additions_table = warehouse.table(VOLUME_ADDITIONS)
    markers = streams.export_mark | build_backfill_marker(streams.inputs)
    exported_offers = streams.inputs.read("nft_offers")
    with volumes_table.lock:
        if volumes_table.is_blank() and additions_table.is_blank():
            needs_refresh = not streams.has_rows("offer_changes")
        else:
            needs_refresh = not volumes_table.has_marks(streams.export_mark)
        if needs_refresh:
            initial_volumes = with_burn_flags(
                warehouse, token_volumes(exported_offers), exported_offers
            )
            store_volumes(warehouse, markers, initial_volumes)

    def process_batch(accepted_offers: DataFrame, batch_id: int) -> None:
        batch_marker = {LAST_ADDED_BATCH: batch_id}
        with additions_table.putting(
            additions_table.missing(accepted_offers).distinct(), batch_marker
        ) as change, volumes_table.lock:
            additions = change.written.withColumn("additions", F.lit(1))
            if volumes_table.is_blank():
                partial_volumes = token_volumes(exported_offers).unionByName(
                    additions, allowMissingColumns=True
                )
                initial_volumes = with_burn_flags(
                    warehouse, sum_volumes_by_token(partial_volumes)
                )
                store_volumes(warehouse, markers | batch_marker, initial_volumes)
            elif not volumes_table.has_marks(batch_marker):
                totals = sum_volumes_by_token(volumes_table.beside_stored(additions))
                volumes_table.put(
                    with_burn_flags(warehouse, totals, additions), batch_marker
                )

    return StreamingSummary(
        "token_volumes",
        filter_volume_additions(streams.source("offer_changes")),
        process_batch,
    )


def token_volume_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Add each newly accepted offer to its token's stored volume. Unparseable amounts count as 0."""
    streams = Streams(spark, data_dir, out_dir, pace)
    streams.run(live_token_volumes)
    metric_columns = [
        null_to_zero(name).alias(name) for name in ("volume", "additions")
    ]
    return (
        streams.warehouse.table(TOKEN_VOLUMES)
        .read()
        .select(*TOKEN_KEY, "issuer", "taxon", *metric_columns)
    )
