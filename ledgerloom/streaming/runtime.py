"""Configure, start and await streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.session import run_concurrently
from ledgerloom.settings import SHUFFLE_PARTITIONS
from ledgerloom.sources.inputs import Inputs
from ledgerloom.storage.keyed import KeyedTable, TableSpec
from ledgerloom.storage.warehouse import Warehouse

_POLL_SECONDS = 0.1


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for file streams.

    With an ``interval`` such as ``"30 seconds"``, queries run until stopped. Without one, they
    process all available files and terminate.
    """

    interval: str | None = None
    files_per_batch: int = 10_000


CATCH_UP_TRIGGER = TriggerConfig()


@dataclass(frozen=True)
class StreamingSummary:
    """A streaming DataFrame (``rows``) and its ``foreachBatch`` handler (``apply``).

    ``name`` is the checkpoint name. ``keeps_state`` is true if ``rows`` is a streaming aggregation.
    """

    name: str
    rows: DataFrame
    apply: Callable[[DataFrame, int], None]
    keeps_state: bool = False


class Streams:
    """Shared context for a streaming application's queries: inputs, warehouse and trigger.

    ``export_mark`` identifies the offers export and is committed with any data derived from it. If
    a table's marker doesn't match the current export at startup, the new export is loaded.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        trigger: TriggerConfig,
    ):
        self.spark = spark
        self.inputs = Inputs(spark, data_dir)
        self.warehouse = Warehouse(spark, out_dir, for_lookups=True)
        self.export_mark = {"export": self.inputs.stamp("nft_offers")}
        self._pace = trigger

    def source(self, table: str) -> DataFrame:
        """Read an input table as a stream."""
        return self.inputs.stream(table, self._pace.files_per_batch)

    def has_rows(self, table: str) -> bool:
        """Return whether an input table has rows, so a new stream gets a batch immediately."""
        return not self.inputs.read(table).isEmpty()

    def indexed(
        self, table: str, spec: TableSpec, transform: Callable[[DataFrame], DataFrame]
    ) -> KeyedTable:
        """Return a keyed lookup table built by applying ``transform`` to a static input.

        The table is rebuilt only when the input's files have changed.
        """
        index = self.warehouse.table(spec)
        markers = {"input": self.inputs.stamp(table)}
        with index.lock:
            if not index.has_marks(markers):
                index.reset(transform(self.inputs.read(table)), markers)
        return index

    def run(self, *builders: Callable[["Streams"], StreamingSummary]) -> None:
        """Build the summaries, resume each from its checkpoint, and await termination.

        The first failure stops all queries.
        """
        summaries = run_concurrently(
            self.spark, *[partial(build, self) for build in builders]
        )
        queries: list[StreamingQuery] = []
        try:
            with _default_state_partitions(self.spark):
                queries.extend(
                    self._start(summary) for summary in summaries if summary.keeps_state
                )
            queries.extend(
                self._start(summary) for summary in summaries if not summary.keeps_state
            )
            running = queries
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            for query in queries:
                query.stop()

    def _start(self, summary: StreamingSummary) -> StreamingQuery:
        writer = (
            summary.rows.writeStream.outputMode("update")
            .option(
                "checkpointLocation",
                f"{self.warehouse.root}/checkpoints/{summary.name}",
            )
            .foreachBatch(summary.apply)
        )
        if self._pace.interval:
            return writer.trigger(processingTime=self._pace.interval).start()
        return writer.trigger(availableNow=True).start()


class IdempotentBatchWriter:
    """Makes micro-batch writes idempotent by recording the batch ID in the same commit."""

    def __init__(self, table: KeyedTable, stream_name: str):
        self._table = table
        self._mark = f"last_batch_of_{stream_name}"

    def has_begun(self) -> bool:
        """Return whether this stream has ever written to the table."""
        return self._mark in self._table.manifest().marks

    def is_new(self, batch_id: int) -> bool:
        """Return whether this batch has not yet been committed to the table."""
        return batch_id > self._table.manifest().marks.get(self._mark, -1)

    def marks(self, batch_id: int = -1) -> dict[str, int]:
        """Return the markers to commit with a batch or, by default, with the initial load."""
        return {self._mark: batch_id}


@contextmanager
def _default_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Default to one shuffle partition per core for queries started in this context.

    An explicit setting takes precedence. Every partition of a stateful query writes files in every
    micro-batch, and Spark never coalesces these partitions.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS, None):
        yield
        return
    spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_PARTITIONS)
