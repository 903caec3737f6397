"""Apply vectorised functions to a text column in size-bounded batches.

The functions always receive valid, non-null UTF-8: nulls become empty strings. Documents are never
split, so a batch holds at most ``batch_bytes`` plus one document.
"""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.llm.arrays import run_start_mask
from ledgerloom.session import apply_defaults

BATCH_BYTES = 1 << 20

_ARROW_MAX_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]


def sanitised_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def with_computed_columns(
    docs_df: DataFrame,
    compute: Callable[..., Columns],
    schema: str,
    *extra_cols: Column,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``compute(texts, *extra_cols)`` on each batch.

    Existing columns with the same names are replaced. Other columns stay in the JVM, and no
    shuffle is required.
    """
    _configure_arrow_batch_size(docs_df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(*inputs: pa.Array) -> pa.Array:
        results = [
            _to_record_batch(
                compute(*[column[row_slice] for column in inputs]), arrow_schema
            )
            for row_slice in _slices(inputs[0], batch_bytes)
        ]
        _release_memory()
        return pa.concat_arrays([result.to_struct_array() for result in results])

    computed = F.arrow_udf(process_batch, spark_schema)(sanitised_text(), *extra_cols)
    # Wrap the UDF in a generator so that Spark doesn't duplicate it into downstream filters.
    return docs_df.drop(*spark_schema.names).select("*", F.inline(F.array(computed)))


def map_partition_batches(
    docs_df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    *extra_cols: Column | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``compute`` to each partition's record batches of ``text`` and ``extra_cols``."""
    _configure_arrow_batch_size(docs_df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                batch[row_slice] for row_slice in _slices(batch["text"], batch_bytes)
            )
            _release_memory()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in compute(split_batches(batches)):
            yield _to_record_batch(columns, arrow_schema)

    return docs_df.select(sanitised_text(), *extra_cols).mapInArrow(
        process_partition, spark_schema
    )


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Each batch is buffered several times off-heap, in both the JVM and the Python worker.
    """
    apply_defaults(spark)
    if spark.conf.get(_ARROW_MAX_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_MAX_BYTES_KEY, "4m")


def _release_memory() -> None:
    """Return freed memory to the OS, so reused workers don't retain peak Arrow and malloc usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _slices(texts: pa.Array, batch_bytes: int) -> list[slice]:
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        run_start_mask((np.cumsum(sizes) - sizes) // batch_bytes)
    ).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(texts)])]


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )
