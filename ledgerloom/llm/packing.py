"""Pack tokenised documents into fixed-length training sequences with few splits.

Each document is split into full-length pieces and one remainder. A cutting-stock problem is solved
over the histogram of piece lengths, and the pieces of each length are assigned by rank to that
length's slots in the chosen patterns. Only the histogram and the patterns, both bounded by the
sequence length, are held on the driver; the token ids are shuffled once.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import Segments
from ledgerloom.llm.batches import Columns, map_partition_batches
from ledgerloom.llm.cutting_stock import CuttingPlan, plan_sequences
from ledgerloom.llm.tokenising import Encoder
from ledgerloom.storage.scratch import materialize

ID_BYTES = 4
# Capped because the linear program has one row per length and stores a dense inverse.
MAX_SEQUENCE_TOKENS = 8192

_TOKENS_PER_SLICE = 1 << 18
_BATCH_BYTES = 1 << 22
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"
)
_PLACEMENT_COLUMNS = ("length", "first_rank", "end_rank", "base", "abreast")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_tokens: int = 1024,
    end_id: int = 0,
    max_padding: float = 0.02,
) -> DataFrame:
    """Append ``end_id`` to each tokenised document and assign every token to exactly one sequence.

    Returns one row per piece: ``doc_id``, ``start`` in the document, ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``. Sequence ids
    and offsets are contiguous from 0. A pattern whose padding fraction would exceed
    ``max_padding`` isn't used: its pieces are concatenated and split at sequence boundaries
    instead. Only the last sequence can therefore exceed that limit.

    A null or empty text produces just the end id. Rows with a duplicate or null id are each packed.
    Other columns are ignored, and empty input returns no pieces.
    """
    if not 0 < sequence_tokens <= MAX_SEQUENCE_TOKENS:
        raise ValueError(f"a sequence holds 1 to {MAX_SEQUENCE_TOKENS} tokens")
    pieces = materialize(
        _tokenise_and_split(docs, tokenizer_path, sequence_tokens, end_id)
    )
    histogram = pieces.groupBy("length").count().toArrow().sort_by("length")
    lengths, demand = (column.to_numpy() for column in histogram.columns)
    plan = plan_sequences(lengths, demand, sequence_tokens)

    spark = docs.sparkSession
    placements = spark.createDataFrame(
        _build_placements(plan, lengths, sequence_tokens, max_padding)
    )
    relative_rank = "(rank - first_rank)"
    position = f"base + ({relative_rank} div abreast) * {sequence_tokens} + ({relative_rank} % abreast) * length"
    placed_pieces = (
        _rank_within_length(pieces, spark.createDataFrame(histogram))
        .join(F.broadcast(placements), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumn("position", F.expr(position))
    )
    return _split_at_sequence_ends(placed_pieces, sequence_tokens)


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate ``pack_documents`` pieces into ``sequence_id``, ``ids`` and ``boundaries`` rows.

    A sequence is padded to ``sequence_tokens`` unless its length ``n_tokens`` is a power of two.
    ``boundaries`` holds the start offset of each piece, for building attention masks.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded = F.rpad(
        ids, sequence_tokens * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
        F.col("pieces.offset").alias("boundaries"),
    )


def _tokenise_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    encoder = Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))

    def split_into_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            texts, ids = encoder.encode(batch["text"])
            ids = np.insert(ids.astype("<u4", copy=False), texts.bounds[1:], end_id)
            doc_pieces = Segments(texts.sizes // capacity + 1)
            starts = doc_pieces.places() * capacity
            doc_tokens = doc_pieces.spread(texts.sizes + 1)
            pieces = Segments(np.minimum(doc_tokens - starts, capacity))
            buffers = [None, pa.py_buffer(pieces.bounds * ID_BYTES), pa.py_buffer(ids)]
            yield {
                "doc_id": batch["doc_id"].take(doc_pieces.owners()),
                "start": starts,
                "length": pieces.sizes,
                "ids": pa.Array.from_buffers(pa.large_binary(), len(pieces), buffers),
                "doc_tokens": doc_tokens,
            }

    pieces = map_partition_batches(
        docs, split_into_pieces, _PIECES_SCHEMA, "doc_id", batch_bytes=_BATCH_BYTES
    )
    return pieces.withColumn("piece_id", F.monotonically_increasing_id())


def _rank_within_length(pieces: DataFrame, histogram: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0, salting common lengths into slices to avoid skew."""
    num_slices = F.ceil(F.col("count") * F.col("length") / _TOKENS_PER_SLICE)
    salted = pieces.join(F.broadcast(histogram), "length").withColumn(
        "slice", F.pmod(F.xxhash64("piece_id"), num_slices)
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("slice"))
    slice_offsets = (
        salted.groupBy("length", "slice")
        .count()
        .select("length", "slice", (running_count - F.col("count")).alias("earlier"))
    )
    slice_window = Window.partitionBy("length", "slice").orderBy("piece_id")
    return (
        salted.withColumn("place", F.row_number().over(slice_window))
        .join(slice_offsets, ["length", "slice"])
        .withColumn("rank", F.col("earlier") + F.col("place") - 1)
    )


def _build_placements(
    plan: CuttingPlan, lengths: np.ndarray, capacity: int, max_padding: float
) -> pa.Table:
    """Map the rank ranges of each length to global token positions across all sequences.

    Starting at ``base``, pieces are placed in contiguous groups of ``abreast``, one sequence apart.
    """
    exceeds_padding = capacity - plan.patterns @ lengths > max_padding * capacity
    next_rank = np.zeros(len(lengths), dtype=np.int64)
    rows, position = [], 0
    for pattern_idx in np.argsort(exceeds_padding, kind="stable"):
        pattern = plan.patterns[pattern_idx]
        num_uses = plan.uses[pattern_idx]
        start = position
        for length_idx in np.flatnonzero(pattern)[::-1]:
            length = lengths[length_idx]
            num_pieces = pattern[length_idx] * num_uses
            group_size = (
                num_pieces if exceeds_padding[pattern_idx] else pattern[length_idx]
            )
            rank = next_rank[length_idx]
            rows.append((length, rank, rank + num_pieces, position, group_size))
            next_rank[length_idx] += num_pieces
            position += group_size * length
        if not exceeds_padding[pattern_idx]:
            position = start + num_uses * capacity
    columns = np.array(rows, dtype=np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T
    return pa.table(dict(zip(_PLACEMENT_COLUMNS, columns)))


def _split_at_sequence_ends(placed_pieces: DataFrame, capacity: int) -> DataFrame:
    head_length = f"least(length, {capacity} - position % {capacity})"
    parts = placed_pieces.selectExpr(
        "*",
        f"stack(2, 0L, {head_length}, {head_length}, length - {head_length}) AS (skip, take)",
    )
    return parts.filter("take > 0").selectExpr(
        "doc_id",
        "start + skip AS start",
        "take AS length",
        f"substring(ids, skip * {ID_BYTES} + 1, take * {ID_BYTES}) AS ids",
        "doc_tokens",
        f"(position + skip) div {capacity} AS sequence_id",
        f"(position + skip) % {capacity} AS offset",
    )
