"""Exact top-k set similarity using a blocked sparse matrix product.

A self-join on members would produce a row for every pair of sets that share one, and a single
member may belong to a third of all sets. Instead, the sets are hash-partitioned into blocks. Each
pair of blocks forms a *tile*, which counts intersections in a matrix and emits only each set's top
matches within that tile.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.joins import lookup
from ledgerloom.operators.picks import top_per_key
from ledgerloom.storage.scratch import materialize

BLOCK_SETS = 1024

# Inputs with a few very large sets get smaller blocks, giving more tiles rather than larger ones.
_MEMBERS_PER_TILE = 250_000
_MAX_CELLS_PER_BATCH = 1 << 21


def find_most_similar_sets(
    memberships: DataFrame, k: int, sets_per_block: int = BLOCK_SETS
) -> DataFrame:
    """Find the ``k`` most similar sets for each set, given (``name``, ``member``) rows.

    Returns ``name``, a 1-based ``rank``, the matching set as ``partner``, the number of ``shared``
    members and the Jaccard ``similarity``. Ties are broken by ascending ``partner``. Disjoint sets
    never match. Duplicate rows and rows with nulls are ignored. ``sets_per_block`` only affects
    performance, not the result.
    """
    memberships = materialize(memberships.select("name", "member").dropna().distinct())
    set_sizes = memberships.groupBy("name").agg(F.count("*").alias("size"))
    num_sets, num_memberships = set_sizes.agg(
        F.count("*"), F.zeroifnull(F.sum("size"))
    ).first()
    num_blocks = max(
        math.ceil(num_sets / sets_per_block),
        math.isqrt(num_memberships // _MEMBERS_PER_TILE) + 1,
    )
    slot = F.row_number().over(Window.partitionBy("block").orderBy("name")) - 1
    blocked_sets = set_sizes.withColumn("block", F.pmod(F.xxhash64("name"), num_blocks))
    set_index = materialize(blocked_sets.withColumn("slot", slot))
    tile_width = set_index.agg(F.zeroifnull(F.max("slot")) + 1).first()[0]

    candidates = _top_matches_per_tile(_tiles(memberships, set_index), k, tile_width)
    set_names = set_index.selectExpr("block", "slot", "name")
    partner_names = set_names.toDF("other_block", "other_slot", "partner")
    named_candidates = lookup(candidates, set_names, ["block", "slot"], "inner")
    named_candidates = lookup(
        named_candidates, partner_names, ["other_block", "other_slot"], "inner"
    )
    top_matches = top_per_key(
        named_candidates, ["name"], [F.desc("similarity"), "partner"], k, "rank"
    )
    return top_matches.select("name", "rank", "partner", "shared", "similarity")


def _tiles(memberships: DataFrame, set_index: DataFrame) -> DataFrame:
    """Count the ``members`` that belong to exactly ``sets`` in one block and ``others`` in another.

    Members that belong to the same sets within a tile are aggregated into one row, so a very large
    set doesn't become a hot key.
    """
    shared_members = (
        memberships.groupBy("member").count().filter("count > 1").select("member")
    )
    posting_lists = (
        lookup(
            lookup(memberships, shared_members, ["member"], "semi"),
            set_index,
            ["name"],
            "inner",
        )
        .groupBy("member", "block")
        .agg(F.sort_array(F.collect_list(F.struct("slot", "size"))).alias("sets"))
    )
    return (
        lookup(
            posting_lists,
            posting_lists.toDF("member", "other_block", "others"),
            ["member"],
            "inner",
        )
        .filter("block <> other_block OR size(sets) > 1")
        .groupBy("block", "other_block", "sets", "others")
        .agg(F.count("*").alias("members"))
    )


def _top_matches_per_tile(tiles: DataFrame, k: int, tile_width: int) -> DataFrame:
    """Return the top ``k`` ``other_slot`` matches per ``slot``, reading each tile in batches."""

    # Nested functions are pickled by value, so executors don't need this package installed.
    def unpack_posting_lists(
        posting_lists: pa.ListArray, sizes_out: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        slots, set_sizes = (
            field.to_numpy() for field in posting_lists.flatten().flatten()
        )
        sizes_out[slots] = set_sizes
        lengths = posting_lists.value_lengths().to_numpy().astype(np.int64)
        return slots, np.cumsum(lengths) - lengths, lengths

    def find_top_matches(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        overlaps = np.zeros((tile_width, tile_width), dtype=np.int64)
        sizes, other_sizes = np.zeros((2, tile_width), dtype=np.int64)
        for batch in batches:
            slots, starts, lengths = unpack_posting_lists(batch["sets"], sizes)
            other_slots, other_starts, other_lengths = unpack_posting_lists(
                batch["others"], other_sizes
            )
            cell_offsets = np.append(0, np.cumsum(lengths * other_lengths))
            for first_cell in range(0, cell_offsets[-1], _MAX_CELLS_PER_BATCH):
                cells = np.arange(
                    first_cell, min(first_cell + _MAX_CELLS_PER_BATCH, cell_offsets[-1])
                )
                row = np.searchsorted(cell_offsets, cells, side="right") - 1
                pos, other_pos = np.divmod(
                    cells - cell_offsets[row], other_lengths[row]
                )
                matrix_indices = (
                    slots[starts[row] + pos],
                    other_slots[other_starts[row] + other_pos],
                )
                np.add.at(overlaps, matrix_indices, batch["members"].to_numpy()[row])

        block, other_block = key
        if block == other_block:
            np.fill_diagonal(overlaps, 0)
        slot, other_slot = np.nonzero(overlaps)
        intersection = overlaps[slot, other_slot]
        similarity = intersection / (
            sizes[slot] + other_sizes[other_slot] - intersection
        )
        is_top_k = np.arange(len(slot)) - np.searchsorted(slot, slot) < k
        top_indices = np.lexsort((other_slot, -similarity, slot))[is_top_k]
        yield pa.record_batch(
            {
                "block": pa.repeat(block, len(top_indices)),
                "slot": slot[top_indices].astype(np.int32),
                "other_block": pa.repeat(other_block, len(top_indices)),
                "other_slot": other_slot[top_indices].astype(np.int32),
                "shared": intersection[top_indices],
                "similarity": similarity[top_indices],
            }
        )

    index_fields = "block bigint, slot int, other_block bigint, other_slot int"
    schema = f"{index_fields}, shared bigint, similarity double"
    return tiles.groupBy("block", "other_block").applyInArrow(find_top_matches, schema)
