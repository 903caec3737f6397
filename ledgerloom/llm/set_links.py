"""Verify candidate groups by exact Jaccard similarity, in tasks of bounded size.

A group that fits in one block is compared in a single task. An oversized (``crowded``) group comes
from many true near-duplicates, a chain of revisions or shared boilerplate. Four lossless steps
prune it:

1. Prefix filtering: similar sets share one of their rarest shingles, so members are regrouped by
   those shingles. Members that only share boilerplate are dropped.
2. Members similar to their group's hub (its most typical member) are marked ``anchored``. They are
   already connected and don't need to be compared with each other.
3. Size filtering: the shingles unique to a member put an upper bound, ``reach``, on the size of its
   matches. A member whose bound is below its own size, such as a filled-in template, is marked
   ``remote``. Two remote members are never similar, since each would have to be smaller than the
   other.
4. A sparse group, such as a long chain of revisions that each match only their neighbours, is
   split into overlapping subgroups, one per rare shingle.

The remaining members are compared in tiles (pairs of blocks). No link that could change a connected
component is skipped, and candidate pairs are never materialized as rows.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import Segments, run_start_mask
from ledgerloom.llm.links import group_by_shared_keys, find_local_component_roots
from ledgerloom.operators.joins import lookup
from ledgerloom.storage.scratch import materialize

BLOCK_MEMBERS = 512

_MEMBER_KINDS = ("remote", "loose", "anchored")
_SHINGLES_PER_MEMBER = 1024
_MAX_MATRIX_CELLS = 1 << 22
# A group is only worth splitting if its average member is replicated to more tiles than this.
_TILE_COUNT_THRESHOLD = 8


def blocks_needed(set_size: Column, block_members: int) -> Column:
    """Return an aggregate for a group's block count, weighting large sets as several members."""
    weight = F.greatest(set_size / _SHINGLES_PER_MEMBER, F.lit(1))
    return F.ceil(F.sum(weight) / block_members)


def find_verified_links(
    members: DataFrame, threshold: Fraction, block_members: int
) -> DataFrame:
    """Return ``src``-``dst`` links with the same connectivity as all similar pairs in each group.

    ``members`` has the columns ``node``, ``shingles`` (distinct), ``group`` and ``crowded``
    (whether the group is larger than one block).
    """
    members = materialize(members.withColumn("member", F.monotonically_increasing_id()))
    links = _compare_within_tiles(members.filter("NOT crowded"), ["group"], threshold)
    crowds = members.filter("crowded").select("member", "node", "shingles")
    if crowds.isEmpty():
        return links
    prefixes = materialize(_select_prefix_shingles(crowds, threshold))
    regrouped = materialize(
        _anchor_to_hubs(crowds, _regroup_by_shared_keys(prefixes), threshold)
    )
    hub_links = regrouped.filter("anchored").selectExpr("node AS src", "hub AS dst")
    unresolved = _split_sparse_groups(
        materialize(_filter_unresolved_members(regrouped)), prefixes, block_members
    )
    tiles = _tiles(crowds, unresolved, block_members)
    return links.union(hub_links).union(
        _compare_within_tiles(tiles, ["group", "low", "high"], threshold)
    )


def _is_similar(shared, size_sum, threshold: Fraction):
    """Test the Jaccard threshold in integer arithmetic, given the overlap and summed set sizes."""
    return shared * threshold.denominator >= (size_sum - shared) * threshold.numerator


def _select_prefix_shingles(crowds: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the prefix ``keys``, ``typicality`` and ``reach`` of each ``member`` that could match.

    Any two similar members share at least one prefix key.
    """
    member_shingles = crowds.select(
        "member",
        F.size("shingles").cast("bigint").alias("size"),
        F.explode("shingles").alias("key"),
    )
    shingle_counts = (
        member_shingles.groupBy("key")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    # A match shares at least `min_overlap` shingles, so skip the `min_overlap - 1` most frequent.
    min_overlap = F.expr(
        f"(size * {threshold.numerator} - 1) div {threshold.denominator} + 1"
    )
    # Solve the Jaccard test for the match's size, assuming it contains every non-unique shingle.
    overlap_factor = threshold.numerator + threshold.denominator
    max_match_size = F.expr(
        f"size(keys) * {overlap_factor}L div {threshold.numerator} - size"
    )
    return (
        lookup(member_shingles, shingle_counts, ["key"], "inner")
        .groupBy("member", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "key")))["key"].alias(
                "keys"
            ),
            (F.sum("holders") / F.col("size")).alias("typicality"),
        )
        .filter(F.size("keys") >= min_overlap)
        .withColumn("reach", max_match_size)
        .withColumn(
            "keys", F.slice("keys", 1, (F.size("keys") - min_overlap + 1).cast("int"))
        )
    )


def _regroup_by_shared_keys(prefixes: DataFrame) -> DataFrame:
    """Assign a new ``group`` to each member that shares a prefix key with another."""
    groups = group_by_shared_keys(
        prefixes.selectExpr("member AS node", "explode(keys) AS key")
    )
    return groups.withColumnRenamed("node", "member").join(
        prefixes.drop("size", "keys"), "member"
    )


def _anchor_to_hubs(
    crowds: DataFrame, groups: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return members with their ``group``, its ``hub`` node and ``anchored`` (matches the hub)."""
    most_typical = F.max(F.struct("typicality", "member"))["member"].alias("member")
    hubs = (
        groups.groupBy("group")
        .agg(most_typical)
        .join(crowds, "member")
        .selectExpr("group", "node AS hub", "shingles AS hub_shingles")
    )
    overlap = F.size(F.array_intersect("shingles", "hub_shingles")).cast("bigint")
    matches_hub = _is_similar(
        overlap, F.size("shingles") + F.size("hub_shingles"), threshold
    )
    size = F.size("shingles").alias("size")
    return lookup(crowds.join(groups, "member"), hubs, ["group"], "inner").select(
        "group", "member", "node", size, "reach", "hub", matches_hub.alias("anchored")
    )


def _filter_unresolved_members(members: DataFrame) -> DataFrame:
    """Keep members whose ``size`` and ``reach`` still allow a new link, and add their ``kind``."""
    bounds = members.groupBy("group").agg(
        F.expr("min(size) FILTER (WHERE reach >= size) AS smallest_partner"),
        F.expr("max(reach) FILTER (WHERE NOT anchored) AS largest_wanted"),
    )
    kind_sql = "CASE WHEN anchored THEN 'anchored' WHEN reach < size THEN 'remote' ELSE 'loose' END"
    return (
        lookup(members, bounds, ["group"], "inner")
        .filter("if(anchored, size <= largest_wanted, reach >= smallest_partner)")
        .selectExpr("group", "member", "size", f"{kind_sql} AS kind")
    )


def _plan_block_layout(
    members: DataFrame, by: list[str], block_members: int
) -> DataFrame:
    """Count each group's ``blocks``, ``members`` and ``copies`` (rows after replication to tiles).

    Blocks are numbered in the order remote, loose, anchored. Only loose blocks are compared with
    blocks of the same kind. Groups with identical members have the same ``roster`` fingerprint.
    """
    copies_sql = (
        "remote * (blocks - first_loose) + loose * blocks + anchored * first_anchored"
    )
    return (
        members.groupBy(*by, "kind")
        .agg(
            blocks_needed(F.col("size"), block_members).alias("blocks"),
            F.expr("count(*) AS members"),
            F.expr("min(member) AS lowest"),
            F.expr("bit_xor(xxhash64(member)) AS digest"),
        )
        .groupBy(*by)
        .agg(
            F.expr("sum(if(kind = 'remote', blocks, 0)) AS first_loose"),
            F.expr("sum(if(kind = 'anchored', 0, blocks)) AS first_anchored"),
            F.expr("sum(blocks) AS blocks"),
            F.expr("sum(members) AS members"),
            F.expr(
                "struct(min(lowest) AS lowest, bit_xor(digest) AS digest) AS roster"
            ),
            *[
                F.expr(f"sum(if(kind = '{kind}', members, 0)) AS {kind}")
                for kind in _MEMBER_KINDS
            ],
        )
        .withColumn("copies", F.expr(copies_sql))
    )


def _split_sparse_groups(
    members: DataFrame, prefixes: DataFrame, block_members: int
) -> DataFrame:
    """Split a group into one subgroup per prefix key when that reduces total replication.

    This makes the cost of a revision chain linear in its length instead of quadratic.
    """
    group_layouts = _plan_block_layout(members, ["group"], block_members)
    costly_groups = group_layouts.filter(
        f"copies > {_TILE_COUNT_THRESHOLD} * members"
    ).selectExpr("group", "copies AS whole")
    if costly_groups.isEmpty():
        return members
    member_keys = (
        lookup(members, costly_groups, ["group"], "semi")
        .join(prefixes.select("member", "keys"), "member")
        .select(*members.columns, F.explode("keys").alias("key"))
    )
    subgroups = materialize(
        _plan_block_layout(member_keys, ["group", "key"], block_members)
        .filter("members > 1 AND copies > 0")
        .groupBy("group", "roster", "copies")
        .agg(F.min("key").alias("key"))
    )
    split_costs = subgroups.groupBy("group").agg(F.sum("copies").alias("in_parts"))
    sparse_groups = materialize(
        costly_groups.join(split_costs, "group", "left")
        .filter("zeroifnull(in_parts) < whole")
        .select("group")
    )
    split_keys = lookup(subgroups, sparse_groups, ["group"], "semi").select("key")
    split_members = (
        lookup(member_keys, split_keys, ["key"], "semi")
        .drop("group")
        .withColumnRenamed("key", "group")
    )
    return materialize(
        lookup(members, sparse_groups, ["group"], "anti").unionByName(split_members)
    )


def _tiles(crowds: DataFrame, members: DataFrame, block_members: int) -> DataFrame:
    """Replicate members and their shingles to each block pair (``low``, ``high``) to compare."""
    layouts = _plan_block_layout(members, ["group"], block_members)
    block_assignments = lookup(members, layouts, ["group"], "inner").selectExpr(
        "group",
        "member",
        """CASE kind
            WHEN 'remote' THEN pmod(xxhash64(member), first_loose)
            WHEN 'loose' THEN first_loose + pmod(xxhash64(member), first_anchored - first_loose)
            ELSE first_anchored + pmod(xxhash64(member), blocks - first_anchored)
        END AS own""",
        "if(kind = 'remote', first_loose, 0) AS first_other",
        "if(kind = 'anchored', first_anchored, blocks) - 1 AS last_other",
    )
    return (
        crowds.join(
            materialize(block_assignments.filter("first_other <= last_other")), "member"
        )
        .withColumn("other", F.explode(F.sequence("first_other", "last_other")))
        .withColumns(
            {"low": F.least("own", "other"), "high": F.greatest("own", "other")}
        )
    )


def _compare_within_tiles(
    members: DataFrame, tile_cols: list[str], threshold: Fraction
) -> DataFrame:
    def find_tile_links(table: pa.Table) -> pa.Table:
        sets, values = Segments.unpack(table["shingles"])
        size_sums = sets.sizes[:, None] + sets.sizes
        is_similar = _is_similar(
            _count_pairwise_overlaps(sets, values), size_sums, threshold
        )
        nodes = table["node"].to_numpy()
        roots = nodes[
            find_local_component_roots(*np.nonzero(np.triu(is_similar, 1)), len(nodes))
        ]
        non_root = roots != nodes
        return pa.table({"src": nodes[non_root], "dst": roots[non_root]})

    projected = members.select(*tile_cols, "node", "shingles")
    return projected.groupBy(*tile_cols).applyInArrow(
        find_tile_links, "src bigint, dst bigint"
    )


def _count_pairwise_overlaps(sets: Segments, values: np.ndarray) -> np.ndarray:
    """Return the intersection size of each pair of different sets, using 0/1 matrix products."""
    order = np.argsort(values)
    is_first = run_start_mask(values[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = sets.owners()[order][is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1
    num_columns = int(columns[-1]) + 1 if len(columns) else 0
    chunk_width = max(_MAX_MATRIX_CELLS // len(sets), 1)
    overlaps = np.zeros((len(sets), len(sets)), dtype=np.int64)
    for start in range(0, num_columns, chunk_width):
        entries = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros(
            (len(sets), min(chunk_width, num_columns - start)), dtype=np.float32
        )
        incidence[rows[entries], columns[entries] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
