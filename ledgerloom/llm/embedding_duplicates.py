"""Near-duplicate embeddings, by product quantisation and an exact rerank.

Every distinct vector is a member of one inverted list and a query to that list and its close
neighbours. The lists are searched without the full vectors: table look-ups compare the members'
codes with the queries at a byte per component. Only a vector that this shortlists is sent whole,
and only to the lists where it has a partner. There the exact cosine decides.

A list is worked on in tiles of bounded size. A tile reports for each vector a count and one link,
never the pairs, so a dense cluster costs arithmetic but no rows.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from ledgerloom.llm.arrays import Segments
from ledgerloom.llm.links import broadcast_if_small, find_local_component_roots
from ledgerloom.llm.quantisation import Quantiser, quantise_to_int8
from ledgerloom.operators.graphs import connected_components
from ledgerloom.operators.joins import lookup
from ledgerloom.storage.scratch import materialize

BLOCK_ROWS = 1536
MAX_INDEXES = 4

_FINGERPRINT_COLUMNS = ["first_hash", "second_hash"]
_INVERTED_LIST_KEY = ["length", "list"]
_ROLE_EXPRS = [
    *_INVERTED_LIST_KEY,
    "node",
    "list = home AS is_member",
    "true AS is_query",
]
# Covers the rounding of the single-precision tables.
_SIMILARITY_TOLERANCE = 2e-3


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.95,
    sample_rows: int = 100_000,
    safety: float = 4.0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``) whose cosine is ``threshold`` or more.

    The index is fitted on at most ``sample_rows`` vectors and has at most an eighth as many lists;
    raise it with the table. Every row is indexed. A link is missed only if neither vector probes
    the other's list, which a larger ``safety`` makes rarer and an infinite one impossible.

    Vectors are compared with those of their own length. The commonest length gets an index, and
    so do others that fill a block, up to ``MAX_INDEXES``. Any other length is searched exactly.

    Returns for each row ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the
    lowest id reachable) and ``kept``. Other columns are ignored. A vector that is null, empty, zero
    or has a null or non-finite component is linked with nothing. Rows with a repeated or null id
    count like any other, but a null id never names a component that has a real one. An empty table
    gives no rows.
    """
    rows = _prepare_vectors(vectors)
    usable = rows.filter(F.isnotnull("vector"))
    quantisers = _fit_quantisers(usable, threshold, sample_rows, safety, block_rows)
    copies = usable.groupBy(*_FINGERPRINT_COLUMNS, "vector").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("lowest_id")
    )
    numbered = copies.selectExpr(
        "*", "size(vector) AS length", "monotonically_increasing_id() AS node"
    )
    distinct = materialize(_build_index(numbered, quantisers))
    shortlist = materialize(
        _find_candidates(distinct, quantisers, threshold, block_rows)
    )
    found = materialize(_rerank(distinct, shortlist, threshold, block_rows))
    degrees = found.groupBy("node").agg(F.sum("links").alias("links"))
    edges = (
        found.filter("node <> leader")
        .selectExpr("node AS src", "leader AS dst")
        .distinct()
    )
    nodes = (
        distinct.join(degrees, "node", "left")
        .join(connected_components(edges), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    names = nodes.groupBy("component").agg(F.min("lowest_id").alias("component_id"))
    verdicts = lookup(nodes, names, ["component"], "inner").selectExpr(
        *_FINGERPRINT_COLUMNS,
        "component_id",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )
    component = F.coalesce("component_id", "vec_id")
    return lookup(rows, verdicts, _FINGERPRINT_COLUMNS).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def estimate_link_recall(
    vectors: DataFrame, found: DataFrame, threshold: float = 0.95, query_every: int = 20
) -> float:
    """The share of true links that ``embedding_duplicates`` has ``found``, or 1 if there are none.

    Rows whose id is divisible by ``query_every`` are compared with all rows by brute force, in
    blocks. Ids are taken to be unique.
    """

    def count(tile: pa.Table) -> pa.Table:
        members, queries = _split_members_and_queries(tile)
        if not (members and queries):
            return pa.table({"links": [0]})
        close = (
            _cosine_similarities(
                _to_scaled_matrix(members["vector"]),
                _to_scaled_matrix(queries["vector"]),
            )
            >= threshold
        )
        return pa.table(
            {"links": [int((close & _different_node_mask(members, queries)).sum())]}
        )

    is_query = F.col("vec_id") % query_every == 0
    rows = _prepare_vectors(vectors).filter(F.isnotnull("vector"))
    rows = rows.selectExpr(
        "vec_id", "vec_id AS node", "vector", "size(vector) AS length"
    )
    rows = rows.withColumns(
        {"list": F.lit(0), "is_member": F.lit(True), "is_query": is_query}
    )
    counts = _tiles(rows, BLOCK_ROWS).applyInArrow(count, "links bigint")
    true_links = counts.agg(F.sum("links")).first()[0]
    found_links = found.filter(is_query).agg(F.sum("n_links")).first()[0]
    return found_links / true_links if true_links else 1.0


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Each row's ``vector`` and its fingerprint, or nulls where it has no direction."""
    is_single = dict(vectors.select("embedding").dtypes) == {
        "embedding": "array<float>"
    }
    given = F.col("embedding").cast("array<float>" if is_single else "array<double>")
    # NaN counts as the greatest number.
    largest = F.greatest(F.array_max(given), -F.array_min(given))
    is_usable = (largest > 0) & (largest < math.inf) & ~F.exists(given, F.isnull)
    rows = vectors.select(
        F.col("vec_id").cast("bigint"), F.when(is_usable, given).alias("vector")
    )
    hashes = [
        f"if(vector IS NULL, NULL, xxhash64('{n}', vector)) AS {n}"
        for n in _FINGERPRINT_COLUMNS
    ]
    return rows.selectExpr("*", *hashes)


def _fit_quantisers(
    rows: DataFrame, threshold: float, sample_rows: int, safety: float, block_rows: int
) -> dict[int, Quantiser]:
    """A quantiser for each length that is worth one, from a sample of its distinct vectors."""
    census = rows.groupBy(F.size("vector").alias("length")).agg(
        F.approx_count_distinct("first_hash").alias("total")
    )
    quantisers = {}
    for length, total in census.orderBy(F.desc("total"), "length").take(MAX_INDEXES):
        if quantisers and total <= block_rows:
            break
        lists = max(min(2 * math.isqrt(total), min(total, sample_rows) // 8), 1)
        wanted = min(sample_rows, Quantiser.rows_to_fit(lists))
        is_drawn = F.col("first_hash") / 2.0**64 + 0.5 <= (1.25 * wanted + 64) / total
        thinned = rows.filter((F.size("vector") == length) & is_drawn).select(
            "first_hash", "vector"
        )
        sample = (
            thinned.distinct().orderBy("first_hash").limit(wanted).toArrow()["vector"]
        )
        quantisers[length] = Quantiser.fit(
            _l2_normalise(_to_scaled_matrix(sample)), lists, threshold, safety
        )
    return quantisers


def _build_index(rows: DataFrame, quantisers: dict[int, Quantiser]) -> DataFrame:
    def encode(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
        quantiser = quantisers.get(length) or Quantiser.exhaustive(length)
        units = _l2_normalise(_to_scaled_matrix(batch["vector"]))
        homes, per_vector, probes = quantiser.assign(units)
        codes, errors = quantiser.encode(units, homes)
        rounded, rounding_errors = quantise_to_int8(units)
        added = {
            "home": homes.astype(np.int32),
            "probes": per_vector.pack(probes.astype(np.int32)),
            "codes": [code.tobytes() for code in codes],
            "error": errors,
            "rounded": [row.tobytes() for row in rounded],
            "rounding_error": rounding_errors,
        }
        return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | added)

    def encode_by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length in pc.unique(batch["length"]):
                yield encode(
                    batch.filter(pc.equal(batch["length"], length)), length.as_py()
                )

    as_member = "home int, probes array<int>, codes binary, error float"
    as_query = "rounded binary, rounding_error float"
    return rows.mapInArrow(
        encode_by_length, f"{rows.schema.toDDL()}, {as_member}, {as_query}"
    )


def _find_candidates(
    indexed: DataFrame,
    quantisers: dict[int, Quantiser],
    threshold: float,
    block_rows: int,
) -> DataFrame:
    """Each ``node`` with every ``list`` in which it may have a link."""

    def search(key: tuple, tile: pa.Table) -> pa.Table:
        length, home, _ = (part.as_py() for part in key)
        members, queries = _split_members_and_queries(tile)
        nodes = np.empty(0, dtype=np.int64)
        if members and queries:
            quantiser = quantisers.get(length) or Quantiser.exhaustive(length)
            close = _candidate_mask(members, queries, quantiser, home, threshold)
            nodes = np.union1d(
                members["node"].to_numpy()[close.any(axis=1)],
                queries["node"].to_numpy()[close.any(axis=0)],
            )
        return pa.table(
            {"node": nodes, "list": np.full(len(nodes), home, dtype=np.int32)}
        )

    probing = indexed.withColumn("list", F.explode("probes")).selectExpr(
        *_ROLE_EXPRS,
        "rounded",
        "rounding_error",
        *[f"if(list = home, {name}, NULL) AS {name}" for name in ("codes", "error")],
    )
    return (
        _tiles(probing, block_rows)
        .applyInArrow(search, "node bigint, list int")
        .distinct()
    )


def _rerank(
    indexed: DataFrame, shortlist: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """From each tile, every linked ``node`` with its ``links`` there and a ``leader``."""

    def rerank(tile: pa.Table) -> pa.Table:
        members, queries = _split_members_and_queries(tile)
        if not (members and queries):
            return pa.table(
                dict.fromkeys(["node", "links", "leader"], pa.array([], pa.int64()))
            )
        close = (
            _cosine_similarities(
                _to_scaled_matrix(members["vector"]),
                _to_scaled_matrix(queries["vector"]),
            )
            >= threshold
        )
        return _summarise_links(
            members, queries, close & _canonical_pair_mask(members, queries)
        )

    shortlisted = indexed.join(broadcast_if_small(shortlist), "node").selectExpr(
        *_ROLE_EXPRS,
        "copies",
        "vector",
        "home",
        "if(list = home, probes, NULL) AS probes",
    )
    schema = "node bigint, links bigint, leader bigint"
    return _tiles(shortlisted, block_rows).applyInArrow(rerank, schema)


def _tiles(rows: DataFrame, block_rows: int) -> GroupedData:
    """Group the rows of each list so that each block of members meets each block of queries.

    A row may have both roles, ``is_member`` and ``is_query``. It is sent to a tile only once.
    """
    blocks = rows.groupBy(*_INVERTED_LIST_KEY).agg(
        F.expr(f"ceil(count_if(is_member) / {block_rows}) AS member_blocks"),
        F.expr(f"ceil(count_if(is_query) / {block_rows}) AS query_blocks"),
    )
    # One row per list, and the lists are bounded by the samples and the longest vector.
    dealt = rows.join(
        F.broadcast(blocks.filter("least(member_blocks, query_blocks) > 0")),
        _INVERTED_LIST_KEY,
    )
    as_member = (
        "sequence(member_block * query_blocks, (member_block + 1) * query_blocks - 1)"
    )
    as_query = "sequence(query_block, member_blocks * query_blocks - 1, query_blocks)"
    copied = dealt.selectExpr(
        "*",
        "if(is_member, pmod(xxhash64(node), member_blocks), NULL) AS member_block",
        "if(is_query, pmod(xxhash64(node), query_blocks), NULL) AS query_block",
    ).selectExpr(
        "*",
        f"explode(array_union(nvl({as_member}, array()), nvl({as_query}, array()))) AS tile",
    )
    roles = {
        "is_member": F.expr("tile div query_blocks <=> member_block"),
        "is_query": F.expr("tile % query_blocks <=> query_block"),
    }
    return (
        copied.withColumns(roles)
        .select(*rows.columns, "tile")
        .groupBy(*_INVERTED_LIST_KEY, "tile")
    )


def _split_members_and_queries(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    return tile.filter(tile["is_member"]), tile.filter(tile["is_query"])


def _candidate_mask(
    members: pa.Table,
    queries: pa.Table,
    quantiser: Quantiser,
    home: int,
    threshold: float,
) -> np.ndarray:
    """Members by queries. Each side is off by its known error at most, so no link is lost."""
    rounded = _binary_to_matrix(queries["rounded"], np.int8).astype(np.float32)
    distances = quantiser.distances(
        _l2_normalise(rounded), home, _binary_to_matrix(members["codes"], np.uint8)
    )
    distances -= queries["rounding_error"].to_numpy()
    reach = (
        math.sqrt(2 - 2 * threshold)
        + members["error"].to_numpy()
        + _SIMILARITY_TOLERANCE
    )
    return (distances <= reach[:, None]) & _different_node_mask(members, queries)


def _different_node_mask(members: pa.Table, queries: pa.Table) -> np.ndarray:
    return members["node"].to_numpy()[:, None] != queries["node"].to_numpy()


def _canonical_pair_mask(members: pa.Table, queries: pa.Table) -> np.ndarray:
    """Two vectors that probe each other's lists meet twice; the lower one's query counts."""
    homes, home_of_query = np.unique(queries["home"].to_numpy(), return_inverse=True)
    per_member, probes = Segments.unpack(members["probes"])
    relevant = np.isin(probes, homes)
    probes_back = np.zeros((len(members), len(homes)), dtype=bool)
    probes_back[
        per_member.owners()[relevant], np.searchsorted(homes, probes[relevant])
    ] = True
    is_lower = queries["node"].to_numpy() < members["node"].to_numpy()[:, None]
    return is_lower | ~probes_back[:, home_of_query]


def _summarise_links(
    members: pa.Table, queries: pa.Table, linked: np.ndarray
) -> pa.Table:
    nodes = np.concatenate([members["node"], queries["node"]])
    links = np.concatenate(
        [linked @ queries["copies"].to_numpy(), linked.T @ members["copies"].to_numpy()]
    )
    rows, columns = np.nonzero(linked)
    leaders = nodes[
        find_local_component_roots(rows, columns + len(members), len(nodes))
    ]
    return pa.table({"node": nodes, "links": links, "leader": leaders}).filter(
        links > 0
    )


def _binary_to_matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(
        len(column), -1
    )


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows of doubles, each scaled by a power of two so that no square overflows."""
    rows = Segments.unpack(vectors)[1].astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _l2_normalise(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )
