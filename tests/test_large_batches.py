"""Tests for the shuffle cost of large key batches when no table is small enough to broadcast.

All hashes are synthetic test data.
"""

from functools import partial
from hashlib import sha256
from itertools import takewhile

import pytest
from pyspark.sql import functions as F

from ledgerloom.catalog import JOBS
from ledgerloom.operators.hashes import pack_hashes, unpack_hashes
from ledgerloom.operators.joins import split_by_bloom_filter
from ledgerloom.settings import MAX_SCAN_BYTES, BLOOM_FILTER_BLOCKS
from ledgerloom.storage.keyed import TOMBSTONE_COLUMN, TableSpec
from ledgerloom.storage.warehouse import Warehouse
from ledgerloom.summaries.tables import TOKEN_KEY, TOKEN_PRICES, TOKEN_SALES
from tests.building import accept, burn, change, create_df, offer, sheet_row
from tests.comparing import assert_same_rows

SPEC = TableSpec("things", ["k"], {"k": "string", "a": "bigint"}, lookups=[["a"]])
TOKENS, OFFERS = 1000, 40_000
OFFER_HASHES_TOTAL_BYTES = 64 * OFFERS


@pytest.fixture(autouse=True)
def all_tables_large(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1, MAX_SCAN_BYTES: 0})


@pytest.fixture
def table(spark, out_dir):
    return Warehouse(spark, out_dir, for_lookups=True).table(SPEC)


@pytest.fixture
def busy_dir(land):
    """Write many asks of 9 per token; one is updated to 7 and an accept references another."""
    offers = [
        offer(
            f"T{n % TOKENS}",
            tx_hash=sha256_hex(n),
            offer_index=sha256_hex(-n),
            xrp_amount="9",
        )
        for n in range(OFFERS)
    ]
    return land(
        nft_offers=offers,
        offer_changes=[change(n + 1, offers[n], xrp_amount="7") for n in range(TOKENS)],
        nft_accepts=[
            accept(f"A{n}", sell_offer=sha256_hex(-n))
            for n in range(TOKENS, 2 * TOKENS)
        ],
        nft_burns=[burn("T0")],
        issuer_sheet=[sheet_row(1, "rA")],
    )


def sha256_hex(number: int) -> str:
    return sha256(str(number).encode()).hexdigest()


def measure_shuffle_bytes(spark, job):
    """Run a job and return its result and the shuffle write bytes from Spark's task metrics."""
    context = spark.sparkContext._jsc.sc()

    def get_stage_metrics():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stage_list = context.statusStore().stageList(
            None, False, False, no_quantiles, None
        )
        newest_first = (stage_list.apply(index) for index in range(stage_list.size()))
        return ((stage.stageId(), stage.shuffleWriteBytes()) for stage in newest_first)

    last_stage_id, _ = next(get_stage_metrics(), (-1, 0))
    result = job()
    return result, sum(
        size
        for _, size in takewhile(lambda s: s[0] > last_stage_id, get_stage_metrics())
    )


@pytest.mark.parametrize(("blocks", "most_in_vain"), [(1, 9000), (1000, 20)])
def test_bloom_filter_split_preserves_rows_without_false_negatives(
    spark, configure, blocks, most_in_vain
):
    configure({BLOOM_FILTER_BLOCKS: blocks})
    df = spark.range(10_000).selectExpr("nullif(id DIV 2, 0) AS k", "id")
    keys_df = spark.range(500).selectExpr("int(nullif(id, 0)) AS k")
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()]
        for split_df in split_by_bloom_filter(df, keys_df, ["k"])
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(10_000))
    assert set(range(1000)) <= set(candidate_ids)
    assert len(candidate_ids) <= 1000 + most_in_vain


def test_table_with_lookups_stores_each_row_once_without_shuffle(spark, table):
    df = spark.range(1000).selectExpr("string(id) AS k", "id % 7 AS a")
    _, shuffle_bytes = measure_shuffle_bytes(spark, lambda: table.reset(df))
    assert shuffle_bytes == 0
    assert spark.read.parquet(*table.folders()).filter("k IS NOT NULL").count() == 1000


@pytest.mark.parametrize("wanted", [3, 1500])
def test_saturated_bloom_filter_does_not_return_stale_rows(
    spark, configure, table, wanted
):
    configure({BLOOM_FILTER_BLOCKS: 12})
    table.reset(spark.range(3000).selectExpr("string(id) AS k", "id AS a"))
    table.put(spark.range(0, 3000, 2).selectExpr("string(id) AS k", "2999 - id AS a"))
    table.put(
        spark.range(0, 3000, 3).selectExpr(
            "string(id) AS k", f"true AS {TOMBSTONE_COLUMN}"
        )
    )
    current_rows = {(str(n), n if n % 2 else 2999 - n) for n in range(3000) if n % 3}
    keys_df = spark.range(wanted).selectExpr("string(id) AS k", "id AS a")
    for index, column in enumerate(["k", "a"]):
        expected = {row for row in current_rows if int(row[index]) < wanted}
        assert_same_rows(table.rows_for(keys_df, [column]).collect(), expected)
        assert (
            expected
            <= set(table.rows_near(keys_df, [column]).collect())
            <= current_rows
        )


def test_lookup_finds_key_after_many_duplicates_of_another_key(spark, table):
    table.reset(spark.range(5).selectExpr("string(id) AS k", "id AS a"))
    keys_df = spark.range(0, 20_001, 1, 1).selectExpr("string(id DIV 20000) AS k")
    assert_same_rows(table.rows_for(keys_df).collect(), [("0", 0), ("1", 1)])


def test_migrates_legacy_table_with_one_copy_per_lookup(spark, warehouse):
    df = spark.range(4).selectExpr("string(id) AS k", "id AS a")
    copies_df = df.selectExpr(
        "*", "posexplode(array(hash(k), hash(a))) AS (lookup, slot)"
    )
    sharded_df = copies_df.withColumn("shard", F.pmod("slot", 2))
    warehouse.dataset(SPEC.name).replace(
        sharded_df, ["shard"], {"shards": 2, "bytes": 1000}
    )
    warehouse.table(SPEC).update(df.filter("a = 1").withColumn("a", F.lit(2)), ["a"])
    table = Warehouse(spark, warehouse.root, for_lookups=True).table(SPEC)
    assert_same_rows(table.read().collect(), [("0", 0), ("1", 2), ("2", 2), ("3", 3)])
    assert_same_rows(
        table.rows_for(df.filter("a = 2"), ["a"]).collect(), [("1", 2), ("2", 2)]
    )


def test_refreshing_all_summaries_does_not_shuffle_the_export(spark, busy_dir):
    job = JOBS["ledger_summaries_stream"]
    rows, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: job(spark, busy_dir).collect()
    )
    assert_same_rows(rows, [(f"T{n}", 7.0, 0, 1, n == 0) for n in range(TOKENS)])
    assert shuffle_bytes < OFFER_HASHES_TOTAL_BYTES


def test_hourly_publish_from_live_tables_does_not_shuffle_the_export(spark, busy_dir):
    job = JOBS["live_market_run"]
    rows, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: job(spark, busy_dir).collect()
    )
    assert rows == [("rA", 7.0, 0.0, 0.0, 0)]
    assert shuffle_bytes < OFFER_HASHES_TOTAL_BYTES


def test_large_backlog_is_processed_without_token_lookups(spark, land, warehouse):
    offers = [
        offer(
            f"T{n // 2}",
            9,
            tx_hash=sha256_hex(n).upper(),
            offer_index=sha256_hex(-n).upper(),
        )
        for n in range(10_000)
    ]
    data_dir = land(
        nft_offers=offers,
        offer_changes=[
            change(n, row, xrp_amount="7") for n, row in enumerate(offers[::2])
        ],
        nft_accepts=[
            accept(row["tx_hash"], sell_offer=row["offer_index"])
            for row in offers[1::2]
        ],
        nft_burns=[burn("T0")],
        issuer_sheet=[sheet_row(1, "rA")],
    )
    run = partial(JOBS["live_market_run"], spark, data_dir, warehouse.root)
    rows, shuffle_bytes = measure_shuffle_bytes(spark, lambda: run().collect())
    assert rows == [("rA", 7.0, 0.0, 0.0, 0)]
    burn_hashes = {f"T{n}": None if n else "B" for n in range(len(offers) // 2)}
    for spec, metric, value in (
        (TOKEN_PRICES, "floor_price", 7.0),
        (TOKEN_SALES, "sale_count", 1),
    ):
        stored_df = (
            warehouse.table(spec).read().select(*TOKEN_KEY, metric, "burn_offer_hash")
        )
        assert_same_rows(
            stored_df.collect(),
            [(token, value, burn_hash) for token, burn_hash in burn_hashes.items()],
        )
    assert shuffle_bytes < 10 * 64 * len(offers)


def test_bulk_update_preserves_unchanged_values(spark, land, warehouse):
    run = partial(JOBS["ledger_summaries_stream"], summaries=["prices", "burns"])
    accepted = offer("taken", 3)
    moved = offer("left", 4)
    new_offer = offer("new", 6, issuer="rB")
    land(nft_offers=[offer("still", 1), offer("burned", 2), accepted, moved])
    run(
        spark,
        land(offer_changes=[change(5, new_offer)], nft_burns=[burn("burned")]),
        warehouse.root,
    )
    changes = [
        change(4, new_offer, xrp_amount="5", issuer="rC"),
        change(6, accepted, accept_offer_hash="A"),
        change(7, moved, nft_token_id="entered"),
    ]
    run(spark, land(offer_changes=changes), warehouse.root)
    prices_table = warehouse.table(TOKEN_PRICES)
    assert_same_rows(
        prices_table.read()
        .select(*TOKEN_KEY, "issuer", "floor_price", "burn_offer_hash")
        .collect(),
        [
            ("still", "rA", 1.0, None),
            ("burned", "rA", 2.0, "B"),
            ("taken", "rA", None, None),
            ("left", "rA", None, None),
            ("entered", "rA", 4.0, None),
            ("new", "rC", 6.0, None),
        ],
    )
    assert not prices_table.manifest().patches


def test_pack_hashes_halves_hash_size_and_round_trips_without_collisions(spark):
    hex_hash = "41" * 32
    inputs = [
        hex_hash,
        "A" * 32,
        "AB" * 32,
        "ab" * 32,
        "G" * 64,
        "é" * 32,
        hex_hash[1:],
        "\0",
        "",
        None,
    ]
    df = create_df(
        spark, "tx_hash string, n int", [(text, n) for n, text in enumerate(inputs)]
    )
    packed_df = pack_hashes(df).repartition(2)
    packed_values = [row.tx_hash for row in packed_df.orderBy("n").collect()]
    assert packed_values[0] == bytes.fromhex(hex_hash) and len(
        set(packed_values)
    ) == len(inputs)
    assert [
        row.tx_hash for row in unpack_hashes(packed_df).orderBy("n").collect()
    ] == inputs


def test_merging_changes_does_not_shuffle_unchanged_offers(spark, busy_dir):
    job = JOBS["offers_merge_changes"]
    rows, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: job(spark, busy_dir).collect()
    )
    updated = [(sha256_hex(n), "7", "updated") for n in range(TOKENS)]
    unchanged = [(sha256_hex(n), "9", "kept") for n in range(TOKENS, OFFERS)]
    merged = [(row.tx_hash, row.xrp_amount, row.outcome) for row in rows]
    assert sorted(merged) == sorted(updated + unchanged)
    assert shuffle_bytes < OFFER_HASHES_TOTAL_BYTES
