"""Per-token event history, ordered newest first."""

import base64

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.offers import is_open, offer_time
from ledgerloom.functions.text import unbroken_base64
from ledgerloom.functions.times import ledger_time
from ledgerloom.operators.joins import lookup, matching
from ledgerloom.operators.ordered import OrderedGroups, sliceable_row_number
from ledgerloom.operators.picks import top_per_key
from ledgerloom.settings import max_group_rows, get_shuffle_partitions
from ledgerloom.sources.inputs import Inputs
from ledgerloom.storage.datasets import LookupDataset
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.warehouse import Warehouse

EVENTS_PER_PART = 10_000

_TOKEN_ID_COLUMN = "nft_token_id"
_LEDGER_TABLES = ("nft_offers", "nft_accepts", "nft_cancels", "nft_burns")
_LINK_KEY = ["hash", "is_accept"]
# Skew detection counts hashes per bucket. Buckets are few enough to shuffle cheaply, and each
# stays small unless it contains a hot key.
_BUCKETS_PER_TASK = 64


def build_offer_events(
    offers: DataFrame,
    accepts: DataFrame,
    cancels: DataFrame,
    has_hash_skew: bool = True,
) -> DataFrame:
    """Return a create event per distinct offer, plus any matching accept and cancel events.

    Duplicates share a hash, so one shuffle per side serves both deduplication and the join.
    With ``has_hash_skew``, each step shuffles separately to distribute hot keys across tasks.
    """
    links = (
        _build_offer_links(offers)
        if has_hash_skew
        else _build_offer_links(offers).repartition(*_LINK_KEY)
    )
    # Unlike distinct(), this deduplication needs no memory beyond the sort the join already does.
    unique_links = top_per_key(links, links.columns, _LINK_KEY, 1, "copy")
    closing_events = (
        _select_closing_events(accepts, "accept_hash", is_accept=True)
        .unionByName(_select_closing_events(cancels, "cancel_hash", is_accept=False))
        .groupBy(*_LINK_KEY)
        .agg(F.collect_set(F.struct("ender", "ended_at")).alias("endings"))
        .select(*_LINK_KEY, F.posexplode("endings").alias("place", "ending"))
        .select(*_LINK_KEY, "place", "ending.*")
    )
    joined = lookup(
        unique_links, closing_events, _LINK_KEY, share_shuffles=not has_hash_skew
    ).withColumns(
        {
            # Emit one create event per offer, even if it has several hashes or closing events.
            "is_first": F.expr(
                "(is_accept OR other_hash IS NULL) AND coalesce(place, 0) = 0"
            ),
            "made_at": offer_time(),
            "ended_by": F.expr("IF(is_accept, 'ACCEPT_OFFER', 'CANCEL_OFFER')"),
        }
    )
    events = joined.selectExpr(
        _TOKEN_ID_COLUMN,
        """stack(2,
            is_first, 'CREATE_OFFER', account, is_sell_offer, made_at,
            place IS NOT NULL, ended_by, ender, NULL, ended_at
        ) AS (is_event, action, account, is_sell_offer, event_time)""",
    )
    return events.filter("is_event").drop("is_event")


def add_burn_events(events: DataFrame, burns: DataFrame, burns_once: bool) -> DataFrame:
    """Add each token's burn events to the output of ``build_offer_events``.

    The lookup service emits events once per (offer, burn) pair: a burn repeats for every offer
    on its token, and a second burn duplicates the offer's events. ``burns_once`` disables this
    fan-out.
    """
    unique_burns = burns.select(
        _TOKEN_ID_COLUMN, "account", ledger_time().alias("event_time")
    ).distinct()
    if burns_once:
        burn_events = matching(unique_burns, events, [_TOKEN_ID_COLUMN]).withColumn(
            "action", F.lit("TOKEN_BURN")
        )
        return events.unionByName(burn_events, allowMissingColumns=True)
    # The downstream row numbering reuses this shuffle and does its own sort, so use a hash join:
    # each task only builds a hash table of its few burns. Neither side is pre-partitioned by
    # token, so Spark can still split a skewed partition.
    burn_lookup = unique_burns.toDF(_TOKEN_ID_COLUMN, "burner", "burned_at").hint(
        "shuffle_hash"
    )
    joined = lookup(events, burn_lookup, [_TOKEN_ID_COLUMN], share_shuffles=True)
    return joined.selectExpr(
        _TOKEN_ID_COLUMN,
        """stack(2,
            action, account, is_sell_offer, event_time,
            'TOKEN_BURN', IF(action = 'CREATE_OFFER', burner, NULL), NULL, burned_at
        ) AS (action, account, is_sell_offer, event_time)""",
    ).filter(F.isnotnull("account"))


def build_token_histories(
    offers: DataFrame,
    accepts: DataFrame,
    cancels: DataFrame,
    burns: DataFrame,
    burns_once: bool = False,
) -> DataFrame:
    """Return the events of every token that has offers, numbered newest first in ``seq``."""
    events, token_groups = _build_events_and_groups(
        offers, accepts, cancels, burns, burns_once
    )
    numbered = token_groups.with_windows(
        events, _newest_first_order(), seq=sliceable_row_number()
    )
    return numbered.select(
        _TOKEN_ID_COLUMN, "seq", "action", "account", "is_sell_offer", "event_time"
    )


def encode_body_parts(
    histories: DataFrame, events_per_part: int = EVENTS_PER_PART
) -> DataFrame:
    """Encode each history as numbered parts of bounded size, to spread hot tokens across tasks.

    Each part holds comma-separated JSON objects, padded with spaces to a multiple of three bytes
    so that the base64-encoded parts can be concatenated without decoding.
    """
    event = F.struct(
        "account", "action", "is_sell_offer", F.col("event_time").alias("date")
    )
    json_options = {"ignoreNullFields": "false"}
    event_json = F.when(
        F.isnotnull("is_sell_offer"), F.to_json(event, json_options)
    ).otherwise(F.to_json(event.dropFields("is_sell_offer"), json_options))
    sorted_events = F.sort_array(
        F.collect_list(F.struct("seq", event_json.alias("json")))
    )
    parts = histories.groupBy(
        _TOKEN_ID_COLUMN, F.expr(f"(seq - 1) DIV {events_per_part} AS part")
    ).agg(
        F.count("*").alias("event_count"),
        F.max("event_time").alias("newest"),
        F.min("event_time").alias("oldest"),
        F.array_join(sorted_events["json"], ",").alias("text"),
    )
    padded_text = F.expr("text || repeat(' ', pmod(-octet_length(text), 3))")
    is_single_part = F.expr(f"part = 0 AND event_count < {events_per_part}")
    return parts.withColumns(
        {"text": unbroken_base64(padded_text), "is_whole": is_single_part}
    )


def concat_body_parts(parts: DataFrame) -> DataFrame:
    """Return one row per token, with its full history in ``body`` as a base64-encoded JSON array.

    Nearly all tokens have a single, partially filled part, which is wrapped without a shuffle.
    """
    open_bracket, comma, close_bracket = map(_encode_delimiter, "[,]")
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "text")))["text"]
    concatenated = (
        parts.filter("NOT is_whole")
        .groupBy(_TOKEN_ID_COLUMN)
        .agg(
            F.sum("event_count").alias("event_count"),
            F.max("newest").alias("newest"),
            F.min("oldest").alias("oldest"),
            F.array_join(sorted_parts, comma).alias("text"),
        )
    )
    bodies = concatenated.union(parts.filter("is_whole").select(*concatenated.columns))
    return bodies.withColumn(
        "body", F.concat(F.lit(open_bracket), "text", F.lit(close_bracket))
    ).drop("text")


def token_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    burns_once: bool = False,
) -> DataFrame:
    """Store every token's offers, accepts, cancels and burns for lookup by token.

    A burn is repeated for each offer on its token, unless ``burns_once`` is set.
    """
    offers, accepts, cancels, burns = map(Inputs(spark, data_dir).read, _LEDGER_TABLES)
    events, token_groups = _build_events_and_groups(
        offers, accepts, cancels, burns, burns_once
    )
    return _get_histories_dataset(spark, out_dir).store_numbered(
        events, token_groups, _newest_first_order()
    )


def token_history_payload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each token's history as the response body of the lookup service."""
    histories = build_token_histories(
        *map(Inputs(spark, data_dir).read, _LEDGER_TABLES)
    )
    event_offset = F.col("part") * EVENTS_PER_PART
    return concat_body_parts(
        _get_bodies_dataset(spark, out_dir).store(
            encode_body_parts(histories), event_offset
        )
    )


def find_token_history(spark: SparkSession, out_dir: str, token: str) -> DataFrame:
    """Return a token's stored history, newest first, or no rows if the token is unknown."""
    return _get_histories_dataset(spark, out_dir).find(token).orderBy("seq")


def find_token_payload(spark: SparkSession, out_dir: str, token: str) -> DataFrame:
    """Return a token's stored response body, or no rows if the token is unknown."""
    return concat_body_parts(_get_bodies_dataset(spark, out_dir).find(token))


def _newest_first_order() -> list[Column | str]:
    return [F.desc_nulls_last("event_time"), "action", "account", "is_sell_offer"]


def _build_events_and_groups(
    offers: DataFrame,
    accepts: DataFrame,
    cancels: DataFrame,
    burns: DataFrame,
    burns_once: bool,
) -> tuple[DataFrame, OrderedGroups]:
    """Return all events and the skew-aware token groups used to order them."""
    skewed_keys = _find_skewed_keys(offers, burns)
    has_hash_skew = not skewed_keys.filter(F.isnotnull("bucket")).isEmpty()
    events = add_burn_events(
        build_offer_events(offers, accepts, cancels, has_hash_skew), burns, burns_once
    )
    return events, _build_token_groups(skewed_keys)


def _find_skewed_keys(offers: DataFrame, burns: DataFrame) -> DataFrame:
    """Return the tokens and link hash buckets with too many estimated ``events`` for one task.

    The estimate is two events per offer, or three per (offer, burn) pair for a burned token.
    """
    spark = offers.sparkSession
    bucket_expr = (
        f"pmod(hash(hash), {_BUCKETS_PER_TASK * get_shuffle_partitions(spark)})"
    )
    keys_expr = f"stack(2, {_TOKEN_ID_COLUMN}, NULL, NULL, {bucket_expr}) AS ({_TOKEN_ID_COLUMN}, bucket)"
    event_counts = (
        _build_offer_links(offers)
        .selectExpr(keys_expr, "1 AS offers", "0 AS burns")
        .union(burns.selectExpr(_TOKEN_ID_COLUMN, "NULL", "0", "1"))
        .groupBy(_TOKEN_ID_COLUMN, "bucket")
        .agg(F.expr("double(sum(offers)) * greatest(2, 3 * sum(burns)) AS events"))
    )
    return materialize(event_counts.filter(F.col("events") > max_group_rows(spark)))


def _build_token_groups(skewed_keys: DataFrame) -> OrderedGroups:
    return OrderedGroups(
        skewed_keys.filter(F.isnull("bucket")),
        [_TOKEN_ID_COLUMN],
        weight=F.col("events"),
    )


def _build_offer_links(offers: DataFrame) -> DataFrame:
    """Return one row per offer and referenced accept or cancel ``hash``.

    ``other_hash`` stops distinct offers from being treated as duplicates. Open offers get a
    synthetic join key to avoid skew. Their ``is_accept`` is null, so they never match an accept
    or a cancel.
    """
    offer_columns = [_TOKEN_ID_COLUMN, "account", "is_sell_offer", "ledger_date"]
    synthetic_key = F.when(is_open(), F.hash(*offer_columns).cast("string"))
    links = offers.withColumn("stand_in", synthetic_key).selectExpr(
        """stack(3,
            accept_offer_hash, true, cancel_offer_hash,
            cancel_offer_hash, false, accept_offer_hash,
            stand_in, NULL, NULL
        ) AS (hash, is_accept, other_hash)""",
        *offer_columns,
    )
    return links.filter(F.isnotnull("hash"))


def _select_closing_events(
    transactions: DataFrame, hash_column: str, is_accept: bool
) -> DataFrame:
    return transactions.select(
        F.col(hash_column).alias("hash"),
        F.lit(is_accept).alias("is_accept"),
        F.col("account").alias("ender"),
        ledger_time().alias("ended_at"),
    )


def _encode_delimiter(punctuation: str) -> str:
    return base64.b64encode(punctuation.ljust(3).encode()).decode()


def _get_histories_dataset(spark: SparkSession, out_dir: str | None) -> LookupDataset:
    return Warehouse(spark, out_dir).lookup("token_histories", _TOKEN_ID_COLUMN)


def _get_bodies_dataset(spark: SparkSession, out_dir: str | None) -> LookupDataset:
    return Warehouse(spark, out_dir).lookup("token_history_bodies", _TOKEN_ID_COLUMN)
