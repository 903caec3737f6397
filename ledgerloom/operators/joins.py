"""Many-to-one joins that tolerate skewed join keys.

Nothing here forces a broadcast of the input rows. Spark broadcasts a side that is under its size
threshold, and otherwise shuffles both sides and splits skewed partitions.
``split_by_bloom_filter`` keeps rows that can't match out of that shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.settings import get_bloom_filter_blocks


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    share_shuffles: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has one row, or a few, per key.

    Adaptive query execution splits a skewed join only if the join has its own shuffles. With plain
    equality, it would share them with an upstream or downstream aggregation on the same key, and
    the hot key would stay in one task. Null-safe equality partitions differently, which prevents
    this. Callers that handle skew themselves can set ``share_shuffles``, which has no effect when
    ``nulls_match`` is set.
    """
    if not nulls_match:
        table = table.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    key_aliases = {key: f"looked_up_{key}" for key in keys}
    equality_op = "=" if share_shuffles and not nulls_match else "<=>"
    join_condition = F.expr(
        " AND ".join(
            f"{key} {equality_op} {alias}" for key, alias in key_aliases.items()
        )
    )
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def matching(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key occurs in ``others`` (semi join). Both sides may be skewed."""
    return lookup(rows, others.select(*keys).distinct(), keys, "semi", nulls_match)


def anti_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key doesn't occur in ``others``. Both sides may be skewed."""
    return lookup(rows, others.select(*keys).distinct(), keys, "anti", nulls_match)


def split_by_bloom_filter(
    rows: DataFrame,
    others: DataFrame,
    keys: Sequence[str],
    num_blocks: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key may occur in ``others`` and those that cannot match.

    ``rows`` is not shuffled: the keys of ``others`` populate a Bloom filter of at most
    ``num_blocks`` rows, which is broadcast. The false positive rate rises as the filter fills.
    All rows with the same key end up in the same output, and null is treated as a regular key.
    """
    dtypes = dict(rows.dtypes)
    hash_sql = f"xxhash64({', '.join(f'CAST({key} AS {dtypes[key]})' for key in keys)})"
    # The hash's high bits select a block; its low 24 bits select one bit in each of the four words.
    block_sql = f"pmod(shiftright({hash_sql}, 24), {num_blocks or get_bloom_filter_blocks(rows.sparkSession)})"
    bit_masks = {
        f"sieve_word_{n}": f"shiftleft(1L, int(shiftright({hash_sql}, {6 * n}) & 63))"
        for n in range(4)
    }
    words = [F.expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items()]
    bloom_filter = F.broadcast(
        others.groupBy(F.expr(f"{block_sql} AS sieve_block")).agg(*words)
    )
    all_bits_set_sql = " AND ".join(
        f"({word} & {mask}) <> 0" for word, mask in bit_masks.items()
    )
    might_contain = F.expr(f"{block_sql} = sieve_block AND {all_bits_set_sql}")
    # Spark would push a later semi or anti join below an inner or outer join, but not below these.
    return rows.join(bloom_filter, might_contain, "semi"), rows.join(
        bloom_filter, might_contain, "anti"
    )


def flag_matches(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column ``flag_col`` indicating whether each row's key occurs in ``others``."""
    flagged_keys = others.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    return lookup(rows, flagged_keys, keys).withColumn(flag_col, F.isnotnull(flag_col))
