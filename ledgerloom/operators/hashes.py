"""Encode ledger hashes as 32 bytes instead of 64 hex digits to reduce shuffle size.

Spark's default shuffle codec only compresses repeated sequences, so it can't shrink hex strings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_COLUMNS = ("tx_hash", "offer_index", "nft_token_id")
_HASH_BYTES = 32
# Non-hash strings are prefixed with this many zero bytes, so length alone distinguishes them.
_PADDED_LENGTH = _HASH_BYTES + 1


def pack_hashes(df: DataFrame) -> DataFrame:
    """Encode the offer and token ID columns as binary.

    The encoding is lossless for any string and preserves equality, but not sort order.
    """
    is_hash_sql = (
        f"octet_length({{0}}) = {2 * _HASH_BYTES} AND hex(unhex({{0}})) = {{0}}"
    )
    padded_sql = f"concat(X'{'00' * _PADDED_LENGTH}', binary({{0}}))"
    return _convert_hash_columns(
        df, "string", f"IF({is_hash_sql}, unhex({{0}}), {padded_sql})"
    )


def unpack_hashes(df: DataFrame) -> DataFrame:
    """Decode the columns encoded by ``pack_hashes`` back to strings."""
    unpadded_sql = f"string(substring({{0}}, {_PADDED_LENGTH + 1}))"
    return _convert_hash_columns(
        df, "binary", f"IF(length({{0}}) = {_HASH_BYTES}, hex({{0}}), {unpadded_sql})"
    )


def _convert_hash_columns(
    df: DataFrame, source_type: str, sql_template: str
) -> DataFrame:
    hash_cols = [name for name in _HASH_COLUMNS if (name, source_type) in df.dtypes]
    return df.withColumns(
        {name: F.expr(sql_template.format(name)) for name in hash_cols}
    )
