"""Builders for small test input tables. All accounts, hashes, names and posts are synthetic."""

import csv
import json
import uuid
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.functions.times import LEDGER_EPOCH, parse_hour, shift_hour
from ledgerloom.settings import RUN_HOUR
from ledgerloom.sources.schemas import TABLE_SCHEMAS
from ledgerloom.storage.datasets import Dataset
from ledgerloom.storage.formats import to_ddl

NOW = parse_hour(RUN_HOUR)
LEDGER_NOW = NOW - LEDGER_EPOCH

_id_counter = count(1)


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_tables(base_dir: Path, **tables: list[dict]) -> str:
    """Append a Parquet file to each given table, and create any other missing tables as empty."""
    assert set(tables) <= set(TABLE_SCHEMAS)
    for name, columns in TABLE_SCHEMAS.items():
        path = base_dir / f"{name}.parquet"
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            schema = to_arrow_schema(StructType.fromDDL(to_ddl(columns)))
            temp_path = path / ".draft"
            pq.write_table(
                pa.Table.from_pylist(tables.get(name, []), schema), temp_path
            )
            temp_path.rename(path / f"{uuid.uuid4().hex}.parquet")
    return str(base_dir)


def to_utc_datetime(seconds: float) -> datetime:
    return datetime.fromtimestamp(seconds, UTC)


def offer(token: str = "T", drops: object = 100, **values) -> dict:
    """Build an open sell offer in XRP."""
    offer_id = next(_id_counter)
    amount = None if drops is None else str(drops)
    return {
        "offer_index": f"I{offer_id}",
        "tx_hash": f"H{offer_id}",
        "account": "maker",
        "nft_token_id": token,
        "issuer": "rA",
        "taxon": 1,
        "is_sell_offer": True,
        "amount": amount,
        "currency": "",
        "xrp_amount": amount,
        "ledger_date": str(LEDGER_NOW - 1000),
        **values,
    }


def bid(token: str = "T", drops: object = 50, **values) -> dict:
    return offer(token, drops, is_sell_offer=False, **values)


def change(change_id: int, row: dict, **values) -> dict:
    return {
        **row,
        "change_id": change_id,
        "op": "UPDATE",
        "changed_at": to_utc_datetime(NOW),
        **values,
    }


def accept(
    accept_hash: str, account: str = "taker", date: int = LEDGER_NOW, **values
) -> dict:
    return {
        "accept_hash": accept_hash,
        "account": account,
        "ledger_date": date,
        **values,
    }


def burn(token: str, burn_hash: str = "B", date: int = LEDGER_NOW) -> dict:
    return {
        "burn_hash": burn_hash,
        "nft_token_id": token,
        "account": "burner",
        "ledger_date": date,
    }


def sheet_row(row_number: int, issuer: str | None, **values) -> dict:
    return {
        "sheet_row": row_number,
        "issuer_account": issuer,
        "project_name": "Name",
        **values,
    }


def line(hours_back: int, issuer: str = "rA", **values) -> dict:
    """Build an archived snapshot row with an increasing line_id and metrics defaulting to 1."""
    columns = TABLE_SCHEMAS["collection_snapshots"]
    return {
        **{name: 1 for name, dtype in columns.items() if dtype != "string"},
        "line_id": next(_id_counter),
        "hour_key": shift_hour(RUN_HOUR, -hours_back),
        "issuer": issuer,
        "project_name": "Name",
        "twitter": "handle",
        **values,
    }


def page(hour: str, owners: list[tuple] | None, issuer: str = "rA", **values) -> dict:
    """Build one page of a token list from (token, owner) pairs."""
    common_fields = {"issuer": issuer, "taxon": 1, **values}
    tokens = owners and [
        {"nft_token_id": id_, "token_owner": owner, **common_fields}
        for id_, owner in owners
    ]
    return {
        "page_id": next(_id_counter),
        "hour_key": hour,
        "issuer": issuer,
        "nfts": tokens,
    }


def post(
    post_id: int, user: str, created: int, likes: int | None = 0, **values
) -> dict:
    return {
        "post_id": post_id,
        "user_id": 1,
        "user_name": user,
        "created_at": f"{to_utc_datetime(created):%Y-%m-%dT%H:%M:%S}.000Z",
        "public_metrics": (
            None if likes is None else {"like_count": likes, "retweet_count": 1}
        ),
        "fetched_at": to_utc_datetime(NOW),
        **values,
    }


def response(
    endpoint: str, key: str, body: object, status: int = 200, fetched_at: float = NOW
) -> dict:
    """Build a raw API response with an increasing ID. Non-null, non-string bodies become JSON."""
    return {
        "response_id": next(_id_counter),
        "endpoint": endpoint,
        "request_key": key,
        "fetched_at": to_utc_datetime(fetched_at),
        "http_status": status,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    }


def listed(list_name: str, *ids: str) -> list[dict]:
    return [{"list_name": list_name, "listed_id": listed_id} for listed_id in ids]


def list_data_files(dataset: Dataset, extension: str) -> list[Path]:
    """List the dataset's active data files, as a non-Spark consumer would find them."""
    return [
        file
        for root in dataset.folders()
        for file in sorted(Path(root).rglob(f"*.{extension}"))
    ]


def read_json_records(dataset: Dataset) -> list[dict]:
    """Read the records of a JSON dataset, including the partition values from their paths."""
    records = []
    for file in list_data_files(dataset, "json"):
        partition_values = dict(
            part.split("=") for part in file.relative_to(dataset.path).parts[1:-1]
        )
        records += [
            {**partition_values, **json.loads(line)}
            for line in file.read_bytes().splitlines()
        ]
    return records


def read_csv_records(dataset: Dataset) -> list[dict]:
    """Read the records of a CSV dataset with the standard library parser."""
    records = []
    for file in list_data_files(dataset, "csv"):
        with file.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records
