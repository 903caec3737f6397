"""Small synthetic text corpora for tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "en": "th he in er an re on at en nd ing ble wh sh",
    "de": "sch ung keit ein ver ge ü ö ß pf tz lich ach",
    "es": "ción ñ ue ll rr os as ado mente í ó ga bo",
}
_DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
)


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate pseudo-words in the given language. Output is deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with unique placeholder tokens."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with at most three partitions from (doc_id, text[, lang]) tuples."""
    table = pa.Table.from_pylist(
        [dict(zip(_DOCUMENT_SCHEMA.names, row)) for row in rows], _DOCUMENT_SCHEMA
    )
    extra_columns = {
        "source": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("bigint"),
    }
    return spark.createDataFrame(table).coalesce(3).withColumns(extra_columns)


def create_labels_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, label) tuples."""
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus one that needs quoting."""
    return docs.select(
        "*", *[F.lit("extra").alias(name) for name in (*names, "row", "a.b c")]
    )


EDGE_CASE_ROWS = [
    (900, None, "en"),
    (901, "", None),
    (902, " \t\r\n", "de"),
    (903, "12 345 ?!", "en"),
    (904, "One", "en"),
    (905, "ONE", None),
    (906, generate_text(906, 30), "en"),
    (906, generate_text(906, 30), "en"),
    (907, generate_text(907, 30_000), "en"),
    (908, "x" * 3_000, None),
    (909, "Ünï cödé \x00 😀 日本語のテキスト end", None),
    (None, generate_text(910, 20), "en"),
]
EDGE_CASE_LABELS = [
    (900, 0),
    (901, None),
    (902, 7),
    (906, 0),
    (906, 1),
    (None, 1),
    (12345, 1),
]
