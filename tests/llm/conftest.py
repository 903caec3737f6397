import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[tuple]:
    """The sample corpus as (doc_id, text, lang) tuples."""
    table = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text", "lang"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.fixture(scope="session")
def sample_labels(sample_dir) -> dict[int, dict]:
    """The sample corpus labels, keyed by doc_id."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
