"""Fixtures for small document datasets."""

import pyarrow.parquet as pq
import pytest

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture
def documents(spark):
    """Return a DataFrame factory for ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` rows."""

    def create_documents(rows):
        padded_rows = [(*row, "en", "web")[:4] for row in rows]
        return spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA).coalesce(2)

    return create_documents


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> list[tuple[int, str]]:
    """Return ``(doc_id, text)`` for each sample document."""
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
