"""Fixtures that load the sample corpus tables as Python objects."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_documents(sample_tables: str) -> list[dict]:
    return pq.read_table(f"{sample_tables}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_texts(sample_documents: list[dict]) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in sample_documents}
