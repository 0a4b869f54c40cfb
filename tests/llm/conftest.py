from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from farelens.llm.tokenizing import Encoder, load_encoder
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, DOCS_SCHEMA, make_edge_case_rows


@pytest.fixture(scope="session")
def odd_docs(table) -> DataFrame:
    """Return edge-case documents with extra columns whose names collide with operator columns."""
    return table(make_edge_case_rows(), DOCS_SCHEMA).select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


@pytest.fixture(scope="session")
def no_docs(table) -> DataFrame:
    return table([], DOCS_SCHEMA)


@pytest.fixture(scope="session")
def encoder() -> Encoder:
    return load_encoder("word_bpe_49k.json")
