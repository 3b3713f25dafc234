"""Small corpus fixtures for the text operator tests."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.llm.queries import load_default_tokenizer
from tests.llm.corpus import CLASHING_NAMES, EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def odd_documents(spark) -> DataFrame:
    """Return edge-case documents with extra columns whose names collide with the operators' internal columns."""
    return documents(spark, EDGE_CASE_ROWS).select(
        "*", *(F.lit(name).alias(name) for name in CLASHING_NAMES)
    )


@pytest.fixture(scope="session")
def no_documents(spark) -> DataFrame:
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample(data_dir):
    """Return a function that reads a sample table as a list of records."""
    return lambda name: pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


@pytest.fixture(scope="session")
def tokenizer():
    return load_default_tokenizer()
