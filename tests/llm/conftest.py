import os
from pathlib import Path

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_docs_df, add_conflicting_columns


@pytest.fixture(scope="session")
def small_corpus() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def larger_corpus() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Documents with null or duplicate ids, null, blank or long texts, and conflicting columns."""
    path = str(tmp_path_factory.mktemp("odd_docs") / "documents")
    add_conflicting_columns(make_docs_df(spark, EDGE_CASE_ROWS)).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_docs_df(spark, [])
