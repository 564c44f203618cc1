import os

import pytest

from halfstar.storage.scratch import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, SCHEMA, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_clashing_columns(create_local_df(spark, EDGE_CASE_ROWS, SCHEMA))


@pytest.fixture(scope="session")
def no_docs(spark):
    return with_clashing_columns(create_local_df(spark, [], SCHEMA))


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
