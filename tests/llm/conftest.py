"""The session of tests/conftest.py, and rows as DataFrames."""

import pytest


@pytest.fixture
def frame(spark):
    return lambda rows, schema: spark.createDataFrame(rows, schema)
