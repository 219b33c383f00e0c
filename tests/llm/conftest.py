import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Build a table from rows; an empty list of rows gives an empty table."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)
