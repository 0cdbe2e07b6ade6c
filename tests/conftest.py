import os
from functools import partial

import pytest

from riskloom.session import build_session
from riskloom.sources.tables import inline_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession that retries failed tasks once, to mimic cluster behavior."""
    settings = {
        "spark.master": "local[*, 2]",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.log.level": "OFF",
    }
    return build_session("riskloom-tests", settings)


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the lender tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from literal rows and a schema."""
    return partial(inline_table, spark)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_values = {}

    def set_config(key, value):
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_config
    for key, value in original_values.items():
        spark.conf.set(key, value)
