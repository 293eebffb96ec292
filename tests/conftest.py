"""Shared pytest fixtures."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tests.building import write_tables
from tests.untidy_tables import generate_dirty_tables
from tractwise.plans.dataset import Dataset
from tractwise.session import build_session
from tractwise.sources.scratch import scratch_scope
from tractwise.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The test tables are too small to justify the optimizing JIT compiler's overhead.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn600m"
        ),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    with scratch_scope():
        yield session


@pytest.fixture
def configure(spark):
    """Yield a function that sets a Spark config value for the duration of the test."""
    with ExitStack() as cleanup:

        def set_conf(name: str, value: str) -> None:
            cleanup.callback(spark.conf.unset, name)
            spark.conf.set(name, value)

        yield set_conf


@pytest.fixture
def many_blocks(configure):
    """Disable AQE coalescing so even tiny shuffles span several partitions, as at scale."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def warehouse(spark):
    return Warehouse.temporary(spark)


@pytest.fixture(scope="session")
def sample(spark):
    """Return the sf0.01 sample dataset, which has about 30,000 applications."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Dataset(spark, Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def untidy(spark, tmp_path_factory):
    """Return a small dataset made up mostly of dirty and edge-case rows."""
    return Dataset(
        spark,
        write_tables(tmp_path_factory.mktemp("untidy"), **generate_dirty_tables()),
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """Return a dataset in which every table is empty."""
    return Dataset(spark, write_tables(tmp_path_factory.mktemp("empty")))


@pytest.fixture(params=["sample", "untidy"])
def data(request):
    """Parametrize a test over the two non-empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def dataset_of(spark, tmp_path_factory):
    """Return a factory that builds a dataset from lists of rows, keyed by table name."""
    return lambda **tables: Dataset(
        spark, write_tables(tmp_path_factory.mktemp("built"), **tables)
    )
