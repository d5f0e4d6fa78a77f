"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing the sample datasets."""

import os

import pytest

from tallymill.session import build_session, overridden
from tests import awkward
from tests.support import ARROW_SCHEMAS, write_table


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tallymill-tests",
        {"spark.master": "local[*]", "spark.sql.shuffle.partitions": "8"},
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small datasets span many shuffle partitions, as large ones would."""
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("awkward")
    for table_name, rows in awkward.generate_tables().items():
        write_table(tmp_dir / f"{table_name}.parquet", table_name, rows)
    return str(tmp_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("empty")
    for table_name in ARROW_SCHEMAS:
        write_table(tmp_dir / f"{table_name}.parquet", table_name, [])
    return str(tmp_dir)
