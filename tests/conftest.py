"""Shared fixtures for the Spark session and input table directories."""

import os
from pathlib import Path

import pytest

from jobledger.session import build_session
from tests.odd_rows import write_with_edge_case_rows


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check results on this folder under TEST_DATA_DIR, such as sf0.01",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # This time zone has a DST gap on 2026-03-08, which exposes code that depends on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # Some tests sum stage metrics, and a full status store evicts skipped stages immediately.
        "spark.ui.retainedStages": "100000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(set_conf):
    """Disable partition coalescing and broadcast joins so that small tables behave like large ones."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def sample_tables():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, spark, sample_tables, tmp_path_factory):
    """Return the path of the --tables dataset, defaulting to the smallest sample with edge-case rows added."""
    dataset_name = request.config.getoption("--tables", None)
    if dataset_name:
        return str(sample_tables / dataset_name)
    return write_with_edge_case_rows(
        sample_tables / "sf0.001", tmp_path_factory.mktemp("tables")
    )
