"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from parcelscope import build_session
from tests.shop import make_empty_marketplace, make_edge_case_marketplace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Many queries run concurrently, and each sort or aggregation takes a full memory page.
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # This zone has a DST gap at midnight on 2017-10-15, which must not affect results.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder():
    """Return the path to a generated marketplace dataset with a few thousand orders."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the generated tables in sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return make_edge_case_marketplace().write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return make_empty_marketplace().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample_folder", "odd_folder"])
def folder(request):
    """Parametrize a test over the non-empty marketplace datasets."""
    return request.getfixturevalue(request.param)
