"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from linkwalk.runtime.session import (
    HOT_KEY_ROWS,
    SMALL_GRAPH_ROWS,
    local_session,
    scoped_settings,
)
from tests import samples


def pytest_addoption(parser):
    parser.addoption(
        "--tables", help="check the queries on this folder instead of the odd samples"
    )


@pytest.fixture(scope="session")
def spark():
    session = local_session()
    # Use a time zone far from UTC to expose results that depend on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def supplied():
    """Return the path to the smallest supplied dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def folder(request, tmp_path_factory):
    """Return ``--tables`` if set, or a directory of small tables with nulls, duplicates and invalid values."""
    tables_dir = request.config.getoption("--tables", None)
    return tables_dir or samples.write_tables(
        tmp_path_factory.mktemp("odd"), **samples.make_edge_case_tables()
    )


@pytest.fixture
def as_if_large(spark):
    """Lower the size thresholds so small inputs exercise the code paths for large, skewed tables."""
    thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        HOT_KEY_ROWS.key: 5,
        SMALL_GRAPH_ROWS.key: 20,
    }
    with scoped_settings(spark, thresholds):
        yield
