import os

import pytest

from scoreloom.operators import partitioning
from scoreloom.session import build_session, using_settings
from tests import sample_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="folder under TEST_DATA_DIR to run the jobs on (default: sf0.001)",
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def given_dir(pytestconfig):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], pytestconfig.getoption("tables", None) or "sf0.001"
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return sample_tables.write_tables(
        tmp_path_factory.mktemp("odd"), **sample_tables.make_edge_case_tables()
    )


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-input code paths on small tables: disable broadcast joins and enable salting of hot keys."""
    monkeypatch.setattr(partitioning, "SMALL_INPUT_BYTES", 0)
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
