import os

import pytest

from paysieve.operators.ordered import MIN_SLICE_ROWS_SETTING
from paysieve.session import build_session, session_settings
from tests.awkward import write_edge_case_tables
from tests.support import TopicProducer


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Use a time zone with a half-hour offset and daylight saving to expose UTC assumptions.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("paysieve-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def history_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def long_history_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(output_dir, size=0)
    return str(output_dir)


@pytest.fixture(params=["awkward_dir", "long_history_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def sender(spark, tmp_path) -> TopicProducer:
    return TopicProducer(spark, tmp_path / "source")


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return f"{tmp_path}/checkpoint"


@pytest.fixture
def small_slices(spark):
    """Lower the minimum slice size so that even groups in small tables are split into slices."""
    with session_settings(spark, {MIN_SLICE_ROWS_SETTING: "4"}):
        yield
