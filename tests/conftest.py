import pytest

from sheetpress.session import build_session
from tests.awkward import build_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Write small tables of edge-case rows and return their folder."""
    return build_edge_case_tables().write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing, so groups are split across partitions even in tiny shuffles."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.unset(setting)
