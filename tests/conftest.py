import pytest

from snapdelta import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import connect_duckdb, sample_data_dir, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession in a time zone with DST, since results must not depend on the session time zone.

    Failed tasks are retried, as they would be on a cluster.
    """
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_tasks(spark):
    """Disable partition coalescing and automatic broadcast joins so that small inputs behave like large ones."""
    large_input_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, large_input_conf):
        yield


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    """Return a directory containing the sample tables, each with edge-case rows appended."""
    output_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(sample_data_dir("sf0.01"), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect_duckdb(data_dir)
