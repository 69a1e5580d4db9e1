"""Shared fixtures for the Spark session, input datasets and workspace."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from kelvinlake.schemas import READINGS
from kelvinlake.session import (
    BROADCAST_BYTES_CONF,
    ROWS_PER_TASK_CONF,
    SHARED_FOLDER_CONF,
    session_builder,
)
from kelvinlake.sources.registry import Registry
from kelvinlake.storage.workspace import ScratchWorkspace, Workspace
from kelvinlake.streaming.control import finish
from tests.awkward import generate_edge_case_tables
from tests.support import MessageBusSource, ParquetStreamSource, write_input_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(SHARED_FOLDER_CONF, str(tmp_dir / "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_fleet(data_folder):
    return os.path.join(data_folder, "sf0.001")


@pytest.fixture(scope="session")
def medium_fleet(data_folder):
    return os.path.join(data_folder, "sf0.01")


@pytest.fixture(scope="session")
def awkward_fleet(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_fleet(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Override Spark session config values and restore them after the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def strained(configure):
    """Force large-table code paths on small inputs and use a session time zone far from UTC."""
    configure(ROWS_PER_TASK_CONF, 40)
    configure(BROADCAST_BYTES_CONF, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.session.timeZone", "America/St_Johns")


@pytest.fixture(params=["roomy", "strained"])
def either_way(request):
    """Run a test with both the default and the ``strained`` configuration."""
    if request.param == "strained":
        request.getfixturevalue("strained")


@pytest.fixture
def new_run(monkeypatch):
    """Return a function that resets created-file tracking to simulate an application restart."""
    return lambda: monkeypatch.setattr("kelvinlake.storage.files._made", set())


@pytest.fixture
def workspace(spark):
    with ScratchWorkspace(spark) as scratch_workspace:
        yield scratch_workspace


@pytest.fixture(scope="session")
def two_sites(tmp_path_factory):
    """Write a dataset with devices 1 and 2 at one site and 3 at another, all with limits 10-20."""
    return write_input_tables(
        tmp_path_factory.mktemp("two_sites"),
        devices=[(1, 1, 1), (2, 1, 1), (3, 1, 2)],
        sensor_types=[(1, "probe", "Acme ", 10.0, 20.0)],
        locations=[(1, "North", "Leeds", 53.8, -1.5), (2, "South", "Bath", 51.4, -2.4)],
    )


@pytest.fixture
def registry(spark, two_sites):
    return Registry.load(spark, two_sites)


@pytest.fixture
def bus(spark, tmp_path):
    return MessageBusSource(spark, tmp_path / "bus")


@pytest.fixture
def readings(spark, tmp_path):
    return ParquetStreamSource(spark, tmp_path / "readings", READINGS)


@pytest.fixture
def replayed(monkeypatch):
    """Fail a stream between a batch write and its checkpoint commit, then rerun to completion."""
    start_batches = Workspace.start_batches

    def start_failing_stream(workspace, name, stream_df, write_batch, *mode):
        def write_then_fail(batch_df, batch_label):
            write_batch(batch_df, batch_label)
            raise OSError("lost before the batch was recorded")

        return start_batches(workspace, name, stream_df, write_then_fail, *mode)

    def run_with_replay(start_query, *args):
        with monkeypatch.context() as patch:
            patch.setattr(Workspace, "start_batches", start_failing_stream)
            with pytest.raises(StreamingQueryException, match="lost before the batch"):
                finish(start_query(*args))
        finish(start_query(*args))

    return run_with_replay
