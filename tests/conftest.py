import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from logtally.operators.sizing import BROADCAST_BYTES, CHUNK_ROWS
from logtally.sources.connectors import FolderSink, FolderSource
from logtally.sources.files import CHECKPOINT_DIR
from logtally.streaming.application import Settings
from tests.odd_archive import write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        # Retry failed tasks once, since a cluster would retry them too.
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tight_spark(spark):
    """Return a session with a hot-key threshold of 40 rows and broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set(CHUNK_ROWS, 40)
    session.conf.set(BROADCAST_BYTES, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(params=["spark", "tight_spark"], ids=["whole_keys", "split_keys"])
def either_spark(request):
    """Run a test with both the default and the skew-handling query plans."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def usual_archive(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("odd"), records_per_log=400)


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"), records_per_log=0)


@pytest.fixture(params=["usual", "odd", "empty"])
def any_archive(request) -> str:
    return request.getfixturevalue(f"{request.param}_archive")


@pytest.fixture
def deploy(spark, tmp_path):
    """Yield a factory for applications that read each input from ``tmp_path / <input name>``."""

    def create_application(job, app_id="app", until_caught_up=True, **options):
        for name in job.input_names:
            (tmp_path / name).mkdir(exist_ok=True)
        settings = Settings(
            app_id,
            {name: FolderSource(str(tmp_path / name)) for name in job.input_names},
            FolderSink(str(tmp_path / "output")),
            str(tmp_path / "state"),
            until_caught_up=until_caught_up,
            partitions=2,
        )
        return job(spark, settings, **options)

    yield create_application
    assert not spark.streams.active
