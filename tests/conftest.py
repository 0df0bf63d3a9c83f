import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.building import generate_edge_case_tables, write_data_dir
from tests.sites import JobDirs
from tidelog.operators.skew import HOT_GROUP_ROWS_SETTING
from tidelog.session import create_session_builder
from tidelog.storage import tables
from tidelog.storage.batches import REPLACED_RETENTION_SETTING
from tidelog.storage.scratch import SHARED_FOLDER_SETTING

# The tests run thousands of tiny jobs, whose runtime is dominated by compilation and file creation.
_SMALL_JOB_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a session in a non-UTC time zone to verify that results do not depend on it."""
    session = (
        create_session_builder("tidelog tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Spark evicts stages beyond this limit, even those whose metrics tests have yet to read.
        .config("spark.ui.retainedStages", "100000")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config(map=_SMALL_JOB_CONF)
        .config(SHARED_FOLDER_SETTING, str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the parent directory of the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_data(data_root: str) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_data(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def site(spark: SparkSession, tmp_path: Path) -> JobDirs:
    return JobDirs(spark, tmp_path)


@pytest.fixture
def no_readers(spark: SparkSession) -> Iterator[None]:
    """Set the retention period to zero so that replaced files are deleted immediately."""
    spark.conf.set(REPLACED_RETENTION_SETTING, "0")
    yield
    spark.conf.unset(REPLACED_RETENTION_SETTING)


@pytest.fixture
def tiny_slices(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Lower the thresholds so that small inputs use the skewed-group and large-state code paths."""
    monkeypatch.setattr(tables, "SMALL_TABLE_BYTES", 0)
    spark.conf.set(HOT_GROUP_ROWS_SETTING, "18")
    yield
    spark.conf.unset(HOT_GROUP_ROWS_SETTING)


@pytest.fixture(params=["whole groups", "sliced groups"])
def any_slices(request: pytest.FixtureRequest) -> None:
    """Run a test both with and without splitting of skewed groups."""
    if request.param == "sliced groups":
        request.getfixturevalue("tiny_slices")
