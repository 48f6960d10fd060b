import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.rows import FORCE_LARGE_DATA_CONFIG, StreamInputDirectory
from tickloom.session import build_session, temporary_settings
from tickloom.sources.storage import Location

# On local disk, Spark's defaults write checksum files and spawn several processes per rename.
FAST_CHECKPOINT_CONFIG = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "scratch"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "3",
        **FAST_CHECKPOINT_CONFIG,
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        # Disable the optimizing JIT compiler: it isn't worth the overhead for many tiny jobs.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC -Xmn700m"
        ),
    }
    session = build_session("local[8,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def home(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path / "home"))


@pytest.fixture
def inbox(spark, tmp_path) -> StreamInputDirectory:
    return StreamInputDirectory(spark, tmp_path / "inbox")


@pytest.fixture(params=[{}, FORCE_LARGE_DATA_CONFIG], ids=["small", "large"])
def either_size(request, spark) -> Iterator[None]:
    """Run a test with default settings, then on the skewed-key and large-lookup code paths."""
    with temporary_settings(spark, request.param):
        yield
