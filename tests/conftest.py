import os

import pytest

from tests.support import LARGE_DATA_CONF, settings
from tiermart.session import build_session
from tiermart.sources.database import Database
from tiermart.storage.lake import Lake

# The suite runs thousands of short jobs, which do not benefit from the optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    derby_home = tmp_path_factory.mktemp("derby")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={derby_home}",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the time zone, so use one with daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_data(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def small_data(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def database(spark, tmp_path):
    """Create an empty in-memory database using the Derby engine bundled with Spark."""
    return Database(spark, f"jdbc:derby:memory:{tmp_path.name};create=true")


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def default_writers(spark):
    """Use Spark's default writer setting, under which partitioned writes sort their rows."""
    with settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "0"}):
        yield


@pytest.fixture(params=[{}, LARGE_DATA_CONF], ids=["small", "large"])
def either_route(spark, request):
    with settings(spark, request.param):
        yield
