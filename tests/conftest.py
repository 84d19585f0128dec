"""Fixtures shared by all tests."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables
from tillflow.sources.files import Folder

# Use a non-UTC session time zone to catch results that depend on it. Disable cross joins so joins without keys fail.
SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.crossJoin.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch"))}
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SPARK_CONF | checkpoint_conf)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return a directory of small input tables with many edge cases."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def store(spark, tmp_path) -> Folder:
    """Return an empty store in a temporary directory."""
    return Folder(spark, tmp_path / "store")


@pytest.fixture(scope="module")
def for_each_name(request):
    """Run ``check(name)`` concurrently for all selected cases of a test, reporting each result separately.

    Small queries spend most of their time in planning, so running them concurrently is several times faster.
    """
    futures = {}
    pool = ThreadPoolExecutor(4)

    def run_case(case, check):
        if case.nodeid not in futures:
            for item in request.session.items:
                if item.function is case.function:
                    futures[item.nodeid] = pool.submit(
                        check, item.callspec.params["name"]
                    )
        futures[case.nodeid].result()

    yield run_case
    pool.shutdown(cancel_futures=True)
