import os

import pytest

from tallyhouse import Lake
from tallyhouse.operators.ordered import MIN_ROWS_SETTING
from tallyhouse.session import build_session
from tallyhouse.sources.files import Folder
from tests.rough_feeds import DirtyFeedGenerator, write_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session that splits even tiny hot keys and uses a DST time zone, which must not affect results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            MIN_ROWS_SETTING: "0",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "2m",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def crash_once(monkeypatch):
    """Make the next write to a table fail after its data files are written but before it commits."""
    fail_paths = []
    original_write_text = Folder.write_text

    def write_or_fail(folder, name, text):
        if fail_paths and fail_paths[0] in str(folder._root):
            raise OSError(f"Lost the connection while writing {fail_paths.pop()}.")
        original_write_text(folder, name, text)

    monkeypatch.setattr(Folder, "write_text", write_or_fail)
    return lambda table: fail_paths.append(f"{table.path}/")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(spark, tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("rough"), DirtyFeedGenerator(1).all())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["small_dir", "rough_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
