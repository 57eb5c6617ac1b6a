from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tallyhouse import session


def test_join_defaults_preserve_explicit_session_config(spark):
    new_session = spark.newSession()
    new_session.conf.set(session.ESTIMATED_BROADCAST_THRESHOLD_CONF, "-1")
    new_session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "9")
    session.apply_join_defaults(new_session)
    assert new_session.conf.get(session.ADAPTIVE_BROADCAST_THRESHOLD_CONF, None) is None
    assert (
        new_session.conf.get("spark.sql.adaptive.skewJoin.skewedPartitionFactor") == "9"
    )
    assert new_session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(cluster_session)


def test_temporary_scratch_removes_only_files_created_in_scope(spark):
    def write_scratch_file() -> Path:
        return Path(urlparse(session.materialize(spark.range(1)).inputFiles()[0]).path)

    existing_file = write_scratch_file()
    with session.temporary_scratch(spark):
        temp_files = [
            write_scratch_file(),
            *session.run_concurrently(spark, write_scratch_file),
        ]
        assert all(file.exists() for file in temp_files)
    assert not any(file.exists() for file in temp_files)
    assert (
        existing_file.exists()
        and write_scratch_file().parent.parent == existing_file.parent.parent
    )


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
