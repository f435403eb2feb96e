"""Tests that scratch data is written to the shared folder, never to a cluster node's local disk."""

from types import SimpleNamespace

import pytest

from tillstar.sources import files
from tillstar.sources.scratch import (
    materialize,
    new_scratch_path,
    scratch_scope,
    get_shared_folder,
)


def fake_cluster_session(**settings: str) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_path_uses_session_checkpoint_dir():
    session = fake_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session, "step").startswith("hdfs:///shared/tillstar-step-")
    assert new_scratch_path(session, "step") != new_scratch_path(session, "step")


def test_materialize_writes_to_shared_folder(spark):
    df = materialize(spark.range(10))
    assert df.count() == 10
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )


def test_local_session_reuses_folder_without_modifying_config():
    session = fake_cluster_session()
    session.sparkContext.master = "local[2]"
    assert get_shared_folder(session) == get_shared_folder(session) and not session.conf


def test_scratch_scope_deletes_only_its_own_files(spark, tmp_path):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = materialize(outer_df).inputFiles()
    assert outer_df.count() == 3 and not any(
        files.exists(spark, path) for path in scoped_files
    )
    with pytest.raises(ValueError, match="not a temporary folder"):
        files.remove_temporary_folder(spark, str(tmp_path))
