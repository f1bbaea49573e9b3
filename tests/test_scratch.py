"""Tests for the storage location and cleanup of intermediate tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from riglake.concurrency import run_concurrently
from riglake.scratch import (
    CHECKPOINT_DIR_KEY,
    Workspace,
    materialize,
    get_scratch_root,
    scratch_scope,
)


def local_path(df):
    return Path(df.inputFiles()[0].removeprefix("file://"))


def make_session_without_checkpoints(master):
    return SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_workspace_removes_only_its_own_tables(spark):
    external_df = materialize(spark.range(3))
    with Workspace(spark) as workspace:
        scratch_path = local_path(workspace.materialize(spark.range(3)))
        assert scratch_path.is_relative_to(spark.conf.get(CHECKPOINT_DIR_KEY))
    assert not scratch_path.exists()
    assert external_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_scratch_root(make_session_without_checkpoints(master))


def test_local_mode_falls_back_to_temp_dir():
    assert Path(get_scratch_root(make_session_without_checkpoints("local[4]"))).is_dir()


def test_scratch_scope_removes_tables_written_by_any_thread(spark):
    with scratch_scope(spark):
        paths = run_concurrently(
            spark, lambda size: local_path(materialize(spark.range(size))), [1, 2]
        ).values()
        assert all(path.exists() for path in paths)
    assert not any(path.exists() for path in paths)
