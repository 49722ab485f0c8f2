"""The shared work folder: read from the session, never invented on a cluster."""

from __future__ import annotations

import pytest

from budgetmart.session import CHECKPOINT_KEY, checkpoint_root, work_path


def test_work_paths_live_below_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root and spark.conf.get(CHECKPOINT_KEY) == root
    path = work_path(spark, "published", "abc")
    assert path.startswith(root.rstrip("/")) and path.endswith("/budgetmart/published/abc")
    assert work_path(spark, "x", unique=True) != work_path(spark, "x", unique=True)


class _NoCheckpointContext:
    master = "yarn"

    def getConf(self):
        return self

    def get(self, key, default=None):
        return default

    def getCheckpointDir(self):
        return None


class _ClusterSession:
    """A stand-in for a cluster session that names no checkpoint folder."""

    sparkContext = _NoCheckpointContext()

    class conf:
        @staticmethod
        def get(key, default=None):
            return default


def test_a_cluster_session_without_a_checkpoint_folder_fails():
    with pytest.raises(RuntimeError):
        checkpoint_root(_ClusterSession())
    assert checkpoint_root(_ClusterSession(), required=False) is None
