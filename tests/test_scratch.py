"""Where jobs keep checkpoints: the session's setting, a local folder only for local sessions."""

from __future__ import annotations

import pytest

from tablewatch.scratch import checkpoint_root, scratch_path


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    """A context with no checkpoint folder set, on a made-up cluster master."""

    def __init__(self, master):
        self.master = master
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def getConf(self):
        return _Conf()

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    def __init__(self, master):
        self.sparkContext = _Context(master)
        self.conf = _Conf()


def test_cluster_session_without_a_checkpoint_folder_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(_Session("spark://cluster.example:7077"))


def test_local_session_without_a_checkpoint_folder_gets_a_local_one():
    session = _Session("local[2]")
    root = checkpoint_root(session)
    assert root and session.sparkContext.getCheckpointDir() == root


def test_scratch_paths_are_fresh_folders_under_the_session_setting(spark):
    root = checkpoint_root(spark)
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root.rstrip("/") + "/")
