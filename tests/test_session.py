"""The work folder comes from the session, with a local fallback only."""

import pytest

from txrisk.session import fresh_path, work_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master):
        self.master = master
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = f"file:{path}/run"


class _Session:
    def __init__(self, master, values=None):
        self.conf = _Conf(values or {})
        self.sparkContext = _Context(master)


def test_configured_folder_is_used():
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/work/"})
    assert work_root(session) == "hdfs:///shared/work"
    assert fresh_path(session, "x").startswith("hdfs:///shared/work/txrisk/x-")


def test_local_master_gets_a_temporary_folder():
    session = _Session("local[4]")
    first = work_root(session)
    assert first.startswith("file:") and work_root(session) == first


def test_cluster_without_folder_is_an_error():
    with pytest.raises(ValueError):
        work_root(_Session("spark://host:7077"))
