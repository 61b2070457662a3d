"""Session helpers: the shared checkpoint folder and recommended settings."""

import pytest

from arcflow import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, folder=None):
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    def __init__(self, conf, folder=None):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(folder)


def test_checkpoint_root_requires_a_setting():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.checkpoint_root(_Session({}))


def test_checkpoint_root_prefers_the_context_folder():
    s = _Session({"spark.checkpoint.dir": "hdfs:///ckpt"})
    assert session.checkpoint_root(s) == "hdfs:///ckpt"
    assert s.sparkContext.getCheckpointDir() == "hdfs:///ckpt"
    s2 = _Session({"spark.checkpoint.dir": "hdfs:///ckpt"}, folder="hdfs:///ckpt/abc/")
    assert session.checkpoint_root(s2) == "hdfs:///ckpt/abc"


def test_fresh_output_dirs_differ(spark):
    a = session.fresh_output_dir(spark, "q")
    b = session.fresh_output_dir(spark, "q")
    assert a != b and a.startswith(session.checkpoint_root(spark))


def test_recommended_conf_is_applied():
    seen = {}

    class _Builder:
        def config(self, k, v):
            seen[k] = v
            return self

    session.with_recommended_conf(_Builder())
    assert seen == session.RECOMMENDED_CONF
