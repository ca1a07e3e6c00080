"""Where jobs keep their state: the shared checkpoint folder."""

import types

import pytest

from tokenflow.session import CHECKPOINT_CONF, ensure_checkpoint_dir, scale_settings


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


def _session(master, conf=None):
    return types.SimpleNamespace(conf=_Conf(conf or {}), sparkContext=_Context(master))


def test_cluster_session_without_shared_folder_is_refused():
    with pytest.raises(ValueError, match=CHECKPOINT_CONF):
        ensure_checkpoint_dir(_session("yarn"))


def test_cluster_session_uses_the_configured_folder():
    # A made-up shared folder name for the test.
    spark = _session("spark://cluster:7077", {CHECKPOINT_CONF: "hdfs:///shared/ckpt"})
    assert ensure_checkpoint_dir(spark) == "hdfs:///shared/ckpt"


def test_local_session_gets_a_temporary_folder():
    spark = _session("local[2]")
    path = ensure_checkpoint_dir(spark)
    assert path and spark.conf.get(CHECKPOINT_CONF) == path


def test_scale_settings_bound_the_shuffle_partitions():
    small = scale_settings(10 * 1024 ** 2, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    huge = scale_settings(100 * 1024 ** 4, cores=8000)
    assert huge["spark.sql.shuffle.partitions"] == "100000"
