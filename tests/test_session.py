"""The checkpoint-folder rule: shared folder when configured, a private one only in
local mode, an error on a cluster without one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from widen.session import MissingCheckpointDirError, checkpoint_dir, partitions_kept


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    """Stands in for a SparkContext with the few members the rule reads."""

    def __init__(self, master, configured=None):
        self.master = master
        self._dir = None
        self._conf = _Conf({"spark.checkpoint.dir": configured} if configured else {})

    def getCheckpointDir(self):
        return self._dir

    def setCheckpointDir(self, path):
        self._dir = path

    def getConf(self):
        return self._conf


class _Session:
    def __init__(self, master, configured=None):
        self.sparkContext = _Context(master, configured)
        self.conf = _Conf({})


def test_configured_folder_is_used():
    s = _Session("spark://cluster:7077", "hdfs://shared/checkpoints")
    assert checkpoint_dir(s) == "hdfs://shared/checkpoints"


def test_cluster_without_folder_fails():
    with pytest.raises(MissingCheckpointDirError):
        checkpoint_dir(_Session("yarn"))


def test_local_mode_gets_private_folder():
    s = _Session("local[4]")
    path = checkpoint_dir(s)
    assert path and s.sparkContext.getCheckpointDir() == path


def test_stored_tables_are_not_shuffled_again_on_their_key(spark):
    checkpoint_dir(spark)
    with partitions_kept(spark):
        links = spark.range(1000).select(F.col("id").alias("link"), (F.col("id") % 7).alias("gene")).repartition("gene").checkpoint()
        sizes = links.groupBy("gene").count()
        plan = sizes._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and {r["count"] for r in sizes.collect()} == {142, 143}
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
