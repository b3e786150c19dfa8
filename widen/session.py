"""Session settings and the shared work folder.

Jobs that must cut lineage or keep intermediate tables use the folder named by
``spark.checkpoint.dir``: on a cluster that is shared storage every executor can
reach. Only a local-mode session without the setting (a laptop, a unit test) gets
a private folder, registered as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings a job over the gene catalogue relies on. Adaptive execution re-plans
# joins from runtime sizes and splits skewed join partitions (the hot human gene);
# UTC keeps timestamp text and month boundaries stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "widen",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size of the files under ``paths``, read from the file system's metadata
    (no data is read)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        total += int(hp.getFileSystem(conf).getContentSummary(hp).getLength())
    return total


def partition_settings(total_input_bytes: int, cores: int, target_partition_bytes: int = 256 * 1024 ** 2,
                       fan_out: float = 4.0, max_shuffle_partitions: int = 100_000) -> dict[str, str]:
    """Shuffle and scan partition settings for a job over ``total_input_bytes``.

    Scans are split at ``target_partition_bytes`` (but never fewer splits than cores).
    Shuffles start with enough partitions for the widest intermediate result, taken
    as ``fan_out`` times the input, to stay near the target size per task; adaptive
    execution then coalesces the small ones, so over-provisioning is cheap while
    under-provisioning spills. Partition counts stop at ``max_shuffle_partitions``
    (shuffle bookkeeping on the driver grows with it); beyond that, partitions grow
    and the sort-based shuffle spills them to disk."""
    scan_split = max(16 * 1024 ** 2, min(target_partition_bytes, total_input_bytes // max(1, cores) or 1))
    shuffle = max(cores, min(max_shuffle_partitions, int(total_input_bytes * fan_out // target_partition_bytes) + 1))
    return {
        "spark.sql.files.maxPartitionBytes": str(int(scan_split)),
        "spark.sql.shuffle.partitions": str(int(shuffle)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(int(target_partition_bytes // 2)),
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set runtime SQL settings on a session (all of them are runtime-settable)."""
    for key, value in settings.items():
        spark.conf.set(key, value)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Each job run inside removes its shuffle files when it ends.

    Otherwise they stay until the driver happens to collect its garbage, and a build of several datasets needs disk for
    the shuffles of all of them at once."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def partitions_kept(spark: SparkSession) -> Iterator[None]:
    """Tables stored inside stay partitioned by the key that they were shuffled by, and Spark knows it.

    Later joins and aggregates on that key then do not shuffle them again, which saves iterative jobs most of their volume.
    Adaptive execution is off meanwhile: it merges partitions, and a checkpoint made under it counts as unpartitioned."""
    name = "spark.sql.adaptive.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


class MissingCheckpointDirError(RuntimeError):
    """A cluster session has no shared checkpoint folder configured."""


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Uses ``spark.checkpoint.dir`` when set. Only a local-mode session (one machine,
    so its disk is shared by every task) may fall back to a private temporary
    folder; a cluster session without the setting fails, because a folder on the
    driver's disk is not visible to executors."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise MissingCheckpointDirError("set spark.checkpoint.dir to storage shared by all executors")
        configured = tempfile.mkdtemp(prefix="widen-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint folder for one run of a job."""
    base = checkpoint_dir(spark)
    path = f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
