"""Exactly-once change-log sink for streaming aggregations.

An aggregation in update mode emits, per micro-batch, the new values of the keys
that batch touched. :func:`write_epoch` stores them under ``batch_id=<n>``,
replacing that folder if the batch is replayed after a failure, so a restart from
the checkpoint never double-writes. :func:`read_latest` reconstructs the current
table: for each key, the row from the greatest batch id (a partially aggregated
``max_by``, so a key updated in every batch is still one small reduction).
:func:`compact` stores that table as a snapshot under ``_snapshots/upto=<n>``; later
reads start from the newest snapshot and read only batches after it (the batch id is
a partition column, so older batch folders are pruned, not scanned). Compaction adds
files and never removes any.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widen.sources.sinks import complete_parts


def epoch_writer(sink_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch's rows to its own folder."""
    def write_epoch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir.rstrip('/')}/batch_id={batch_id}")
    return write_epoch


def _latest(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    best = F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch_id"))
    out = log.groupBy(*keys).agg(best.alias("__v"))
    return out.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])


def _log_since_snapshot(spark: SparkSession, sink_dir: str, upto: int | None = None) -> DataFrame:
    """The newest complete snapshot (as batch ``upto`` of the log) plus the batches
    after it, optionally only those up to ``upto``."""
    root = sink_dir.rstrip("/")
    log = spark.read.parquet(root)
    if upto is not None:
        log = log.where(F.col("batch_id") <= upto)
    snaps = complete_parts(spark, f"{root}/_snapshots", "upto")
    if not snaps:
        return log
    last = snaps[-1]
    snap = spark.read.parquet(f"{root}/_snapshots/upto={last}").withColumn(
        "batch_id", F.lit(last).cast(log.schema["batch_id"].dataType))
    return snap.unionByName(log.where(F.col("batch_id") > last))


def read_latest(spark: SparkSession, sink_dir: str, keys: Sequence[str]) -> DataFrame:
    """The current table: each key's row from its latest micro-batch, starting from
    the newest complete snapshot when there is one."""
    return _latest(_log_since_snapshot(spark, sink_dir), keys)


def compact(spark: SparkSession, sink_dir: str, keys: Sequence[str]) -> int:
    """Store the current table as a snapshot covering every completed batch; returns
    the last batch id it covers (-1 if there is none). Safe to run while the stream
    keeps writing: later batches are read from the log as before."""
    root = sink_dir.rstrip("/")
    batches = complete_parts(spark, root, "batch_id")
    if not batches:
        return -1
    upto = batches[-1]
    _latest(_log_since_snapshot(spark, root, upto), keys).write.mode("overwrite") \
        .parquet(f"{root}/_snapshots/upto={upto}")
    return upto
