"""Links as a stream, each enriched on arrival with its mouse gene profile.

The profile is built once in batch and stored partitioned by a hash bucket of the
gene id (:func:`store_profile`). Each micro-batch is enriched in ``foreachBatch``:
the batch is an ordinary DataFrame, so the join gets adaptive execution, the small
batch of links can be broadcast, and the join condition on the bucket column lets
dynamic partition pruning read only the profile buckets the batch's links name.
Every batch's rows are written to their own ``batch_id=<n>`` folder, replaced if the
batch is replayed after a failure, so a restart from the checkpoint never duplicates
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from widen.operators.columns import prefix
from widen.streaming.viability import read_landing

LINK_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("mouse_gene_id", T.LongType()),
    T.StructField("human_gene_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("support", T.StringType()),
    T.StructField("support_count", T.LongType()),
    T.StructField("is_max_human_to_mouse", T.StringType()),
    T.StructField("is_max_mouse_to_human", T.StringType()),
])

BUCKET_COLUMN = "gene_bucket"


def gene_bucket(col: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def store_profile(profile: DataFrame, path: str, buckets: int = 64) -> str:
    """Write the mouse profile partitioned by the hash bucket of ``mg_id``."""
    (profile.withColumn(BUCKET_COLUMN, gene_bucket("mg_id", buckets)).repartition(BUCKET_COLUMN, "mg_id")
     .write.mode("overwrite").partitionBy(BUCKET_COLUMN).parquet(path))
    return path


def enrich_batch(links: DataFrame, profile: DataFrame, buckets: int) -> DataFrame:
    """Left-join prefixed links to the bucketed profile on gene id and bucket.

    Written as an inner join, where the small batch may be the broadcast side and
    its bucket values prune the profile's partitions, plus the batch's links whose
    gene matched nothing (found within the batch, without another profile scan)."""
    keyed = links.withColumn("__b", gene_bucket("o_mouse_gene_id", buckets))
    cond = (keyed["__b"] == profile[BUCKET_COLUMN]) & (keyed["o_mouse_gene_id"] == profile["mg_id"])
    out_cols = [*links.columns, *[c for c in profile.columns if c != BUCKET_COLUMN]]
    matched = keyed.join(profile, cond, "inner").select(*out_cols)
    hit = matched.select(F.col("o_mouse_gene_id").alias("__k")).distinct()
    unmatched = links.join(hit, links["o_mouse_gene_id"] == hit["__k"], "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True).select(*out_cols)


def start_link_enrichment(spark: SparkSession, landing_dir: str, profile_path: str, checkpoint: str,
                          sink_dir: str, buckets: int = 64, available_now: bool = True,
                          files_per_batch: int | None = None) -> StreamingQuery:
    """Stream links from ``landing_dir`` and write each micro-batch, enriched with the
    stored profile at ``profile_path`` (see :func:`store_profile`), to ``sink_dir``."""
    links = prefix(read_landing(spark, landing_dir, LINK_SCHEMA, files_per_batch), "o_")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        profile = batch.sparkSession.read.parquet(profile_path)
        enrich_batch(batch, profile, buckets).write.mode("overwrite") \
            .parquet(f"{sink_dir.rstrip('/')}/batch_id={batch_id}")

    writer = links.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def link_enrichment_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    """All enriched links written so far (each micro-batch exactly once)."""
    return spark.read.parquet(sink_dir).drop("batch_id")
