"""Viability calls as a stream: category sets per gene and allele, and monthly counts.

Calls arrive as Parquet files in a landing folder. Each query keeps its progress
and aggregation state in a checkpoint folder, so a stopped query restarted with
the same checkpoint continues where it left off without losing or re-counting a
file. Results go to an exactly-once change log (see :mod:`widen.streaming.changelog`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from widen.functions.sets import norm_text, utc_month
from widen.streaming.changelog import epoch_writer, read_latest

CALL_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("mouse_gene_id", T.LongType()),
    T.StructField("allele_accession_id", T.StringType()),
    T.StructField("allele_symbol", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])


def read_landing(spark: SparkSession, landing_dir: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """Files arriving in a folder as a stream. A micro-batch takes every file that has arrived, or at most
    ``files_per_batch`` of them."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def start_viability_sets(spark: SparkSession, landing_dir: str, checkpoint: str, sink_dir: str,
                         available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Continuously updated category set and call count per (gene, non-NULL accession)."""
    calls = read_landing(spark, landing_dir, CALL_SCHEMA, files_per_batch).where(F.col("allele_accession_id").isNotNull())
    agg = calls.groupBy("mouse_gene_id", "allele_accession_id").agg(
        F.collect_set("category").alias("categories"), F.count(F.lit(1)).alias("call_count"))
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(epoch_writer(sink_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def viability_sets_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    out = read_latest(spark, sink_dir, ["mouse_gene_id", "allele_accession_id"])
    return out.select("mouse_gene_id", "allele_accession_id", F.array_sort("categories").alias("categories"),
                      "call_count")


def start_monthly_counts(spark: SparkSession, landing_dir: str, checkpoint: str, sink_dir: str,
                         available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Calls per calendar month (UTC) of recording and normalised category.

    No call is ever dropped as late, however far behind the calls seen before it: the
    state holds one count per (month, category), so it is bounded by the time span
    and the number of categories, not by the number of calls, and needs no
    watermark to stay small. (In arrival order some calls trail the newest one seen
    by years, so an event-time watermark would drop calls and break the totals.)"""
    calls = read_landing(spark, landing_dir, CALL_SCHEMA, files_per_batch)
    rows = calls.select(utc_month("updated_at").alias("month"), norm_text("category").alias("category"))
    agg = rows.groupBy("month", "category").agg(F.count(F.lit(1)).alias("calls"))
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(epoch_writer(sink_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def monthly_counts_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    return read_latest(spark, sink_dir, ["month", "category"]).select("month", "category", "calls")
