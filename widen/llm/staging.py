"""Intermediate tables and joins shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from widen.session import work_dir


def stored(df: DataFrame, name: str, rows_at_once: int | None = None) -> DataFrame:
    """Write ``df`` under the session's shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach: a lost executor
    costs its own tasks only, and nothing upstream is computed twice. Where single rows take
    megabytes, ``rows_at_once`` limits how many a task holds in memory while it writes or reads them."""
    path = f"{work_dir(df.sparkSession, name)}/table"
    writer = df.write if rows_at_once is None else df.write.option("parquet.block.row.count.limit", rows_at_once)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def single_row_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside pass rows to Python one by one, so that a task holds one large row instead of all it reads."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def split_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equality join on ``keys`` whose heavy keys adaptive execution can split.

    Spark splits a skewed join partition only where both sides were shuffled for the
    join itself. An aggregate on the same key would be joined as it lies, so a second
    equality on a hash of the key makes both sides shuffle anew. ``right`` may share no
    column with ``left`` but the keys; key columns come out once."""
    def side(df: DataFrame) -> DataFrame:
        return df.withColumn("__slice", F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(1024)))

    return side(left).join(side(right), [*keys, "__slice"], how).drop("__slice")


def extended(df: DataFrame, columns: str) -> StructType:
    """The schema of ``df`` followed by ``columns``, given as in SQL."""
    return StructType([*df.schema.fields, *StructType.fromDDL(columns).fields])


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
