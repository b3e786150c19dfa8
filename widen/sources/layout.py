"""Datasets laid out for lookups by any of several keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widen.operators.columns import check_unique
from widen.sources.sinks import check_no_overlap, read_dataset


def write_for_lookups(df: DataFrame, path: str, keys: Sequence[str], files: int, levels: int = 8,
                      inputs: Iterable[str] = ()) -> str:
    """Replace the Parquet dataset at ``path`` with the rows of ``df``, in about ``files`` files of similar size that each
    hold a narrow range of every numeric key in ``keys``.

    Parquet keeps the least and greatest value of each column per file, so a filter on any one key skips most files; a plain
    sort serves its first key only. Each key is cut into ``2 ** levels`` ranges of equal weight, and rows are sorted by the
    bits of their ranges in turn. The rows of a hot key are told apart by the other keys, and those alike in every key by a
    hash of the row, so no file must hold them all. NULL keys form a range of their own.

    ``df`` is read three times (key ranges, file bounds, writing): pass a stored dataset, not a costly plan. It must not hold
    map columns."""
    check_no_overlap(path, inputs)
    check_unique(df.columns, "dataset")
    steps = 2 ** levels - 1
    cuts = df.approxQuantile(list(keys), [i / steps for i in range(1, steps)], 0.2 / steps)
    place, rows = F.lit(0).cast("long"), df
    for n, (key, found) in enumerate(zip(keys, cuts)):
        bounds = [float("-inf"), *sorted(set(found) or {0.0}), float("inf")]
        rows = Bucketizer(splits=bounds, inputCol=key, outputCol=f"__range_{n}", handleInvalid="keep").transform(rows)
        # Few distinct values give few ranges: stretch them, so that their first bit halves them too.
        code = F.floor(F.col(f"__range_{n}") * (2 ** levels / len(bounds))).cast("long")
        for bit in range(levels):
            taken = F.shiftright(code, bit).bitwiseAND(F.lit(1))
            place = place + F.shiftleft(taken, bit * len(keys) + len(keys) - 1 - n)
    order = [place, F.xxhash64(*df.columns)]
    rows.repartitionByRange(files, *order).sortWithinPartitions(*order).select(*df.columns).write.mode("overwrite").parquet(path)
    return path


def key_ranges(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """For each file of a written dataset: ``file`` (its number), ``row_count``, and ``least_<key>`` and ``greatest_<key>`` of
    every key, which tell the files that a lookup has to read."""
    number = F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("int")
    ends = [end(key).alias(f"{name}_{key}") for key in keys for name, end in (("least", F.min), ("greatest", F.max))]
    return read_dataset(spark, path).groupBy(number.alias("file")).agg(F.count(F.lit(1)).alias("row_count"), *ends)
