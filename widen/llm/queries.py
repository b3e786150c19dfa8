"""The corpus operators applied to whole tables under a root folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widen.llm import (alignment, language_model, lexical_search, licenses, mixing, pivot_index, quality, repeats, repetition,
                       simhash, warc, wu_manber)
from widen.llm.staging import stored
from widen.session import work_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The documents repeated and shuffled so that a source weighs the square root of its size."""
    return mixing.mix_sources(table(spark, root, "documents"), smoothing=0.5)


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """For every 50th vector id, the 5 vectors with the largest inner products of components scaled by 256."""
    vectors = table(spark, root, "embeddings")
    component = F.transform("embedding", lambda x: x.cast("double") * 256)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(finite).select(F.col("vec_id").alias("id"), (F.col("vec_id") % 50 == 0).alias("query"),
                                        F.transform(component, lambda x: F.floor(x)).alias("vector"))
    return pivot_index.top_inner_products(rows, k=5)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, by a model that never sees a third of the labels."""
    docs = table(spark, root, "documents")
    held_out = F.coalesce(quality.crc_remainder("doc_id", 3) == 1, F.lit(False))
    model = quality.fit_quality_model(docs, table(spark, root, "labels").where(~held_out))
    return quality.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to an archive and read back from it."""
    folder = work_dir(spark, "archive")
    index = warc.write_archive(table(spark, root, "pages"), folder)
    return warc.read_archive(spark, folder, index).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document: fingerprints of 3-word shingles, 2 bits apart at most."""
    groups = simhash.near_duplicate_groups(table(spark, root, "documents"), shingle=3, max_bits=2)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), F.col("component").alias("component_id"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """The log10 probability of every document under models of nine tenths of the corpus."""
    learn = quality.crc_remainder("doc_id", 10) != 0
    scored = language_model.score_texts(table(spark, root, "documents"), learn)
    return scored.select(F.col("id").alias("doc_id"), (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document stand in 13-word windows of benchmark texts."""
    found = wu_manber.find_contamination(table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items_sha256",
                        "contaminated")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without 400-byte strings that occur more than once."""
    found = repeats.remove_repeats(table(spark, root, "documents").select("doc_id", "text"), length=400)
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License labels of every document."""
    return licenses.scan_licenses(table(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def token_alignment(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer line up in every document.

    ``tokenizer_dir`` holds the tokenizers' files; it defaults to the environment variable ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = alignment.align_texts(table(spark, root, "documents"), *paths).withColumn("groups_sha256", digest).drop("groups")
    counted = alignment.with_corpus_counts(stored(aligned, "aligned"), alignment.piece_count(paths[1]))
    return counted.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256",
                          "n_overlaps")


def repetition_quality(spark: SparkSession, root: str) -> DataFrame:
    """Whether every document has words enough and does not repeat itself too much."""
    found = repetition.apply_repetition_rules(table(spark, root, "documents"), also=(3,))
    repeated = F.col("repeat_words")[0]
    failed = (F.col("n_words") < 50) | (100 * repeated > 50 * F.col("n_words"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", repeated.alias("n_repeat_words"),
                        failed.alias("base_failed"), (~failed & (F.size("broken_rules") == 0)).alias("kept"), "broken_rules")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 10 documents that match each benchmark text best."""
    found = lexical_search.rank_documents(table(spark, root, "documents"), table(spark, root, "benchmark"), k=10)
    return found.withColumnRenamed("item", "item_id")
