"""Every stage of the corpus pipeline on documents built here, which carry columns named like results of operators."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(LETTERS) for _ in range(rng.randint(2, 9))) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Made-up tables: 200 clean texts, 50 that are junk, and shared passages, copies and a benchmark text among the clean."""
    rng = random.Random(3)
    passages = [prose(rng, 51) for _ in range(10)]
    item = prose(rng, 40)
    texts = [prose(rng, 120) for _ in range(200)]
    for i in range(40):
        texts[i] = texts[i] + " " + passages[i % 10] + " " + prose(rng, 60)
    texts[60] = texts[61] = texts[62]
    texts[70] = item + " " + texts[70]
    junk = ["|".join(str(rng.random()) for _ in range(60)) for _ in range(50)]
    rows = [(i, t, "en", f"s{i % 3}", len(t), 7.5, [i], f"own {i}") for i, t in enumerate([*texts, *junk])]
    folder = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double, hits array<int>, kept string") \
        .write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 200), 0) for i in range(250) if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder), passages


@pytest.fixture(scope="module")
def docs(spark, root):
    return spark.read.parquet(f"{root[0]}/documents.parquet")


def other_values_kept(found, docs) -> bool:
    same = found.select("doc_id", "lang", "score", "hits", "kept").exceptAll(docs.select("doc_id", "lang", "score", "hits", "kept"))
    return found.columns == docs.columns and same.count() == 0


def test_quality_stage_drops_junk_only(spark, root, docs):
    found = corpus_pipeline.drop_low_quality(spark, docs, root[0])
    ids = {r.doc_id for r in found.select("doc_id").collect()}
    assert other_values_kept(found, docs) and len(ids & set(range(200))) >= 195 and len(ids - set(range(200))) <= 2


def test_near_duplicate_stage_keeps_one_copy(spark, root, docs):
    found = corpus_pipeline.drop_near_duplicates(spark, docs.where("doc_id < 200"), root[0])
    assert other_values_kept(found, docs)
    assert {r.doc_id for r in found.select("doc_id").collect()} == set(range(200)) - {61, 62}


def test_passage_stage_cuts_51_words_and_nothing_else(spark, root, docs):
    clean = docs.where("doc_id < 200 AND doc_id NOT IN (60, 61, 62)")
    found = corpus_pipeline.cut_repeated_passages(spark, clean, root[0])
    before = {r.doc_id: r.text for r in clean.collect()}
    after = {r.doc_id: r for r in found.collect()}
    assert other_values_kept(found, docs) and after.keys() == before.keys()
    cut = sum(root[1][i % 10] not in after[i].text for i in range(40))
    assert cut >= 36 and all(after[i].text == before[i] for i in before if i >= 40)
    assert all(r.n_chars == len(r.text) for r in after.values())


def test_contamination_stage_drops_the_benchmark_text(spark, root, docs):
    found = corpus_pipeline.drop_contaminated(spark, docs, root[0])
    assert other_values_kept(found, docs)
    assert {r.doc_id for r in found.select("doc_id").collect()} == set(range(250)) - {70}


def test_whole_pipeline(spark, root, docs):
    found = corpus_pipeline.run(spark, root[0])
    ids = {r.doc_id for r in found.select("doc_id").distinct().collect()}
    assert set(docs.columns) <= set(found.columns) and len(ids) > 100
    assert not ids & {61, 62, 70} and len(ids - set(range(200))) <= 2
    assert found.where(F.col("kept") != F.concat(F.lit("own "), F.col("doc_id"))).count() == 0
