"""Corpus operators against brute force, round trips and held-out accuracy, on rows built here."""

from __future__ import annotations

import io
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from widen.llm import (boosted_trees, byte_trie, chat, chat_digest, language_model, licenses, mixing, pivot_index, quality,
                       repeats, simhash, suffix_array, warc, wu_manber, zstd_bundle)

DOCS = "doc_id long, text string, source string"


def words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("abcdefgh") * rng.randint(1, 3) + rng.choice("xyz") for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: prose, copies, near copies, shared passages, and odd rows."""
    rng = random.Random(5)
    texts = [words(rng, rng.randint(5, 120)) for _ in range(60)]
    texts += [texts[0]] * 5 + [texts[1] + " more"] + [texts[2][:200] + "Ä" + texts[3]]
    texts += [None, "", " ", "is " * 300, "Über All RIGHTS reserved. CC-BY, cc by"]
    out = [(i, t, "hot" if i % 3 else "rare") for i, t in enumerate(texts)]
    return [*out, out[4], (900, texts[5], None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).withColumn("score", F.lit("a clashing name")).withColumn("removed", F.lit(1))


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@given(st.lists(st.binary(max_size=40) | st.text("ab", max_size=40).map(str.encode), max_size=5), st.integers(1, 6))
@settings(max_examples=150, deadline=None)
def test_repeated_starts_match_counting(texts, length):
    counts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    expected = [[i for i in range(len(t) - length + 1) if counts[t[i:i + length]] > 1] for t in texts]
    assert [found.tolist() for found in suffix_array.repeated_starts(texts, length)] == expected if texts else True


def test_one_of_each_near_duplicate_group_stays(spark):
    one, other, third = (words(random.Random(seed), 80) for seed in (1, 2, 3))
    rows = [(1, one, "a"), (1, other, "b"), (2, one, "c"), (3, other, "d"), (None, one, "e"), (None, third, "f"), (None, third, "f")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, DOCS), "")
    assert sorted(r.source for r in kept.collect()) == ["a", "b", "f"]


@pytest.mark.parametrize("length, key_bytes", [(64, 1 << 23), (64, 0), (75, 0), (75, 700)])
def test_removed_repeats_match_counting(docs, rows, empty, length, key_bytes):
    texts = [(t or "").encode() for _, t, _ in rows]
    counts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    expected = Counter()
    for (doc_id, _, _), t in zip(rows, texts):
        gone = {j for i in range(len(t) - length + 1) if counts[t[i:i + length]] > 1
                for j in range(i, i + length)}
        expected[doc_id, bytes(b for j, b in enumerate(t) if j not in gone)] += 1
    found = repeats.remove_repeats(docs, length=length, anchor=16, shard_bytes=2000, key_bytes=key_bytes)
    assert Counter((r.doc_id, bytes(r.kept)) for r in found.collect()) == expected
    assert repeats.remove_repeats(empty, length=length, anchor=16, key_bytes=key_bytes).count() == 0


def test_near_duplicate_groups_match_all_pairs(docs, rows, empty):
    prints = [simhash.simhash((t or "").encode(), 3) & (2 ** 64 - 1) for _, t, _ in rows]
    label = [r[0] for r in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            least = min(label[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
            changed |= least < label[i]
            label[i] = min(label[i], least)
    got = simhash.near_duplicate_groups(docs).collect()
    assert Counter((r.id, r.component) for r in got) == Counter((r[0], c) for r, c in zip(rows, label))
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_dense_fingerprints_are_linked(spark):
    values = [sum(1 << b for b in bits) for bits in ([], [63], [63, 0], [63, 0, 8, 17], [63, 0, 8], [1, 2, 3, 4, 5, 6])]
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 2).collect()
    assert {v for r in links for v in r} == set(signed[:5])
    assert all(((a ^ b) & (2 ** 64 - 1)).bit_count() <= 64 for a, b in links)


def test_top_inner_products_are_exact(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-300, 300, (400, 8))
    vectors[100:220] = vectors[7]
    data = [(i, v.tolist(), i % 20 == 0) for i, v in enumerate(vectors)] + [(None, [1] * 8, True), (999, None, True)]
    got = pivot_index.top_inner_products(spark.createDataFrame(data, "id long, vector array<long>, query boolean"),
                                         k=5, pivots=6, annulus_rows=32, block_queries=7).collect()
    expected = set()
    for q in range(0, 400, 20):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        expected |= {(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_top_inner_products_skip_distant_annuli(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    vectors = centres[rng.integers(0, 12, 1200)] + rng.normal(scale=0.03, size=(1200, 16))
    vectors = np.floor(vectors / np.linalg.norm(vectors, axis=1)[:, None] * 256).astype(int)
    rows = spark.createDataFrame([(i, v.tolist(), i % 50 == 0) for i, v in enumerate(vectors)],
                                 "id long, vector array<long>, query boolean")
    compared = spark.sparkContext.accumulator(0)
    got = pivot_index.top_inner_products(rows, pivots=24, annulus_rows=32, compared=compared).collect()
    expected = set()
    for q in range(0, 1200, 50):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(1200), -scores)) if i != q][:5]
        expected |= {(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)}
    assert {tuple(r) for r in got} == expected
    assert 0 < compared.value < 24 * 1200 / 4


def test_top_inner_products_of_an_empty_table(spark):
    assert pivot_index.top_inner_products(spark.createDataFrame([], "id long, vector array<long>, query boolean")).count() == 0


def test_contamination_matches_word_windows(docs, rows, spark):
    items = [(1, " ".join(rows[6][1].split()[:20])), (2, "is is"), (3, None), (None, rows[8][1]), (4, "")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (16 << 20, 20):
        for r in wu_manber.find_contamination(docs, bench, window=5, block_bytes=block_bytes).collect():
            own, hit, found = wu_manber.words_of((r.text or "").encode()), set(), set()
            for item, text in items:
                w = wu_manber.words_of((text or "").encode())
                n = min(5, len(w))
                for window in ({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else ()):
                    at = [i for i in range(len(own) - n + 1) if tuple(own[i:i + n]) == window]
                    hit |= {j for i in at for j in range(i, i + n)}
                    found |= {str(item)} if at and item is not None else set()
            assert (r.n_words, r.n_hit, r["items"]) == (len(own), len(hit), sorted(found))


def test_repeated_pairs_are_no_license(spark):
    line = "Licensed under the Apache License, Version 2.0"
    texts = ["4.0 " * 4, "2.0 " * 6, line + " 2.0" * 20, "2.0 " * 20 + line, line + " 2.0" * 20 + " " + line, line]
    table = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    got = {r.id: r for r in licenses.scan_licenses(table).collect()}
    assert [got[i].labels for i in range(6)] == ["", "", *["apache-2.0"] * 4]
    assert [len(got[i].spans) for i in range(6)] == [0, 0, 1, 1, 2, 1]
    assert got[0].score == 0.2 and got[2].score == 1


def test_licenses_found_with_small_changes(spark, docs):
    texts = ["CC-BY and cc by; all rights reserved", "Released, under the fine MIT License", "the license", None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.id: r for r in licenses.scan_licenses(table).collect()}
    assert (got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels) == (3, 0, 5, "cc-by,reserved")
    assert (got[1].base_labels, got[1].labels, got[1].score) == ("", "mit", 0.75)  # 3 of 4 pairs stand, a word apart
    assert licenses.scan_licenses(table, least_cover=0.9).where("id = 1").first().labels == ""
    assert got[3].n_words == got[4].n_words == 0 and got[3].first_word is None
    assert licenses.scan_licenses(docs).count() == docs.count()


@given(st.text(alphabet="\\<>|[]/sINT", max_size=30) | st.sampled_from(chat.CONTROLS).map(lambda c: c[0] + "\\" + c[1:] + c))
@settings(deadline=None)
def test_escape_round_trip(text):
    assert chat.unescape(chat.escape(text)) == text
    assert not any(c in chat.escape(text) for c in chat.CONTROLS)


def test_windows_hold_each_answer_once(spark):
    # made-up turns, one of them with control strings of a chat template
    turns = [(1, t, ("system", "user", "assistant")[min(t, 1 + t % 2)], f"turn {t} <|end|> " + "x" * t) for t in range(40)]
    table = spark.createDataFrame([*turns, (2, None, None, None), (2, 1, "assistant", "")], "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(table, budget=60, history=20)
    found = [r for r in windows.collect() if r.conv_id == 1]
    assert len(found) > 3 and all(r.n_tokens <= 60 and chat.turns_of(r.text)[0][0] == "system" for r in found)
    new = [t for r in found for t in chat.turns_of(r.text)[r.n_repeated:]]
    assert new == [(t[2], t[3]) for t in turns]
    learnt = "".join(chat.unescape(r.text[s.start:s.end]) for r in found for s in r.loss)
    assert learnt == "".join(t[3] for t in turns if t[2] == "assistant")
    digests = {r.conv_id: r.n_turns for r in chat_digest.digest_conversations(windows).collect()}
    assert digests == {1: 40, 2: 2}


def test_archive_round_trip(spark, tmp_path):
    html = [None, "", "short", "short", "long\r\n\r\n" * 40, "long\r\n\r\n" * 40, "é" * 300]
    pages = spark.createDataFrame([(i, f"http://a/{i}\n%0A" if i else None, h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    index = warc.write_archive(pages, str(tmp_path / "archive"), frame_bytes=300)
    got = {r.record_id: r for r in warc.read_archive(spark, str(tmp_path / "archive")).collect()}
    assert {i: r.url for i, r in got.items()} == {r.page_id: r.url for r in pages.collect()}
    assert [got[i].refers_to for i in range(7)] == [None] * 5 + [4, None]
    assert all(bytes(got[i].payload).decode() == (h or "") for i, h in enumerate(html) if i != 5)
    assert [r.record_id for r in warc.read_archive(spark, str(tmp_path / "archive"), index.where("record_id = 6")).collect()] == [6]


def test_bundle_reads_single_frames():
    out = io.BytesIO()
    writer = zstd_bundle.BundleWriter(out, frame_bytes=10)
    places = [writer.add(r) for r in (b"12345", b"67890", b"abc", b"x" * 50)]
    writer.finish()
    reader = zstd_bundle.BundleReader(out, len(out.getvalue()))
    assert places == [(0, 0), (0, 5), (1, 0), (2, 0)]
    assert [reader.frame(i) for i in range(3)] == [b"1234567890", b"abc", b"x" * 50]


def test_byte_probabilities_sum_to_one(spark, docs):
    learnt = language_model.count_contexts(docs.withColumn("learnt", F.lit(True)), order=4)
    near = [b"    ", b"   a", b" aax", b"zzzz", b"  is"]
    asked = [((int.from_bytes(context, "big") << 8) + byte, 0, 0) for context in near for byte in range(256)]
    counts = learnt.unionByName(spark.createDataFrame(asked, "code long, uses long, learnt long"))
    coded = language_model.code_contexts(counts.groupBy("code").agg(F.sum("uses").alias("uses"), F.sum("learnt").alias("learnt")), 4)
    sums = {r.context: r.p for r in coded.groupBy(F.shiftright("code", 8).alias("context")).agg(F.sum(F.pow(F.lit(10.0), "log")).alias("p")).collect()}
    for context in near:
        assert abs(sums[int.from_bytes(context, "big")] - 1) < 1e-9


def test_scores_use_every_counted_context(docs):
    def scores(share):
        return sorted((r.id or 0, round(r.score, 6)) for r in language_model.score_texts(docs, F.col("doc_id") % 4 != 0, context_share=share).collect())

    assert scores(0.01) == scores(0) == scores(1)


def test_order_of_words_counts(spark):
    texts = ["red fox blue owl " * 20, "red fox blue owl", "red owl blue fox"]
    table = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    got = {r.id: r for r in language_model.score_texts(table, F.col("doc_id") == 0).collect()}
    assert got[1].base_score == pytest.approx(got[2].base_score) and got[1].score > got[2].score + 1


def test_word_scores_match_counting(docs, rows, empty):
    def tokens(text):
        return [*(text or "").encode().lower().split(), byte_trie.END]

    counts = Counter(w for i, t, _ in rows if i % 4 for w in tokens(t))
    total = counts.total()
    got = language_model.score_texts(docs, F.col("doc_id") % 4 != 0, word_share=0.01)
    expected = Counter()
    for i, t, _ in rows:
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens(t))
        expected[i, len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), round(base, 6)] += 1
    assert Counter((r.id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got.collect()) == expected
    assert language_model.score_texts(empty, F.lit(True)).count() == 0


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(2)
    x = rng.random((4000, 4))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.3)).astype(float)
    model = boosted_trees.fit(x[:3000], y[:3000], trees=40)
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95


def test_quality_on_held_out_texts(spark):
    rng = random.Random(9)
    data = [(i, words(rng, 40) if i % 2 else "# | " * rng.randint(10, 40) + words(rng, 5)) for i in range(400)] + [(500, None), (501, "")]
    table = spark.createDataFrame(data, "doc_id long, text string").withColumn("score", F.lit("old"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(3, 0), (None, 1), (5, None)], "doc_id long, quality int")
    scored = quality.score_quality(table, quality.fit_quality_model(table, labels)).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.doc_id % 2) for r in scored if 200 <= r.doc_id < 400]) > 0.95
    assert all(0 <= r.score <= 1 for r in scored) and len(scored) == 402


def test_mixture_reaches_its_weights(spark, docs, empty):
    table = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("word").alias("text"),
                                       F.when(F.col("id") % 10 == 0, "a").when(F.col("id") % 10 < 9, "b").alias("source"))
    got = {r.source: r["count"] for r in mixing.mix_sources(table, {"a": 3, "b": 1}).groupBy("source").count().collect()}
    assert set(got) == {"a", "b"} and abs(got["a"] / 15_000 - 1) < 0.05 and abs(got["b"] / 5_000 - 1) < 0.05
    copies = Counter(r["count"] for r in mixing.mix_sources(table, {"a": 1}).groupBy("doc_id").count().collect())
    assert len(copies) > 10  # a mean of ten copies spreads as a Poisson distribution does
    assert mixing.mix_sources(docs).columns == [*docs.columns, "mix_copy"]
    assert mixing.mix_sources(empty).count() == 0
