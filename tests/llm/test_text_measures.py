"""Repetition rules, lexical search and token alignment against plain computations, on rows built here."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from widen.llm import alignment, lexical_search, mixing, repetition
from widen.llm.k2_treap import K2Treap
from widen.llm.sparse import Rows
from widen.llm.staging import single_row_batches, stored

DOCS = "doc_id long, text string, terms string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["river", "Stone", "the", "of", "a", "Über", "x9", "blue-green", "don't"]) + rng.choice(["", "s", ","])
                    for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: prose with shared and repeated passages, copies, odd characters, and rows without words."""
    rng = random.Random(8)
    texts = [prose(rng, rng.randint(3, 150)) for _ in range(40)]
    texts += [texts[3]] * 4 + [texts[5] + "\n" + texts[5], "one line\n" * 9 + " \n\n", "la " * 400, "# a | b $ c\r\n# a | b $ c\r\n"]
    texts += [None, "", " \t\n", "<|endoftext|> </s> [INST]", "日本語のテキスト　です 😀", "▁ odd ▁▁", "a  b   c d", "é" * 90, "\x00\x01 \x7f"]
    return [*((i, t, "clash") for i, t in enumerate(texts)), (3, texts[3], None), (None, texts[7], "clash"), (7, "other river", None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5).withColumn("pairs", F.lit(1)).withColumn("n_words", F.lit("clash"))


def repeats_by_hand(words: list[str], n: int) -> tuple[int, int]:
    grams = Counter(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    inside = {j for i in range(len(words) - n + 1) if grams[tuple(words[i:i + n])] > 1 for j in range(i, i + n)}
    return len(inside), sum(len(words[j]) for j in inside)


def test_repetition_matches_counting(spark, docs, rows):
    expected = Counter()
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = text.split("\n")
        again = [x for i, x in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", x) and x in lines[:i]]
        chars = sum(map(len, words))
        by_size = {n: repeats_by_hand(words, n) for n in (3, 5, 8)}
        line_chars = sum(len(re.sub(r"[\x20\x09-\x0D]", "", x)) for x in again)
        broken = [name for name, part, limit in (("repeated_lines", line_chars, 0.2), ("repeated_5_grams", by_size[5][1], 0.15),
                                                 ("repeated_8_grams", by_size[8][1], 0.12)) if chars and part / chars > limit]
        expected[doc_id, len(words), chars, len(re.findall(r"[#*$%&|<>]", text)), len(again), line_chars,
                 tuple(v[0] for v in by_size.values()), tuple(v[1] for v in by_size.values()), tuple(broken)] += 1
    found = repetition.apply_repetition_rules(docs, {5: 0.15, 8: 0.12}, 0.2, also=(3,))
    assert Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in found.collect()) == expected
    assert repetition.apply_repetition_rules(docs.limit(0)).count() == 0


@given(st.data())
@settings(max_examples=100, deadline=None)
def test_treap_finds_the_best_columns(data):
    grid = np.array(data.draw(st.lists(st.lists(st.integers(0, 5), min_size=9, max_size=9), min_size=1, max_size=12)))
    at = np.nonzero(grid)
    if len(at[0]):
        rows = np.array(sorted(data.draw(st.sets(st.integers(0, len(grid) - 1), min_size=1))))
        weights = np.arange(1, len(rows) + 1)
        k = data.draw(st.integers(1, 6))
        scores = weights @ grid[rows]
        least = max([1, *sorted(scores[scores > 0])[-k:][:1]]) if (scores > 0).sum() >= k else 1
        found = K2Treap.build(*at, grid[at]).best_columns(rows, weights, k)
        assert sorted(zip(*map(np.ndarray.tolist, found))) == [(i, s) for i, s in enumerate(scores.tolist()) if s >= least]


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


@pytest.mark.parametrize("points, block_terms", [(1 << 21, 1 << 20), (40, 3)])
def test_search_matches_scoring_every_document(spark, docs, rows, points, block_terms):
    items = [(1, "The BLUE river"), (2, "stones, Über a don"), (2, "x9"), (3, None), (4, ""), (5, "absent"), (None, "green river"), (1, "The BLUE river")]
    bags = [(i, Counter(terms_of(t))) for i, t, _ in rows if terms_of(t)]
    n_docs, length = len(bags), sum(sum(b.values()) for _, b in bags)
    holding = Counter(t for _, b in bags for t in b)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(terms_of(text))
    expected = []
    for item, terms in wanted.items():
        scored = []
        for doc_id, bag in bags:
            m = 10 + 90 * sum(bag.values()) * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (1_000_000_000 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in terms if t in bag)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0))
        expected += [(item, rank, None if missing else doc_id, -s) for rank, (s, missing, doc_id) in enumerate(sorted(scored)[:4], 1)]
    size = lexical_search.corpus_size(docs)
    assert size == (n_docs, length)
    found = lexical_search.search_index(lexical_search.build_index(docs, *size, points=points),
                                        spark.createDataFrame(items, "item_id long, text string"), size[0], k=4, block_terms=block_terms)
    assert Counter(map(tuple, found.collect())) == Counter(expected)


def test_index_shards_are_held_one_at_a_time(spark, docs):
    """A shard takes megabytes, so files and batches give a task one of them, not all that it searches."""
    index = lexical_search.stored_index(docs.coalesce(1), *lexical_search.corpus_size(docs), points=8)
    groups = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in index.inputFiles()]
    sizes = [g.row_group(i).num_rows for g in groups for i in range(g.num_row_groups)]
    assert len(sizes) > 2 and set(sizes) == {1}

    def rows(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)])], ["n"])

    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    with single_row_batches(spark):
        assert {r.n for r in index.select("height").coalesce(1).mapInArrow(rows, "n long").collect()} == {1}
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before


def test_search_without_documents_or_items(spark, docs):
    items = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0


@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 3), st.integers(1, 9)), max_size=20),
       st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5), st.integers(1, 9)), max_size=20), st.integers(1, 50))
@settings(max_examples=100, deadline=None)
def test_sparse_product_matches_dense(left, right, at_once):
    def both(entries, height, width):
        dense = np.zeros((height, width), np.int64)
        for r, c, v in entries:
            dense[r, c] += v
        r, c, v = np.array(entries, np.int64).reshape(-1, 3).T
        return dense, Rows.of(r, c, v, height, width)

    (a, a_rows), (b, b_rows) = both(left, 5, 4), both(right, 4, 6)
    product = a_rows.times(b_rows, at_once)
    dense = np.zeros((5, 6), np.int64)
    dense[product.entry_rows, product.columns] = product.values
    assert (dense == a @ b).all()


@pytest.mark.parametrize("share", [1e-6, 0.002, 1.0])
def test_alignment_matches_byte_offsets(spark, docs, rows, share):
    paths = [f"{os.environ['TOKENIZER_DIR']}/{name}" for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    pair = alignment.TokenizerPair(*paths)
    width = len(pair.bytes_b)
    byte_level = Tokenizer.from_file(paths[0])
    byte_level.encode_special_tokens = True
    texts, linked = [], Counter()
    for doc_id, text, _ in rows:
        a, b = byte_level.encode(" " + (text or ""), add_special_tokens=False).ids, pair.b.encode(text or "")
        whole = (" " + text).encode() if text else None
        if whole != b"".join(pair.bytes_a[t] for t in a) or whole != b"".join(pair.bytes_b[t] for t in b):
            a, b = [], []
        groups, i, j, left, right = [([], [])], 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if left <= right:
                groups[-1][0].append(a[i])
                left, i = left + len(pair.bytes_a[a[i]]), i + 1
            else:
                groups[-1][1].append(b[j])
                right, j = right + len(pair.bytes_b[b[j]]), j + 1
            if left == right:
                groups.append(([], []))
        groups.pop()
        links = Counter((x, y) for g in groups for x in g[0] for y in g[1])
        linked.update(links.keys())
        texts.append((doc_id, len(a), len(b), groups, links))
    most = Counter()
    for (x, _), n in linked.items():
        most[x] = max(most[x], n)
    expected = Counter(
        (doc_id, n_a, n_b, len(groups), ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups), links.total(),
         sum(n for p, n in links.items() if linked[p] == most[p[0]]), sum(n * linked[p] for p, n in links.items()))
        for doc_id, n_a, n_b, groups, links in texts)
    assert sum(t[1] > 0 for t in texts) > 40
    aligned = stored(alignment.align_texts(docs, *paths), "aligned")
    found = alignment.with_corpus_counts(aligned, width, share)
    assert Counter((r.id, r.n_a, r.n_b, r.n_groups, r.groups, r.n_links, r.n_best, r.count_sum) for r in found.collect()) == expected
    assert alignment.with_corpus_counts(alignment.align_texts(docs.limit(0), *paths), width).count() == 0


@pytest.mark.parametrize("rate", [0.7, 40.0, 5000.0])
def test_copies_follow_the_poisson_distribution(spark, rate):
    texts = 2000 if rate < 100 else 60
    rows = [(i, "ab", "asked") for i in range(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    counts = docs.select("doc_id").join(mixing.mix_sources(docs, {"asked": 1}, epochs=rate).groupBy("doc_id").count(), "doc_id", "left")
    found = np.array([r["count"] or 0 for r in counts.collect()])
    assert abs(found.mean() - rate) < 5 * (rate / texts) ** 0.5
    assert 0.3 * rate < found.var() < 2 * rate if texts < 100 else 0.85 * rate < found.var() < 1.15 * rate
    if rate < 1:
        exact = [math.exp(-rate) * rate ** k / math.factorial(k) for k in range(4)]
        assert all(abs((found == k).mean() - p) < 0.05 for k, p in enumerate(exact))


def test_one_text_a_million_times(spark):
    docs = spark.createDataFrame([(1, "ab", "small")], "doc_id long, text string, source string")
    assert abs(mixing.mix_sources(docs, {"small": 1}, epochs=1e6).count() - 1e6) < 6000
