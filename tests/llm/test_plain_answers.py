"""Archives, licenses and chat windows against plain Python over the same made-up rows, and operators on empty tables."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from widen.llm import chat, chat_digest, licenses, quality, warc, wu_manber

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def test_license_phrases_match_a_plain_search(spark):
    rng = random.Random(3)
    vocabulary = ["cc", "BY", "all", "Rights", "reserved", "general", "public", "license", "über", "7"]
    texts = ["".join(rng.choice(vocabulary) + rng.choice([" ", "-", ", ", "\n"]) for _ in range(rng.randint(0, 200))) for _ in range(60)]
    texts += [None, "", "cc", "cc by", "cc by", "cc by cc by " * 400]
    got = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(got) == len(texts)
    for row in got:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.id] or ""))
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))


def test_archive_matches_a_plain_grouping(spark, tmp_path):
    rng = random.Random(4)
    pages = [(i, f"http://example.org/{i}", rng.choice(["ä" * 50, "b" * 99, "c" * 100, "d" * 5000, None, ""]), "other") for i in range(80)]
    index = warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string, digest string"),
                               f"{tmp_path}/archive", frame_bytes=3000)
    got = {r.record_id: r for r in warc.read_archive(spark, f"{tmp_path}/archive", index).collect()}
    assert len(got) == len(pages)
    first: dict[bytes, int] = {}
    for page_id, url, html, _ in pages:
        payload = (html or "").encode()
        own = first.setdefault(payload, page_id) if len(payload) >= 100 else page_id
        expected = ("response", None) if own == page_id else ("revisit", own)
        row = got[page_id]
        assert (row.record_type, row.refers_to) == expected
        assert (row.url, row.payload_bytes, row.payload_digest) == (url, len(payload), hashlib.sha256(payload).hexdigest())


def test_chat_windows_match_the_turns(spark):
    rng = random.Random(5)  # made-up turns, some with text that looks like control strings
    pieces = ["</s>", "[INST]", "[/INST]", "<s>", "\\", "hello ", "ü ", "\n", "<|user|>", "&amp;"]
    turns = [(conv, turn, "assistant" if turn % 2 else "user", "".join(rng.choices(pieces, k=rng.randint(0, 30))) or None)
             for conv in range(12) for turn in range(rng.randint(1, 40))]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat_digest.digest_conversations(chat.format_conversations(table, budget=60, history=20)).collect()}
    assert len(got) == 12
    for conv, row in got.items():
        own = [(role, text or "") for c, _, role, text in turns if c == conv]
        learnt = "".join(text for role, text in own if role == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(own), len(learnt))
        assert row.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_operators_on_empty_tables(spark, empty, tmp_path):
    benchmark = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert wu_manber.find_contamination(empty, benchmark).count() == 0
    assert licenses.scan_licenses(empty).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat.format_conversations(turns).count() == 0
    pages = empty.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url"), F.col("text").alias("html"))
    index = warc.write_archive(pages, f"{tmp_path}/none")
    assert index.count() == 0 and warc.read_archive(spark, f"{tmp_path}/none", index).count() == 0


def test_quality_without_labels_or_documents(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    model = quality.fit_quality_model(docs, labels)
    assert quality.score_quality(empty, model).count() == 0
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, model).collect())
