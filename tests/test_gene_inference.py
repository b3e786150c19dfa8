"""Overlaps, similar sets, confidence, spread evidence, enrichment and releases against plain computations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from widen.operators.intervals import overlapping_pairs
from widen.operators.similarity import most_similar_sets
from widen.plans import confidence, enrichment, propagation
from widen.sources.tables import Sources


class Tables(Sources):
    """Tables made up for a test, over the smallest stored ones."""

    def __init__(self, spark, root, **tables):
        super().__init__(spark, root)
        self._raw.update(tables)


def test_overlaps_match_comparing_all(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice("XY"), s, s + rng.choice([0, 1, 5, 40, 3000, 1 << 33])) for i, s in enumerate(rng.randint(-50, 900) for _ in range(150))]
    rows += [(900, None, 1, 5), (901, "X", None, 5), (902, "X", 9, 3), (903, "Z", 1, 2), (904, "X", rows[0][2], rows[0][3])]
    whole = [r for r in rows if None not in r and r[2] <= r[3]]
    expected = Counter((a[0], b[0], min(a[3], b[3]) - max(a[2], b[2]) + 1) for a in whole for b in whole
                       if a[0] < b[0] and a[1] == b[1] and max(a[2], b[2]) <= min(a[3], b[3]))
    df = spark.createDataFrame(rows, "id long, c string, s long, e long")
    got = Counter((min(r.a, r.b), max(r.a, r.b), r.shared) for r in overlapping_pairs(df, "id", "c", "s", "e").collect())
    assert got == expected
    assert overlapping_pairs(df.limit(0), "id", "c", "s", "e").count() == 0


def test_overlaps_keep_columns_of_both_rows(spark):
    """What is known of a row comes with its pairs, which are then not joined to anything."""
    df = spark.createDataFrame([(1, "X", 0, 9, "a"), (2, "X", 5, 7000, None), (3, "X", 8, 8, "c")], "id long, c string, s long, e long, note string")
    notes = {1: "a", 2: None, 3: "c"}
    got = [(r.a, r.b, r.a_note, r.b_note) for r in overlapping_pairs(df, "id", "c", "s", "e", keep=["note"]).collect()]
    assert {frozenset(r[:2]) for r in got} == {frozenset(p) for p in ((1, 2), (1, 3), (2, 3))}
    assert got == [(a, b, notes[a], notes[b]) for a, b, _, _ in got]


@pytest.mark.parametrize("frequent", [0, 3, 1000])
def test_similar_sets_match_comparing_all(spark, frequent):
    rng = random.Random(6)
    left, right = ([(i, rng.sample("aaabcdefghijklmnop"[2:], rng.randint(1, 6))) for i in range(n)] for n in (25, 40))
    expected = set()
    for i, a in left:
        scored = sorted((-len(set(a) & set(b)) / len(set(a) | set(b)), j, tuple(sorted(set(a) & set(b)))) for j, b in right if set(a) & set(b))
        expected |= {(i, rank, j, same, round(-s, 9)) for rank, (s, j, same) in enumerate(scored[:4], 1)}
    frames = [spark.createDataFrame(rows, "id long, items array<string>") for rows in (left, right)]
    found = most_similar_sets(*frames, k=4, frequent=frequent).collect()
    assert {(r.id, r.rank, r.other, tuple(r.shared), round(r.similarity, 9)) for r in found} == expected and len(found) == len(expected)


def test_a_huge_set_of_frequent_elements_is_not_paired_up(spark):
    """Small sets of two elements each, and one set that holds them all: listing its pairs of elements would take billions of rows."""
    n = 40_000
    small = spark.range(n).select("id", F.transform(F.array(F.col("id") * 2, F.col("id") * 2 + 1), lambda x: x.cast("string")).alias("items"))
    huge = small.select(F.explode("items").alias("item")).agg(F.lit(-1).cast("long").alias("id"), F.collect_list("item").alias("items"))
    found = most_similar_sets(small, small.unionByName(huge), k=1, frequent=1)
    assert found.where("id = other AND rank = 1 AND similarity = 1 AND size(shared) = 2").count() == n == found.count()


def test_confidence_matches_plain_iteration(spark, data_dir, tmp_path):
    src = Sources(spark, f"{data_dir}/odd")
    rows = {r.id: sorted({x.strip().lower() for x in (r.support or "").split(",")} - {""}) for r in src.raw("ortholog").collect()}
    names = sorted({s for v in rows.values() for s in v})
    held = {i: np.isin(names, v) for i, v in rows.items() if v}
    named = np.array(list(held.values()), float)
    c, old = (named.sum(1) + 1) / (len(names) + 2), None
    while True:
        right, wrong = (c @ named + 1) / (c.sum() + 2), ((1 - c) @ named + 1) / ((1 - c).sum() + 2)
        new = np.array([*right, *wrong, (c.sum() + 1) / (len(c) + 2)])
        odds = np.log(new[-1] / (1 - new[-1])) + named @ np.log(right / wrong) + (1 - named) @ np.log((1 - right) / (1 - wrong))
        c = 1 / (1 + np.exp(-odds))
        if old is not None and (abs(new - old) <= 1e-9 * old).all():
            break
        old = new
    expected = dict(zip(held, c))
    got = {r.o_id: r.confidence for r in confidence.link_confidence(src, f"{tmp_path}/rates").collect()}
    assert got.keys() == rows.keys() and {i for i, v in got.items() if v is None} == rows.keys() - expected.keys()
    assert all(got[i] == pytest.approx(v, rel=1e-6) for i, v in expected.items())
    rates = {r.source: (r.right_rate, r.wrong_rate) for r in spark.read.parquet(f"{tmp_path}/rates").collect()}
    assert list(rates) and all(rates[s] == pytest.approx((a, b), rel=1e-6) for s, a, b in zip(names, right, wrong))
    none = Tables(spark, f"{data_dir}/odd", ortholog=src.raw("ortholog").withColumn("support", F.lit(" , ")))
    assert {r.confidence for r in confidence.link_confidence(none, f"{tmp_path}/none").collect()} == {None}


def test_spread_evidence_solves_the_equations(spark, data_dir):
    src = Sources(spark, f"{data_dir}/sf0.001")
    calls = defaultdict(list)
    for r in src.raw("combined_adult_viability").where("category IS NOT NULL AND mouse_gene_id IS NOT NULL").collect():
        calls[r.mouse_gene_id].append(r.category.strip().lower() == "lethal")
    value = {g: np.mean(v) for g, v in calls.items()}
    average = np.mean(list(value.values()))
    weights = defaultdict(int)
    for r in src.raw("ortholog").where("mouse_gene_id IS NOT NULL AND human_gene_id IS NOT NULL AND support_count > 0").collect():
        pair = ("mouse", r.mouse_gene_id), ("human", r.human_gene_id)
        weights[pair] = max(weights[pair], r.support_count)
    place = {g: i for i, g in enumerate(sorted({g for pair in weights for g in pair}))}
    left, right = np.eye(len(place)), np.full(len(place), average)
    for (m, h), w in weights.items():
        for a, b in ((m, h), (h, m)):
            left[place[a], place[a]] += w
            left[place[a], place[b]] -= w
    for g, i in place.items():
        if g[0] == "mouse" and g[1] in value:
            left[i], right[i] = np.eye(len(place))[i], value[g[1]]
    exact = np.linalg.solve(left, right)
    got = {(r.species, r.gene_id): r for r in propagation.spread_lethality_evidence(src).collect()}
    assert got.keys() == place.keys()
    for g, i in place.items():
        assert got[g].called == (g[0] == "mouse" and g[1] in value) and got[g].score == pytest.approx(exact[i], rel=1e-4, abs=1e-12)
    silent = Tables(spark, f"{data_dir}/sf0.001", combined_adult_viability=src.raw("combined_adult_viability").limit(0))
    assert {r.score for r in propagation.spread_lethality_evidence(silent).collect()} == {None}


def test_tail_probability_matches_fractions():
    for total, marked, drawn in ((9, 4, 5), (30, 12, 7), (400, 90, 210), (5, 5, 3), (6, 0, 2)):
        for hits in range(0, drawn + 1):
            exact = sum(comb(marked, k) * comb(total - marked, drawn - k) for k in range(hits, drawn + 1)) / comb(total, drawn)
            assert enrichment.tail_probability(hits, drawn, marked, total) == pytest.approx(exact, rel=1e-9, abs=1e-13)


def test_q_values_match_their_definition(spark):
    rng = random.Random(2)
    p = [rng.choice([1.0, 0.0, rng.random(), rng.random() ** 9, 0.25]) for _ in range(300)]
    shares = {x: x * len(p) / sum(y <= x for y in p) for x in p}
    rows = enrichment.with_q_values(spark.createDataFrame([(i, x) for i, x in enumerate(p)], "i int, p_value double")).collect()
    assert len(rows) == len(p)
    assert all(r.q_value == pytest.approx(min(v for x, v in shares.items() if x >= r.p_value)) for r in rows)


def test_enrichment_counts_each_gene_once(spark, data_dir):
    links = [(1, 1, "max", "max"), (2, 1, "max", "max"), (3, 2, "max", "max"), (4, 3, "no", "max"), (5, 4, "max", "max"), (None, 5, "max", "max")]
    calls = [(1, "viable"), (2, " Lethal"), (3, "viable"), (4, "lethal"), (5, None)]
    notes = [("idg", 1, "Kinase"), ("idg", 1, " kinase "), ("idg", 2, "kinase"), ("idg", 3, "kinase"), ("idg", 2, " "), ("pharos", 2, "other")]
    src = Tables(spark, f"{data_dir}/odd",
                 ortholog=spark.createDataFrame(links, "mouse_gene_id long, human_gene_id long, is_max_human_to_mouse string, is_max_mouse_to_human string"),
                 combined_adult_viability=spark.createDataFrame(calls, "mouse_gene_id long, category string"),
                 human_annotation=spark.createDataFrame(notes, "source string, human_gene_id long, family string").select(
                     "*", *[F.lit(None).cast("string").alias(c) for c in ("tdl", "haploinsufficiency", "triplosensitivity", "location_sortable", "locus_group")]))
    assert [tuple(r) for r in enrichment.lethality_enrichment(src).collect()] == [("family", "kinase", 2, 1, 1.0, 1.0)]
