"""Misspelt terms against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import defaultdict

from widen.operators.typos import typo_matches
from widen.plans.reports import resolve_gene_terms
from widen.plans.suggestions import gene_term_typos
from widen.sources.tables import Sources


def one_typo(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) < len(b):
        return any(b[:i] + b[i + 1:] == a for i in range(len(b))) if len(b) - len(a) == 1 else False
    apart = [i for i in range(len(a)) if a[i] != b[i]]
    return len(apart) == 1 or len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] + a[apart[1]] == b[apart[1]] + b[apart[0]]


def test_typo_matches_equal_comparing_all(spark):
    rng = random.Random(3)
    left, right = (["".join(rng.choices("abβ1😀", k=rng.randint(0, 6))) for _ in range(90)] + ["", None, "x" * 300 + end] for end in ("y", "z"))
    got = [tuple(r) for r in typo_matches(*(spark.createDataFrame([(t,) for t in terms], "term string") for terms in (left, right))).collect()]
    assert set(got) == {(a, b) for a in left for b in right if None not in (a, b) and one_typo(a, b)} and len(got) == len(set(got))


def test_loose_synonyms_meet_their_likeliest_terms(spark, data_dir):
    src = Sources(spark, f"{data_dir}/sf0.001")
    known = defaultdict(dict)
    for r in resolve_gene_terms(src).collect():
        known[r.species][r.term] = r.gene_ids
    got = defaultdict(list)
    for r in gene_term_typos(src).orderBy("species", "term", "rank").collect():
        assert r.term not in known[r.species] and known[r.species][r.likely_term] == r.gene_ids
        got[r.species, r.term].append(r.likely_term)
    assert got

    def digits(term):
        return [c for c in term if c in "0123456789"]

    for (species, term), found in got.items():
        near = [t for t in known[species] if one_typo(term, t)]
        assert found == sorted(near, key=lambda t: (digits(t) != digits(term), -len(t), t))[:5]
