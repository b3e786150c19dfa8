"""Synonym sets, human profiles and search documents against dictionaries filled row by row."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests.conftest import as_bag, norm
from widen.plans import links, profiles, reports
from widen.sources.tables import Sources


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def src(request, spark, data_dir):
    return Sources(spark, f"{data_dir}/{request.param}")


def synonyms(src: Sources, species: str) -> dict[int, set]:
    texts = {r.id: r.synonym for r in src.raw(f"{species}_gene_synonym").collect()}
    held = defaultdict(set)
    for gene, synonym in src.raw(f"{species}_gene_synonym_relation").select(f"{species}_gene_id", f"{species}_gene_synonym_id").collect():
        if texts.get(synonym) is not None:
            held[gene].add(texts[synonym])
    return held


def human_profiles(src: Sources) -> dict[int, list[tuple]]:
    """The profile rows of each human gene id."""
    scores, held = defaultdict(list), synonyms(src, "human")
    for row in src.raw("gnomad_plof").collect():
        scores[row.human_gene_id].append(tuple(row))
    none = (None,) * len(src.raw("gnomad_plof").columns)
    found = defaultdict(list)
    for gene in src.raw("human_gene").collect():
        found[gene.id] += [(*score, *gene, sorted(held[gene.id])) for score in scores.get(gene.id, [none])]
    return found


@pytest.mark.parametrize("species, build", [("mouse", profiles.mouse_synonym_sets), ("human", profiles.human_synonym_sets)])
def test_synonym_sets(src, species, build):
    held = synonyms(src, species)
    assert as_bag(build(src).collect()) == as_bag((r.id, sorted(held[r.id])) for r in src.raw(f"{species}_gene").collect())


def test_human_profiles_alone_and_on_links(src):
    found = human_profiles(src)
    assert as_bag(profiles.human_gene_profile(src).collect()) == as_bag(row for rows in found.values() for row in rows)
    none = [(None,) * len(profiles.human_gene_profile(src).columns)]
    expected = Counter(tuple(norm(v) for v in (*link, *row)) for link in src.raw("ortholog").collect()
                       for row in found.get(link.human_gene_id, none))
    assert as_bag(links.ortholog_human_profile(src).collect()) == expected


def test_search_documents(src):
    held, alleles, partners = synonyms(src, "mouse"), defaultdict(set), defaultdict(set)
    symbols = {r.id: r.symbol for r in src.raw("human_gene").collect()}
    for r in src.raw("combined_adult_viability").collect():
        alleles[r.mouse_gene_id].add(r.allele_symbol)
    for r in src.raw("ortholog").collect():
        partners[r.mouse_gene_id].add(symbols.get(r.human_gene_id))
    expected = [(g.id, g.mgi_gene_acc_id, g.symbol, g.name, *(sorted(s[g.id] - {None}) for s in (held, alleles, partners)))
                for g in src.raw("mouse_gene").collect()]
    assert as_bag(reports.gene_search_documents(src).collect()) == as_bag(expected)
