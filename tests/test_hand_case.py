"""A hand-worked catalogue small enough to check every row by eye."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import as_bag
from widen.operators.columns import exclude
from widen.plans import links, profiles
from widen.sources.tables import Sources, load_prefixed

T0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)

SCHEMAS = {
    "mouse_gene": "id bigint, mgi_gene_acc_id string, ensembl_gene_acc_id string, symbol string, name string, "
                  "type string, subtype string, mgi_chromosome string, mgi_start bigint, mgi_stop bigint",
    "human_gene": "id bigint, hgnc_acc_id string, ensembl_gene_acc_id string, symbol string, name string",
    "ortholog": "id bigint, mouse_gene_id bigint, human_gene_id bigint, category string, support string, "
                "support_count bigint, is_max_human_to_mouse string, is_max_mouse_to_human string",
    "fusil": "id bigint, ortholog_id bigint, mouse_gene_id bigint, bin string, bin_code string",
    "combined_adult_viability": "id bigint, mouse_gene_id bigint, allele_accession_id string, "
                                "allele_symbol string, category string, updated_at timestamp",
    "mouse_gene_synonym": "id bigint, mgi_gene_acc_id string, synonym string",
    "mouse_gene_synonym_relation": "mouse_gene_id bigint, mouse_gene_synonym_id bigint",
    "human_gene_synonym": "id bigint, hgnc_acc_id string, synonym string",
    "human_gene_synonym_relation": "human_gene_id bigint, human_gene_synonym_id bigint",
    "gnomad_plof": "id bigint, human_gene_id bigint, oe_lof double, oe_lof_lower double, oe_lof_upper double, "
                   "oe_mis double, oe_mis_lower double, oe_mis_upper double, oe_syn double, oe_syn_lower double, "
                   "oe_syn_upper double, pli double",
    "mouse_mapping_filter": "id bigint, mouse_gene_id bigint, note string",
    "human_mapping_filter": "id bigint, human_gene_id bigint, note string",
}


def _pad(table: str, *values):
    n = len(SCHEMAS[table].split(","))
    return tuple(values) + (None,) * (n - len(values))


ROWS = {
    "mouse_gene": [_pad("mouse_gene", i) for i in (1, 2, 3)],
    "human_gene": [_pad("human_gene", i) for i in (10, 20)],
    "ortholog": [_pad("ortholog", 100, 1, 10), _pad("ortholog", 101, 2, 99), _pad("ortholog", 102, None, 10)],
    "fusil": [_pad("fusil", 1, 100, 1), _pad("fusil", 2, 100, 1), _pad("fusil", 3, 999, 3)],
    "combined_adult_viability": [(1, 1, "A1", "tm1", "lethal", T0), (2, 1, "A1", "tm1", "viable", T0),
                                 (3, 1, "A1", "tm1b", "viable", T0), (4, 1, "A2", "tm2", None, T0),
                                 (5, 2, None, "tm3", "viable", T0)],
    "mouse_gene_synonym": [(1, None, "a"), (2, None, "b"), (3, None, "a"), (4, None, None)],
    "mouse_gene_synonym_relation": [(1, 1), (1, 2), (1, 3), (2, 4), (3, 77)],
    "human_gene_synonym": [],
    "human_gene_synonym_relation": [],
    "gnomad_plof": [_pad("gnomad_plof", 1, 10), _pad("gnomad_plof", 2, 10), _pad("gnomad_plof", 3, 10)],
    "mouse_mapping_filter": [(1, 2, None), (2, 1, None)],
    "human_mapping_filter": [(99, 99, None)],
}


@pytest.fixture(scope="module")
def hand_root(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("hand")
    for table, schema in SCHEMAS.items():
        spark.createDataFrame(ROWS[table], schema).coalesce(1).write.parquet(f"{root}/{table}.parquet")
    return str(root)


def test_mouse_profile_by_hand(spark, hand_root):
    got = profiles.mouse_gene_profile(Sources(spark, hand_root)).select(
        "mg_id", "mgs_synonyms", "cav_allele_accession_id", "cav_allele_symbol", "cav_category").collect()
    assert as_bag(got) == as_bag([
        (1, ["a", "b"], "A1", "tm1", ["lethal", "viable"]),
        (1, ["a", "b"], "A1", "tm1b", ["lethal", "viable"]),
        (1, ["a", "b"], "A2", "tm2", []),
        (2, [], None, "tm3", []),
        (3, [], None, None, []),
    ])


def test_registered_views_serve_sql(spark, hand_root):
    load_prefixed(spark, hand_root, register=True)
    assert spark.sql("SELECT o_human_gene_id FROM ortholog JOIN mouse_gene ON mg_id = o_mouse_gene_id "
                     "ORDER BY 1").collect() == [(10,), (99,)]


def test_wide_links_groups_by_hand(spark, hand_root):
    src = Sources(spark, hand_root)
    wide = links.wide_gene_links(src)
    # link 100: 2 fusil x 3 mouse profile rows x 3 human profile rows; link 101: one row (human 99
    # missing, mouse 2 has one profile row); link 102: 1 x 1 x 3 (NULL mouse key);
    # orphans: fusil 3, mouse gene 3 (one profile row), human gene 20 (one profile row).
    assert wide.count() == 18 + 1 + 3 + 3
    counts = {r.group_name: (r.row_count, r.distinct_entities)
              for r in links.wide_gene_links_group_counts(src).collect()}
    assert counts == {"linked": (22, 3), "fusil_orphan": (1, 1), "mouse_orphan": (1, 1), "human_orphan": (1, 1)}
    orphan_fusil = wide.where("o_id IS NULL AND f_id IS NOT NULL").collect()[0]
    assert orphan_fusil.mg_id is None  # an unlinked annotation does not pick up its mouse gene


def test_mapping_keys_differ_by_hand(spark, hand_root):
    src = Sources(spark, hand_root)
    written = {r.o_id: (r.mmf_id, r.hmf_id) for r in links.ortholog_mapping(src).collect()}
    by_gene = {r.o_id: (r.mmf_id, r.hmf_id) for r in links.ortholog_mapping_by_gene_key(src).collect()}
    assert written[100] == (1, None) and by_gene[100] == (2, None)
    assert written[101] == (2, 99) and by_gene[101] == (1, None)
