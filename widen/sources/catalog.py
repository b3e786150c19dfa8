"""The gene catalogue's source tables: their column prefixes and references.

Every source table is read whole with its own schema and each column is renamed
``prefix + name`` so that tables can be joined into one wide row without clashes.
"""

from __future__ import annotations

from dataclasses import dataclass

# Source table -> column prefix (with its underscore), in the order a build loads them.
TABLE_PREFIXES = {
    "ortholog": "o_",
    "fusil": "f_",
    "mouse_gene": "mg_",
    "combined_adult_viability": "cav_",
    "mouse_gene_synonym": "mgs_",
    "mouse_gene_synonym_relation": "mgsr_",
    "human_gene": "hg_",
    "gnomad_plof": "gnp_",
    "human_gene_synonym": "hgs_",
    "human_gene_synonym_relation": "hgsr_",
    "mouse_mapping_filter": "mmf_",
    "human_mapping_filter": "hmf_",
}

# Tables that only some datasets use. The standard builds do not load them.
OPTIONAL_PREFIXES = {"embryo_viability": "iev_", "ortholog_previous": "o_"}

# Sources kept together in ``human_annotation``: prefix and the columns each source fills.
HUMAN_ANNOTATIONS = {
    "achilles_gene_effect": ("age_", ("mean_gene_effect",)),
    "clingen": ("clin_", ("haploinsufficiency", "triplosensitivity")),
    "hgnc_gene": ("hgnc_", ("location_sortable", "locus_group")),
    "idg": ("idg_", ("family", "tdl")),
    "pharos": ("pharos_", ("note",)),
}

# Tables that have a surrogate ``id`` column (the bridges have none).
ID_TABLES = tuple(t for t in TABLE_PREFIXES if not t.endswith("_relation"))

# Column a ranged database read splits each table on: the id, or the gene key of a bridge.
SPLIT_COLUMNS = {t: ("id" if t in ID_TABLES else
                     "mouse_gene_id" if t.startswith("mouse") else "human_gene_id") for t in TABLE_PREFIXES}


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``table.column`` should match ``target.target_column``."""

    table: str
    column: str
    target: str
    target_column: str = "id"


# Every reference between the source tables, unprefixed.
REFERENCES = (
    Reference("ortholog", "mouse_gene_id", "mouse_gene"),
    Reference("ortholog", "human_gene_id", "human_gene"),
    Reference("fusil", "ortholog_id", "ortholog"),
    Reference("fusil", "mouse_gene_id", "mouse_gene"),
    Reference("combined_adult_viability", "mouse_gene_id", "mouse_gene"),
    Reference("mouse_gene_synonym", "mgi_gene_acc_id", "mouse_gene", "mgi_gene_acc_id"),
    Reference("mouse_gene_synonym_relation", "mouse_gene_id", "mouse_gene"),
    Reference("mouse_gene_synonym_relation", "mouse_gene_synonym_id", "mouse_gene_synonym"),
    Reference("human_gene_synonym", "hgnc_acc_id", "human_gene", "hgnc_acc_id"),
    Reference("human_gene_synonym_relation", "human_gene_id", "human_gene"),
    Reference("human_gene_synonym_relation", "human_gene_synonym_id", "human_gene_synonym"),
    Reference("gnomad_plof", "human_gene_id", "human_gene"),
    Reference("mouse_mapping_filter", "mouse_gene_id", "mouse_gene"),
    Reference("human_mapping_filter", "human_gene_id", "human_gene"),
)
