"""Datasets built from a declarative description.

A :class:`DatasetSpec` names a root table and the sources attached to it. Each
source says how it joins (root column and source column, optionally through a
bridge table) and whether it attaches as rows (a left join that may fan out) or as
a sorted set (one roll-up per root key, row count unchanged). The build then keeps
the listed display columns, each labelled with its source's display name.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widen.operators.columns import check_unique, display, exclude, prefix
from widen.operators.joins import left_join
from widen.operators.rollup import attach_set, bridge_sets
from widen.sources.tables import read_raw


@dataclass(frozen=True)
class Bridge:
    """Many-to-many table between root and source: ``root_col`` and ``source_col``."""

    table: str
    root_col: str
    source_col: str


@dataclass(frozen=True)
class SourceSpec:
    """A table attached to the root.

    ``kind='rows'``: left join on ``root_key == key`` (both prefixed names).
    ``kind='set'``: roll ``value`` (unprefixed source column) up into the set column
    ``set_name``, matched by ``root_key == key`` or through ``bridge``.
    """

    table: str
    prefix: str
    key: str
    root_key: str
    kind: str = "rows"
    value: str | None = None
    set_name: str | None = None
    bridge: Bridge | None = None
    display_name: str | None = None
    display_columns: tuple[str, ...] = ()
    exclude: tuple[str, ...] = ()


@dataclass(frozen=True)
class DatasetSpec:
    root_table: str
    root_prefix: str
    key: str
    public_identifier: str | None = None
    display_name: str | None = None
    display_columns: tuple[str, ...] = ()
    sources: tuple[SourceSpec, ...] = field(default_factory=tuple)


def _pfx(p: str) -> str:
    return p if p.endswith("_") else p + "_"


def output_columns(spec: DatasetSpec) -> list[str]:
    """The display columns a description asks for, in order."""
    cols = list(spec.display_columns)
    for s in spec.sources:
        cols.extend(s.display_columns)
    if spec.public_identifier and spec.public_identifier not in cols:
        cols.append(spec.public_identifier)
    return cols


def validate(spec: DatasetSpec) -> None:
    """Reject a description naming the same output column twice, or an unknown kind."""
    check_unique(output_columns(spec), "described")
    for s in spec.sources:
        if s.kind not in ("rows", "set"):
            raise ValueError(f"unknown attachment kind {s.kind!r} for {s.table}")
        if s.kind == "set" and not (s.value and s.set_name):
            raise ValueError(f"set source {s.table} needs value and set_name")


def build(spec: DatasetSpec, tables: dict[str, DataFrame]) -> DataFrame:
    """Build the described dataset from unprefixed tables (name -> DataFrame).
    Set sources are attached before row sources, so roll-ups run on the narrow root
    rather than on fanned-out rows. A source without display columns is not attached."""
    validate(spec)
    out = prefix(tables[spec.root_table], _pfx(spec.root_prefix))
    shown = [s for s in spec.sources if s.display_columns]
    ordered = [s for s in shown if s.kind == "set"] + [s for s in shown if s.kind == "rows"]
    for s in ordered:
        src = tables[s.table]
        if s.exclude:
            src = exclude(src, list(s.exclude))
        if s.kind == "set":
            if s.bridge is not None:
                sets = bridge_sets(tables[s.bridge.table], src, s.bridge.root_col, s.bridge.source_col,
                                   s.key, s.value, "__k", s.set_name)
            else:
                sets = (src.where(F.col(s.key).isNotNull() & F.col(s.value).isNotNull())
                        .groupBy(F.col(s.key).alias("__k"))
                        .agg(F.array_sort(F.collect_set(s.value)).alias(s.set_name)))
            out = attach_set(out, sets, [s.root_key], ["__k"], s.set_name)
        else:
            side = prefix(src, _pfx(s.prefix))
            out = left_join(out, side, s.root_key, _pfx(s.prefix) + s.key)
    groups = [(spec.display_name, spec.display_columns)] + [(s.display_name, s.display_columns) for s in spec.sources]
    return display(out, groups, spec.public_identifier, spec.display_name)


GNOMAD_SCORES = ("gnp_oe_lof", "gnp_oe_lof_lower", "gnp_oe_lof_upper", "gnp_oe_mis", "gnp_oe_mis_lower",
                 "gnp_oe_mis_upper", "gnp_oe_syn", "gnp_oe_syn_lower", "gnp_oe_syn_upper", "gnp_pli")

# The human gene dataset: gene rows, constraint scores as rows, synonyms as a set
# matched by public accession (no bridge).
HUMAN_DATASET = DatasetSpec(
    root_table="human_gene", root_prefix="hg", key="id", public_identifier="hg_hgnc_acc_id",
    display_columns=("hg_ensembl_gene_acc_id", "hg_hgnc_acc_id", "hg_name", "hg_symbol"),
    sources=(
        SourceSpec(table="human_gene_synonym", prefix="hgs", key="hgnc_acc_id", root_key="hg_hgnc_acc_id",
                   kind="set", value="synonym", set_name="hgs_synonyms", display_columns=("hgs_synonyms",)),
        SourceSpec(table="gnomad_plof", prefix="gnp", key="human_gene_id", root_key="hg_id", kind="rows",
                   display_name="Constraint scores (gnomAD)", display_columns=GNOMAD_SCORES),
    ),
)


# The mouse gene dataset: every viability call as a row with its own category, synonyms as a
# set matched by public accession.
MOUSE_DATASET = DatasetSpec(
    root_table="mouse_gene", root_prefix="mg", key="id", public_identifier="mg_mgi_gene_acc_id",
    display_columns=("mg_ensembl_gene_acc_id", "mg_mgi_chromosome", "mg_mgi_gene_acc_id", "mg_mgi_start",
                     "mg_mgi_stop", "mg_name", "mg_subtype", "mg_symbol", "mg_type"),
    sources=(
        SourceSpec(table="mouse_gene_synonym", prefix="mgs", key="mgi_gene_acc_id", root_key="mg_mgi_gene_acc_id",
                   kind="set", value="synonym", set_name="mgs_synonyms", display_columns=("mgs_synonyms",)),
        SourceSpec(table="combined_adult_viability", prefix="cav", key="mouse_gene_id", root_key="mg_id",
                   display_name="IMPC primary / adult viability",
                   display_columns=("cav_allele_symbol", "cav_category")),
        SourceSpec(table="embryo_viability", prefix="iev", key="mouse_gene_id", root_key="mg_id",
                   display_name="IMPC secondary / embryo viability"),
    ),
)

# The link dataset: viability bins attached by the link's mouse gene.
LINK_DATASET = DatasetSpec(
    root_table="ortholog", root_prefix="o", key="id", public_identifier="o_mouse_gene_id",
    display_columns=("o_category", "o_is_max_human_to_mouse", "o_is_max_mouse_to_human", "o_support",
                     "o_support_count"),
    sources=(
        SourceSpec(table="fusil", prefix="f", key="mouse_gene_id", root_key="o_mouse_gene_id",
                   display_name="FUSIL bin categories", display_columns=("f_bin", "f_bin_code")),
    ),
)


def build_from_root(spark: SparkSession, root: str, spec: DatasetSpec) -> DataFrame:
    shown = [s for s in spec.sources if s.display_columns]
    names = {spec.root_table} | {s.table for s in shown} | {s.bridge.table for s in shown if s.bridge}
    return build(spec, {t: read_raw(spark, root, t) for t in names})


def described_human_dataset_query(spark: SparkSession, root: str) -> DataFrame:
    return build_from_root(spark, root, HUMAN_DATASET)


def described_mouse_dataset_query(spark: SparkSession, root: str) -> DataFrame:
    return build_from_root(spark, root, MOUSE_DATASET)


def described_link_dataset_query(spark: SparkSession, root: str) -> DataFrame:
    return build_from_root(spark, root, LINK_DATASET)
