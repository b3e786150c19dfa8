"""Partner assignment, changes between builds and annotated profiles on small and generated tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import as_bag
from widen.functions.sets import norm_term, utc_month
from widen.operators.joins import Side
from widen.plans import changes, links, profiles, reports
from widen.sources.tables import Sources


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_partners_equal_one_pass_from_the_strongest_link(spark, data_dir, scale):
    src = Sources(spark, f"{data_dir}/{scale}")
    mice = {r.id for r in src.raw("mouse_gene").select("id").collect()}
    humans = {r.id for r in src.raw("human_gene").select("id").collect()}
    rows = src.raw("ortholog").select("id", "mouse_gene_id", "human_gene_id", "support_count").collect()
    rows = [r for r in rows if r.mouse_gene_id in mice and r.human_gene_id in humans]
    rows.sort(key=lambda r: (r.support_count is None, -(r.support_count or 0), r.id))
    expected = set()
    for r in rows:
        if r.mouse_gene_id in mice and r.human_gene_id in humans:
            mice.remove(r.mouse_gene_id)
            humans.remove(r.human_gene_id)
            expected.add(r.id)
    got = [r.o_id for r in reports.best_partner_assignment(src).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_changes_turn_the_old_build_into_the_new(spark, data_dir):
    src = Sources(spark, f"{data_dir}/sf0.001")
    old_src = Sources(spark, src.root)
    old_src._raw["ortholog"] = src.raw("ortholog_previous")
    old, new = (as_bag(links.wide_gene_links(s).collect()) for s in (old_src, src))
    found = changes.wide_gene_links_changes(src, src.pre("ortholog_previous")).collect()
    signed = Counter()
    for row in found:
        (key, _), = as_bag([row[2:]]).items()
        signed[key] += row.copies if row.change == "added" else -row.copies
    expected = {k: new[k] - old[k] for k in new.keys() | old.keys() if new[k] != old[k]}
    assert dict(signed) == expected and len(found) == len(expected)
    assert changes.wide_gene_links_changes(src, src.pre("ortholog")).isEmpty()


def test_annotation_rows_multiply(spark, data_dir):
    src = Sources(spark, f"{data_dir}/sf0.001")
    genes = spark.createDataFrame([(-1, "made up for the test")], "hg_id long, hg_symbol string")
    first = spark.createDataFrame([(-1, "a"), (-1, "b"), (None, "c")], "a_gene long, a_note string")
    second = spark.createDataFrame([(-1, 1), (-1, 2), (-1, 3), (-2, 4)], "b_gene long, b_value int")
    got = profiles.human_gene_profile(src, genes, [Side(first, "hg_id", "a_gene"), Side(second, "hg_id", "b_gene")])
    assert as_bag(got.select("a_note", "b_value").collect()) == as_bag((a, b) for a in "ab" for b in (1, 2, 3))


def test_months_do_not_depend_on_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    sql = "SELECT explode(array(timestamp_seconds(1709251199), timestamp_seconds(1709251200), timestamp_seconds(-1), NULL)) t"
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [r[0] for r in spark.sql(sql).select(F.unix_seconds(utc_month("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [1706745600, 1709251200, -2678400, None]


def test_terms_lose_unicode_spaces_and_may_keep_empty_text(spark):
    rows = spark.createDataFrame([(" Lethal ",), ("　",), (None,)], "s string")
    assert [r[0] for r in rows.select(norm_term("s")).collect()] == ["lethal", None, None]
    assert [r[0] for r in rows.select(norm_term("s", drop_empty=False)).collect()] == ["lethal", "", None]
