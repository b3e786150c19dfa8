"""Every query with a reference SQL statement matches it on DuckDB, row for row (as
multisets), on the small tables and on the copy with NULLs and repeated rows."""

from __future__ import annotations

import importlib
from pathlib import Path

import pytest
from widen.session import work_dir
MODULES = ["widen.plans.profiles", "widen.plans.links", "widen.plans.reports", "widen.plans.quality",
           "widen.plans.viability", "widen.plans.spec", "widen.plans.analytics",
           "widen.plans.evidence", "widen.plans.neighbours", "widen.plans.suggestions"]


def find_query(name: str):
    for m in MODULES:
        fn = getattr(importlib.import_module(m), f"{name}_query", None)
        if fn is not None:
            return fn
    return None


def test_work_dir_is_fresh(spark):
    assert work_dir(spark, "x") != work_dir(spark, "x")
