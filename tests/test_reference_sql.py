"""Every job with reference SQL returns the same rows as that SQL run on DuckDB.

The odd tables carry nulls, repeated rows, repeated keys, bad periods and
junk amounts, so they exercise the edge rules of every layer.
"""

from __future__ import annotations

import importlib

import pytest

from budgetmart.plans import jobs
from compare import assert_same_rows

SQL_MODULES = ["registry", "bronze", "currency", "dated_rates", "silver", "gold", "star", "reporting",
               "quality", "labels", "publications", "suggestions", "totals"]
# Jobs whose result equals another job's reference SQL.
SAME_AS = {
    "publish_star_schema": ("star", "FACT_EXPENSES_SQL"),
    "reload_gold_export": ("gold", "BUDGET_VS_ACTUAL_SQL"),
    "staged_layer_run": ("star", "FACT_ANALYSIS_SQL"),
    "incremental_file_ingest": ("silver", "CLEAN_EXPENSES_SQL"),
}


def _cases() -> list[tuple[str, str]]:
    names = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
                   and getattr(getattr(jobs, n), "__module__", "") == "budgetmart.plans.jobs")
    found = []
    for name in names:
        if name in SAME_AS:
            mod, const = SAME_AS[name]
            found.append((name, f"budgetmart.operators.{mod}:{const}"))
            continue
        for mod in SQL_MODULES + ["plans.incremental"]:
            module = f"budgetmart.{mod}" if "." in mod else f"budgetmart.operators.{mod}"
            if hasattr(importlib.import_module(module), f"{name.upper()}_SQL"):
                found.append((name, f"{module}:{name.upper()}_SQL"))
                break
    return found


def _sql(ref: str) -> str:
    module, const = ref.split(":")
    return getattr(importlib.import_module(module), const)


@pytest.mark.parametrize("name,ref", _cases(), ids=[c[0] for c in _cases()])
def test_job_matches_reference_sql(spark, odd_dir, name, ref):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), odd_dir, _sql(ref))


def test_most_jobs_have_reference_sql():
    assert len(_cases()) >= 60
