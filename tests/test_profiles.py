"""Alias suggestions, column dependencies, spend summaries and totals on rows made up for the tests."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import product

from pyspark.sql import functions as F

from budgetmart.operators import reporting, sketches, suggestions
from budgetmart.plans import jobs
from budgetmart.plans.layers import Layers


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_every_registered_id_within_two_edits_is_suggested(spark):
    ids = ["KE01", "KE10", "EK01", "ke 7", "A", "Ünï1", "LONGER000001"]
    tokens = ["", " ke01 ", "KE0", "E01", "KE0101", "KEO1x", "AB", "ABC", "ABCD", "ünï1", "LONGER1", "x" * 300, "K" * 4]
    projects = spark.createDataFrame([(i,) for i in [*ids, "KE01", None]], "project_id string")
    lookup = spark.createDataFrame([(i,) for i in ids], "token string")
    budget = spark.createDataFrame([(f"{t}_budget.csv",) for t in [*tokens, "", "KE01"]] + [(None,), ("KE0_budget.CSV",)], "source_file string")
    expenses = spark.createDataFrame([("KE0.db",), ("KE0.db",), ("only.db",), ("KE0.db-journal",)], "source_file string")
    got = Counter(tuple(r) for r in suggestions.suggest_project_aliases(budget, expenses, projects, lookup).collect())

    fold = lambda text: "".join(c.upper() if c.isascii() else c for c in text.strip(" "))
    expected = Counter()
    for token in [*tokens, "only"]:
        n = (tokens.count(token) + (token == ""), {"KE0": 2, "only": 1}.get(token, 0))
        near = [(i, edits(fold(token), fold(i))) for i in ids if edits(fold(token), fold(i)) <= 2]
        expected.update((token, i, distance, *n) for i, distance in near or [(None, None)])
    assert got == expected


def test_no_projects_and_no_files(spark):
    names = spark.createDataFrame([("X_budget.csv",)], "source_file string")
    projects, lookup = spark.createDataFrame([], "project_id string"), spark.createDataFrame([], "token string")
    find = lambda budget: [tuple(r) for r in suggestions.suggest_project_aliases(budget, names.limit(0), projects, lookup).collect()]
    assert find(names) == [("X", None, None, 1, 0)]
    assert find(names.limit(0)) == []


def test_every_level_from_summaries_is_within_its_bounds(spark, odd_dir):
    rows = reporting.actual_rows(*(getattr(Layers(spark, odd_dir), name) for name in ("expense_rows", "projects", "aliases", "rates")))
    groups = defaultdict(list)
    for r in rows.select("country", "department", "date", "project_id", "category", "amount_eur").collect():
        for kept in product((True, False), repeat=3):
            level = ",".join(name for name, keep in zip(sketches.LEVEL_COLUMNS, kept) if keep)
            groups[level, *(value if keep else None for value, keep in zip(r[:3], kept))].append(r)
    found = {tuple(r)[:4]: r for r in jobs.spend_sketches(spark, odd_dir).collect()}
    assert found.keys() == groups.keys()
    for key, members in groups.items():
        r, lines = found[key], len({(m.project_id, m.department, m.category) for m in members})
        assert r.n_rows == len(members)
        assert abs(r.active_lines - lines) <= 0.05 * lines
        amounts = sorted(m.amount_eur for m in members if m.amount_eur is not None)
        if not amounts:
            assert r.p50_eur is None
            continue
        middle = math.ceil(0.5 * len(amounts))
        ranks = [i for i, amount in enumerate(amounts, 1) if amount == r.p50_eur]
        assert ranks and min(abs(i - middle) for i in ranks) <= 0.02 * len(amounts), (key, len(amounts))


def test_the_bridge_adds_up(spark, small_dir):
    rows = jobs.published_totals_bridge(spark, small_dir).collect()
    gold = {r.project_id: r for r in jobs.budget_vs_actual(spark, small_dir).groupBy("project_id").agg(
        F.sum("budget_eur").alias("budget"), F.sum("amount_eur").alias("actual")).collect()}
    for r in rows:
        assert math.isclose(r.true_eur + r.extra_eur - r.unmatched_eur + r.multiplied_eur, r.published_eur, abs_tol=0.01)
        published = gold[r.project_id][r.measure] if r.project_id in gold else 0
        assert math.isclose(published or 0, r.published_eur, abs_tol=0.01)
