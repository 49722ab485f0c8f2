"""Operators on small made-up frames, checked against brute-force answers."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from budgetmart.operators import bronze, currency, gold, registry, star
from budgetmart.operators.joins import number_in_order
from budgetmart.schemas import BUDGET_ROWS, EXPENSE_ROWS, PROJECT_ALIASES, PROJECTS, RATE_RESPONSES

TS = dt.datetime(2025, 1, 5, 10, 0)


def _projects(spark):
    return spark.createDataFrame([("KE000001", "Kenya", "KES"), ("SN000002", "Senegal", "XOF"),
                                  ("BE000003", "Belgium", "EUR")], PROJECTS)


def test_alias_chains_hops_and_cycles(spark):
    aliases = spark.createDataFrame([
        ("KEO00001", "KE000001"),        # one hop
        ("keo00001", "KEO00001"),        # two hops
        ("XX1", "XX2"), ("XX2", "XX1"),  # a cycle of two
        ("SELF", "SELF"),                # a loop on itself
        ("GONE", "ZZ000009"),            # resolves, but not registered
    ], PROJECT_ALIASES)
    got = {r["alias_id"]: (r["resolved_id"], r["hops"], r["registered"])
           for r in registry.resolve_alias_chains(aliases, _projects(spark)).collect()}
    assert got == {"KEO00001": ("KE000001", 1, True), "keo00001": ("KE000001", 2, True),
                   "XX1": (None, 2, False), "XX2": (None, 2, False), "SELF": (None, 1, False),
                   "GONE": ("ZZ000009", 1, False)}


def _budget_row(file, id_, month, dept, cat, amount, version="v1", landed=TS):
    return (file, id_, 2024, month, dept, cat, amount, version, landed)


def _expense_row(file, id_, month, dept, cat, amount, currency="XOF", landed=TS):
    return (file, id_, 2024, month, dept, cat, amount, None, currency, landed)


def test_registry_suffix_and_alias_rules(spark):
    aliases = spark.createDataFrame([("KEO00001", "KE000001")], PROJECT_ALIASES)
    budget = spark.createDataFrame([
        _budget_row("KEO00001_budget.csv", 1, "01", "Medical", "Drugs", 10.0),
        _budget_row("KE000001_budget.csv", 1, "01", "Medical", "Drugs", 11.0),
        _budget_row("KE000001_budget.CSV", 1, "01", "Medical", "Drugs", 12.0),
        _budget_row("KE000001_budget.csv.bak", 1, "01", "Medical", "Drugs", 13.0),
        _budget_row("ZZ000009_budget.csv", 1, "01", "Medical", "Drugs", 14.0),
        _budget_row("SN000002_budget.csv", 2, "01", "HR", "Pay", float("nan")),
    ], BUDGET_ROWS)
    got = sorted((r["project_id"], r["country"], r["budget_eur"]) for r in
                 bronze.ingest_budget_files(budget, _projects(spark), aliases).collect())
    assert got == [("KE000001", "Kenya", 11.0), ("KEO00001", "Kenya", 10.0), ("SN000002", "Senegal", None)]


def _silver(spark, budget_rows, expense_rows, rates=None):
    projects = _projects(spark)
    aliases = spark.createDataFrame([], PROJECT_ALIASES)
    rates = rates if rates is not None else spark.createDataFrame(
        [("XOF", 0.0015, TS), ("EUR", 1.0, None)], "currency string, rate double, rated_at timestamp_ntz")
    from budgetmart.operators import silver
    cb = silver.clean_budget(spark.createDataFrame(budget_rows, BUDGET_ROWS), projects, aliases)
    ce = silver.expense_rows_prepared(spark.createDataFrame(expense_rows, EXPENSE_ROWS), projects, aliases,
                                      rates).select(*silver.SILVER_EXPENSE_COLUMNS)
    return cb, ce


def test_gold_multiplies_repeats_and_matches_null_keys(spark):
    budget = [_budget_row("SN000002_budget.csv", i, "03", "HR", "Pay", 100.0 + i) for i in (1, 2)]
    budget.append(_budget_row("SN000002_budget.csv", 3, "03", None, "Pay", 7.0))
    budget.append(_budget_row("SN000002_budget.csv", 4, "03", "hr", "Pay", 8.0))
    expenses = [_expense_row("SN000002.db", i, "3", "HR", "Pay", "10") for i in (1, 2, 3)]
    expenses.append(_expense_row("SN000002.db", 4, "03", None, "Pay", "abc"))
    expenses.append(_expense_row("SN000002.db", 5, "04", "HR", "Pay", "1"))
    cb, ce = _silver(spark, budget, expenses)
    g = gold.budget_vs_actual(cb, ce).collect()
    assert len(g) == 2 * 3 + 1
    null_dept = [r for r in g if r["department"] is None]
    assert len(null_dept) == 1 and null_dept[0]["amount_local"] is None and null_dept[0]["amount_eur"] is None
    hr = [r for r in g if r["department"] == "HR"]
    assert all(abs(r["amount_eur"] - 10 * 0.0015) < 1e-12 and r["original_currency"] == "XOF" for r in hr)
    assert gold.unmatched_expenses(cb, ce).count() == 1
    assert gold.unspent_budget_lines(cb, ce).count() == 1


def test_rate_table_takes_latest_usable_response(spark):
    t0 = dt.datetime(2025, 1, 1)
    rows = [
        (1, "KES", t0, 200, '{"result":"success","conversion_rates":{"EUR":0.006}}'),
        (2, "KES", t0 + dt.timedelta(days=2), 200, '{"result":"success","conversion_rates":{"USD":1}}'),
        (3, "KES", t0 + dt.timedelta(days=1), 200, '{"result":"success","conversion_rates":{"EUR":0.007}}'),
        (4, "KES", t0 + dt.timedelta(days=1), 200, '{"result":"success","conversion_rates":{"EUR":0.008}}'),
        (5, "SSP", t0, 200, '{"result":"error","error-type":"unsupported-code"}'),
        (6, "USD", t0, None, None),
    ]
    got = {r["currency"]: (r["rate"], r["rated_at"]) for r in
           currency.rate_table(spark.createDataFrame(rows, RATE_RESPONSES)).collect()}
    assert got == {"KES": (0.008, t0 + dt.timedelta(days=1)), "SSP": (None, None), "USD": (None, None),
                   "EUR": (1.0, None)}


def test_numbering_is_dense_ordered_and_partition_independent(spark):
    rng = random.Random(3)
    values = [f"v{rng.randrange(10_000):05d}" for _ in range(3000)] + [None, "Éclair", " lead", "Zed"]
    df = spark.createDataFrame([(v,) for v in values], "v string").distinct().repartition(13)
    got = [(r["v"], r["k"]) for r in number_in_order(df, ["v"], "k").collect()]
    expect_order = sorted({v for v in values if v is not None}, key=lambda s: s.encode("utf-8")) + [None]
    assert sorted(got, key=lambda p: p[1]) == [(v, i + 1) for i, v in enumerate(expect_order)]


def test_fact_rejoins_to_gold(spark):
    budget = [_budget_row("SN000002_budget.csv", i, m, d, "Pay", 10.0 * i)
              for i, (m, d) in enumerate([("01", "HR"), ("02", None), ("03", "Ops"), ("13", "HR")], 1)]
    expenses = [_expense_row("SN000002.db", i, m, d, "Pay", str(i))
                for i, (m, d) in enumerate([("01", "HR"), ("02", None), ("03", "Ops"), ("0", "HR")], 1)]
    cb, ce = _silver(spark, budget, expenses)
    g = gold.budget_vs_actual(cb, ce)
    dims = star.dimensions(g)
    fact = star.fact_expenses(g, dims)
    assert fact.count() == g.count() == 4
    back = (fact.join(dims["dim_department"], "department_id", "left")
            .join(dims["dim_project"], "project_id_numeric", "left")
            .select("department", "project_id", "budget_eur", "amount_eur"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(
        map(tuple, g.select("department", "project_id", "budget_eur", "amount_eur").collect()), key=str)
    null_dates = fact.filter(F.col("date_id").isNull()).count()
    assert null_dates == g.filter(F.col("date").isNull()).count() == 1
