"""Queries without an exact SQL statement: sketches, samples, cross rates, forecasts, anomalies.

Each is checked against a brute-force answer, a stated error bound, a round
trip, or held-out months.  Rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from budgetmart.operators import currency, sampling, triangulation
from budgetmart.plans import jobs
from budgetmart.plans.layers import Layers
from budgetmart.schemas import RATE_RESPONSES


def _actual_rows(spark, tables_dir):
    return jobs._actuals(Layers(spark, tables_dir))


def test_quantiles_within_one_percent_of_rank(spark, odd_dir):
    actuals = _actual_rows(spark, odd_dir)
    got = {(r["country"], r["category"]): r for r in sampling.approx_amount_quantiles(actuals).collect()}
    values = {}
    for r in actuals.filter(F.col("amount_eur").isNotNull()).select("country", "category", "amount_eur").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[key]["n"] == n
        for q, col in ((0.5, "p50_eur"), (0.9, "p90_eur")):
            target = math.ceil(q * n)
            # Ranks (1-based) held by the returned value; the nearest must be within 1% of n.
            lo = vals.index(got[key][col]) + 1
            hi = n - vals[::-1].index(got[key][col])
            distance = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert distance <= 0.01 * n


def test_distinct_keys_within_five_percent(spark, odd_dir):
    actuals = _actual_rows(spark, odd_dir)
    exact = {r["country"]: (r["k"], r["n"]) for r in actuals.groupBy("country").agg(
        F.count_distinct(F.struct("project_id", "date", "department", "category")).alias("k"),
        F.count(F.lit(1)).alias("n")).collect()}
    for r in sampling.approx_distinct_keys(actuals).collect():
        k, n = exact[r["country"]]
        assert r["n_rows"] == n
        assert abs(r["distinct_keys"] - k) <= 0.05 * k


def test_heavy_projects_match_exact_counts(spark, odd_dir):
    clean = Layers(spark, odd_dir).clean_expenses
    counts = {r["project_id"]: r["count"] for r in clean.groupBy("project_id").count().collect()}
    total = sum(counts.values())
    got = {r["project_id"]: r for r in sampling.heavy_projects(clean).collect()}
    assert set(got) == {p for p, c in counts.items() if c >= 0.01 * total}
    for p, r in got.items():
        assert abs(r["est_rows"] - counts[p]) <= 0.001 * total
        assert abs(r["share"] - counts[p] / total) < 1e-12


def test_audit_sample_is_repeatable_subset_of_expected_size(spark, odd_dir):
    first = jobs.audit_sample(spark, odd_dir, 0.05, 11).collect()
    again = jobs.audit_sample(spark, odd_dir, 0.05, 11).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, again), key=str)
    clean = Layers(spark, odd_dir).clean_expenses
    n = clean.count()
    assert abs(len(first) - 0.05 * n) <= 4 * math.sqrt(0.05 * 0.95 * n)
    pool = {}
    for r in clean.collect():
        pool[tuple(r)] = pool.get(tuple(r), 0) + 1
    for r in first:
        assert pool.get(tuple(r), 0) > 0
        pool[tuple(r)] -= 1


def test_cross_rates_follow_the_chain(spark):
    t0 = dt.datetime(2025, 3, 1)
    # Made-up rate bodies: USD has EUR directly, SSP only through USD, ZZZ only through SSP.
    rows = [
        (1, "USD", t0, 200, '{"result":"success","conversion_rates":{"EUR":0.9,"SSP":500,"USD":1}}'),
        (2, "SSP", t0, 200, '{"result":"error","error-type":"unsupported-code"}'),
        (3, "SSP", t0 + dt.timedelta(hours=1), 200, '{"result":"success","conversion_rates":{"ZZZ":4}}'),
        (4, "HTG", t0, 200, "<html>502</html>"),
    ]
    responses = spark.createDataFrame(rows, RATE_RESPONSES)
    got = {r["currency"]: r for r in
           triangulation.triangulate_missing_rates(currency.rate_table(responses), responses).collect()}
    assert got["USD"]["method"] == "direct" and got["USD"]["rate"] == 0.9
    assert got["SSP"]["method"] == "cross" and got["SSP"]["via_currency"] == "USD"
    assert abs(got["SSP"]["rate"] - 0.9 / 500) < 1e-15 and got["SSP"]["hops"] == 1
    assert abs(got["ZZZ"]["rate"] - 0.9 / 500 / 4) < 1e-15 and got["ZZZ"]["hops"] == 2
    assert got["HTG"]["method"] == "none" and got["HTG"]["rate"] is None
    assert got["EUR"]["rate"] == 1.0
