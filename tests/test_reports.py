"""Reports on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from budgetmart.operators import dated_rates, labels, reporting
from budgetmart.schemas import RATE_RESPONSES

DEC, JAN, FEB, MAR, APR, MAY, AUG, SEP = (dt.date(*day) for day in (
    (2024, 12, 31), (2025, 1, 31), (2025, 2, 28), (2025, 3, 31), (2025, 4, 30), (2025, 5, 31), (2025, 8, 31), (2025, 9, 30)))
LINE = "project_id string, date date, department string, category string"


def _rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def spending(spark):
    rows = [(JAN, 10.0), (JAN, 5.0), (FEB, None), (APR, 7.0), (AUG, 1.0), (SEP, 3.0)]
    return spark.createDataFrame([("P1", *row) for row in rows], "project_id string, date date, amount_eur double")


def test_rollup_tells_subtotals_from_null_departments(spark):
    schema = "country string, department string, category string"
    latest = spark.createDataFrame([("Kenya", "HR", "Pay", 100.0), ("Kenya", None, "Pay", 10.0)], f"{schema}, budget_eur double")
    actuals = spark.createDataFrame([("Kenya", "HR", "Pay", 30.0), ("Kenya", "HR", "Fuel", 5.0)], f"{schema}, amount_eur double")
    assert _rows(reporting.variance_rollup(latest, actuals)) == Counter([
        (3, "Kenya", "HR", "Pay", 100.0, 30.0, 70.0), (3, "Kenya", "HR", "Fuel", None, 5.0, -5.0),
        (3, "Kenya", None, "Pay", 10.0, None, 10.0), (2, "Kenya", "HR", None, 100.0, 35.0, 65.0),
        (2, "Kenya", None, None, 10.0, None, 10.0), (1, "Kenya", None, None, 110.0, 35.0, 75.0),
        (0, None, None, None, 110.0, 35.0, 75.0)])


def test_gap_runs_restart_after_a_reported_or_unbudgeted_month(spark):
    months = lambda *days: spark.createDataFrame([("P1", day) for day in days], "project_id string, date date")
    latest = spark.createDataFrame([("P1", JAN, 10.0), ("P1", FEB, 20.0), ("P1", FEB, 5.0)], "project_id string, date date, budget_eur double")
    gaps = reporting.reporting_gaps(months(JAN, FEB, FEB, MAR, MAY, AUG, None), months(MAR, None), latest)
    assert _rows(gaps) == Counter([("P1", JAN, 10.0, 1), ("P1", FEB, 25.0, 2), ("P1", MAY, None, 1)])


def test_coverage_counts_each_budget_line_once(spark):
    latest = spark.createDataFrame([("P1", JAN, "HR", "Pay", 100.0), ("P1", JAN, None, "Pay", 20.0), ("P1", FEB, "HR", "Pay", 30.0),
                                    ("P1", DEC, "HR", "Pay", None)], f"{LINE}, budget_eur double")
    spent = spark.createDataFrame([("P1", JAN, None, "Pay"), ("P1", JAN, None, "Pay"), ("P1", FEB, "HR", "Fuel")], LINE)
    assert _rows(reporting.budget_coverage(latest, spent)) == Counter([
        ("P1", 2025, 3, 1, 1 / 3, 150.0, 20.0), ("P1", 2024, 1, 0, 0.0, None, 0.0)])


def test_rolling_spend_covers_calendar_months(spending):
    assert _rows(reporting.rolling_three_month_spend(spending)) == Counter([
        ("P1", JAN, 15.0, 1), ("P1", FEB, 15.0, 2), ("P1", APR, 7.0, 2), ("P1", AUG, 1.0, 1), ("P1", SEP, 4.0, 2)])


def test_monthly_change_never_skips_a_gap(spending):
    assert _rows(reporting.month_over_month_change(spending)) == Counter([
        ("P1", JAN, 15.0, None, None, None), ("P1", FEB, None, 15.0, None, None), ("P1", APR, 7.0, None, None, None),
        ("P1", AUG, 1.0, None, None, None), ("P1", SEP, 3.0, 1.0, 2.0, 2.0)])


def test_labels_take_the_most_frequent_budget_spelling(spark):
    frame = lambda rows: spark.createDataFrame(rows, "department string, category string")
    budget = frame([("Medical", "Drugs"), ("Medical", "Drugs"), ("MEDICAL", "drugs"), (" hr", "Straße")])
    expenses = frame([("medical ", "STRASSE"), ("Other", None)])
    assert _rows(labels.conform_category_labels(budget, expenses)) == Counter([
        ("Medical", "Drugs", "Medical", "Drugs", True, 2), ("MEDICAL", "drugs", "Medical", "Drugs", True, 1),
        (" hr", "Straße", " hr", "Straße", True, 1), ("medical ", "STRASSE", "Medical", "Straße", True, 1),
        ("Other", None, None, None, False, 1)])


def test_rows_get_the_rate_known_when_they_landed(spark):
    t0, hour = dt.datetime(2025, 1, 1, 10), dt.timedelta(hours=1)
    body = '{"result":"success","conversion_rates":{"EUR":%s}}'
    responses = spark.createDataFrame([
        (1, "KES", t0, 200, body % 0.006), (3, "KES", t0 + 2 * hour, 200, body % 0.008), (2, "KES", t0 + 2 * hour, 200, body % 0.007),
        (4, "USD", t0, 200, '{"result":"error"}')], RATE_RESPONSES)
    want = [("KES", t0 - hour / 60, None, None), ("KES", t0, 0.006, t0), ("KES", t0, 0.006, t0), ("KES", t0 + hour, 0.006, t0),
            ("KES", t0 + 2 * hour, 0.008, t0 + 2 * hour), ("KES", t0 + 99 * hour, 0.008, t0 + 2 * hour), ("KES", None, None, None),
            ("EUR", t0, 1.0, None), ("EUR", None, 1.0, None), ("USD", t0, None, None), (None, t0, None, None)]
    rows = spark.createDataFrame([row[:2] for row in want], "currency string, landed_at timestamp_ntz")
    assert _rows(dated_rates.dated_rates(rows, responses, "currency", "landed_at")) == Counter(want)
