"""Monthly publications: the same keys whether runs are published at once or one by one, and facts as known then."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from budgetmart.operators import publications, star
from budgetmart.plans import stable_keys
from budgetmart.plans.jobs import publication_history, unmatched_expenses, unmatched_spend_reasons
from budgetmart.plans.layers import Layers
from compare import assert_same_rows, normalized


def keys(df) -> list[tuple]:
    return sorted((r["dimension"], r["key"], str(r["name"]), r["first_run"]) for r in df.collect())


def test_runs_published_one_by_one_give_the_same_keys_and_facts(spark, odd_dir, tmp_path):
    steps, whole = str(tmp_path / "steps"), str(tmp_path / "whole")
    layers = Layers(spark, odd_dir)
    for last in (date(2022, 1, 31), date(2023, 2, 28), date(2024, 3, 31)):
        stable_keys.publish(layers, steps, last=last)
    found = keys(stable_keys.publish(layers, whole, last=date(2024, 3, 31)))
    assert keys(stable_keys.published_dimensions(spark, steps)) == found and found
    assert keys(stable_keys.publish(layers, steps, last=date(2023, 2, 28))) == found  # published before

    run = date(2023, 5, 31)
    early = Layers.from_frames(
        spark, projects=layers.projects, aliases=layers.aliases, budget_rows=layers.budget_rows.where("landed_at < '2023-06-01'"),
        expense_rows=layers.expense_rows.where("landed_at < '2023-06-01'"),
        rate_responses=layers.rate_responses.where("requested_at < '2023-06-01'"))
    expected = star.fact_analysis(early.clean_budget, early.clean_expenses)
    for root in (steps, whole):
        fact = stable_keys.published_fact(spark, root, run)
        assert normalized(fact.select(expected.columns).collect()) == normalized(expected.collect())
        # The keys in the fact are those of the dimension table as of that run.
        own = fact.select(F.col("category_key").alias("key"), F.col("category").alias("name")).distinct()
        known = stable_keys.published_dimensions(spark, root, run).where("dimension = 'category'").select("key", "name")
        assert normalized(own.collect()) == normalized(known.collect())


def test_a_stopped_publication_is_written_again(spark, small_dir, tmp_path, monkeypatch):
    layers, root, last = Layers(spark, small_dir), str(tmp_path / "root"), date(2023, 6, 30)
    with monkeypatch.context() as patch:
        patch.setattr(stable_keys, "rates_by_run", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            stable_keys.publish(layers, root, last=last)
    assert stable_keys.published_dimensions(spark, root).count() == 0
    again = keys(stable_keys.publish(layers, root, last=last))
    assert again == keys(stable_keys.publish(layers, str(tmp_path / "other"), last=last))


def test_medium_tables_match_the_reference_sql(spark, medium_dir):
    assert_same_rows(publication_history(spark, medium_dir), medium_dir, publications.PUBLICATION_HISTORY_SQL)


def test_reasons_cover_every_unmatched_row(spark, medium_dir):
    rows = unmatched_spend_reasons(spark, medium_dir).collect()
    assert sum(row["n_rows"] for row in rows) == unmatched_expenses(spark, medium_dir).count()
    assert len({row["reason"] for row in rows}) > 3
