"""Physical-plan checks: broadcast lookups, equi-joins only, JVM-side core layers, pushed filters."""

from __future__ import annotations

from budgetmart.plans import incremental, jobs
from budgetmart.plans.layers import Layers

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_layers_broadcast_lookups_and_stay_in_the_jvm(spark, small_dir):
    layers = Layers(spark, small_dir)
    for df in (layers.clean_budget, layers.clean_expenses, layers.gold):
        plan = _plan(df)
        assert "BroadcastHashJoin" in plan
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
        assert not any(node in plan for node in PYTHON_NODES)


def test_gold_is_an_equi_join_on_the_grain(spark, small_dir):
    plan = _plan(Layers(spark, small_dir).gold)
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan
    assert "NestedLoop" not in plan


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(jobs.expenses_for_month_filter(spark, small_dir))
    assert "EqualTo(year,2025)" in plan and "EqualTo(month,07)" in plan
    plan = _plan(jobs.budget_in_date_range(spark, small_dir))
    assert "GreaterThanOrEqual(year,2024)" in plan
    scan = _plan(jobs.rate_history(spark, small_dir))
    assert "http_status" not in scan.split("ReadSchema")[-1].split("\n")[0]


def test_reports_have_no_cross_or_nested_loop_joins(spark, small_dir):
    for name in ("variance_by_project_month", "variance_rollup", "approx_heavy_projects",
                 "dimension_key_integrity", "convert_at_dated_rate", "reporting_gaps", "budget_coverage"):
        plan = _plan(getattr(jobs, name)(spark, small_dir))
        assert "NestedLoop" not in plan and "CartesianProduct" not in plan, name


def test_reports_shuffle_only_the_columns_they_read(spark, small_dir):
    plan = jobs.monthly_spend_pivot(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString().split("\n")
    dealt = next(i for i, line in enumerate(plan) if "RepartitionByExpression" in line)
    assert "amount_eur" in plan[dealt + 1] and "department" not in plan[dealt + 1]


def test_merge_picks_winners_after_the_shuffle(spark, small_dir):
    """Rows of mostly different keys are not sorted in memory by the tasks that read them."""
    plan = _plan(incremental.changed_rows(None, incremental.merge_rows(Layers(spark, small_dir))))
    assert plan.count("Exchange hashpartitioning(source_file") == 1
    assert plan.rindex("Aggregate(key=[source_file") < plan.index("Exchange hashpartitioning(source_file")


def test_only_rows_that_can_have_a_copy_are_grouped_whole(spark, small_dir):
    plan = _plan(jobs.duplicate_expense_rows(spark, small_dir))
    assert plan.rindex("Aggregate(keys=[source_file") < plan.index("LeftSemi")
