"""A stored summary of spend that answers for any mix of country, department and month.

Each summary holds an exact row count and two sketches: one for the number of
distinct budget lines and one for the spread of amounts.  Sketches merge, so
coarser levels are put together from summaries and no expense row is read again.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVEL_COLUMNS = ["country", "department", "date"]
#: 2^14 registers: a standard error of 0.8 % for distinct counts.
LINE_BITS = 14
#: A rank error of about 0.4 %.
AMOUNT_K = 800


def summarize_spend(actuals: DataFrame) -> DataFrame:
    """One summary for each country, department and month of ``actuals``."""
    line = F.to_json(F.struct("project_id", "department", "category"), {"ignoreNullFields": "false"})
    return actuals.groupBy(*LEVEL_COLUMNS).agg(
        F.count(F.lit(1)).alias("n_rows"), F.hll_sketch_agg(line, LINE_BITS).alias("lines"),
        F.count("amount_eur").alias("n_amounts"), F.kll_sketch_agg_double("amount_eur", AMOUNT_K).alias("amounts"))


def spend_by_level(summaries: DataFrame) -> DataFrame:
    """Row count, active budget lines and median EUR amount for each group of all eight levels, from summaries alone."""
    levels = [c for size in range(len(LEVEL_COLUMNS) + 1) for c in combinations(LEVEL_COLUMNS, size)]
    level = F.explode(F.array(*(F.lit(",".join(c)) for c in levels))).alias("level")
    at_level = summaries.select("*", level)
    keys = [F.when(F.find_in_set(F.lit(name), "level") > 0, F.col(name)).alias(name) for name in LEVEL_COLUMNS]
    merged = at_level.groupBy("level", *keys).agg(
        F.sum("n_rows").alias("n_rows"), F.hll_union_agg("lines").alias("lines"), F.sum("n_amounts").alias("n_amounts"),
        F.kll_merge_agg_double(F.when(F.col("n_amounts") > 0, F.col("amounts")), AMOUNT_K).alias("amounts"))
    median = F.when(F.col("n_amounts") > 0, F.kll_sketch_get_quantile_double("amounts", F.lit(0.5).cast("double")))
    return merged.select("level", *LEVEL_COLUMNS, "n_rows", F.hll_sketch_estimate("lines").alias("active_lines"), median.alias("p50_eur"))
