"""Samples and sketches: audit samples, approximate quantiles, distinct keys and heavy projects.

All of these are single aggregates with bounded state per group (quantile
sketches, HyperLogLog++ registers), so they need no sort and never hold a
group's rows in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative rank error of the quantile sketch is 1 / accuracy (0.1%, inside a 1% promise).
QUANTILE_ACCURACY = 1_000
# Relative standard deviation of the HyperLogLog++ distinct counter.
DISTINCT_RSD = 0.01


def audit_sample(rows: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Bernoulli sample: each row (each repeat separately) kept with probability ``fraction``.

    ``rows`` are read straight from files.  A hash of the file's name, the row's
    place in it and ``seed`` decides, so the same seed over the same files
    returns the same rows on any cluster.
    """
    place = F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index"), F.lit(seed))
    return rows.where(F.pmod(place, F.lit(1 << 40)) < int(fraction * (1 << 40)))


def approx_amount_quantiles(actuals: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of EUR amounts per (country, category)."""
    valued = actuals.filter(F.col("amount_eur").isNotNull())
    q = valued.groupBy("country", "category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount_eur", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"))
    return q.select("country", "category", "n", F.col("_q")[0].alias("p50_eur"),
                    F.col("_q")[1].alias("p90_eur"))


def approx_distinct_keys(actuals: DataFrame) -> DataFrame:
    """Approximate distinct (project, month, department, category) keys per country.

    The key is hashed as a struct, so null fields compare equal.
    """
    key = F.struct("project_id", "date", "department", "category")
    return actuals.groupBy("country").agg(
        F.approx_count_distinct(key, DISTINCT_RSD).alias("distinct_keys"),
        F.count(F.lit(1)).alias("n_rows"))


def heavy_projects(rows: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Projects holding at least ``min_share`` of all rows, with their counts and share.

    The per-project count is a map-side combined aggregate (one small record
    per project per task), so it is exact at no extra cost over a sketch; the
    total is a scalar subquery over the same per-project table.
    """
    per = rows.groupBy("project_id").agg(F.count(F.lit(1)).alias("est_rows"))
    total = per.agg(F.sum("est_rows")).scalar()
    j = per.withColumn("_n", total)
    return (j.filter(F.col("est_rows") >= F.col("_n") * F.lit(min_share))
            .select("project_id", "est_rows", (F.col("est_rows") / F.col("_n")).alias("share")))
