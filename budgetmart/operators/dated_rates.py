"""Rates in time: conversion at the rate known when each expense landed (an as-of
join on time), the drift against today's rate, and the age of the rates applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from budgetmart.operators.currency import REPORTING_CURRENCY, usable_rates
from budgetmart.operators.joins import broadcast_if_small
from budgetmart.operators.silver import SILVER_SQL


# Instants and rates are windowed per (currency, hour of time).  An hour of one
# currency is the largest group a task ever sorts; earlier hours reach it only
# as one seed row.
BUCKET = "hour"


def _bucket(ts, unit: str = BUCKET):
    return F.date_trunc(unit, ts)


def last_rate_before_buckets(rates: DataFrame, buckets: DataFrame, unit: str = BUCKET) -> DataFrame:
    """For each (``_cur``, ``_bk``) of ``buckets``: the latest rate of any earlier bucket.

    ``rates`` has ``_cur, _t, _rid, _rate, _rat``.  Each bucket's last rate
    and each wanted bucket become one marker row; a window per currency over
    these markers (one row per bucket, bounded by the calendar) carries the
    last rate forward.  Returns ``_cur, _bk, _seed_rate, _seed_rat, _seed_rid``.
    """
    last = (rates.withColumn("_bk", _bucket("_t", unit)).groupBy("_cur", "_bk")
            .agg(F.max_by(F.struct("_rate", "_rat", "_rid"), F.struct("_t", "_rid")).alias("_p"))
            .withColumn("_kind", F.lit(1)))
    wanted = buckets.select("_cur", "_bk").distinct().withColumn(
        "_p", F.lit(None).cast("struct<_rate:double,_rat:timestamp_ntz,_rid:bigint>")).withColumn("_kind", F.lit(0))
    w = (Window.partitionBy("_cur").orderBy("_bk", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (last.unionByName(wanted).withColumn("_seed", F.last("_p", ignorenulls=True).over(w))
               .filter(F.col("_kind") == 0))
    return carried.select("_cur", "_bk", F.col("_seed._rate").alias("_seed_rate"),
                          F.col("_seed._rat").alias("_seed_rat"), F.col("_seed._rid").alias("_seed_rid"))


def rates_at_instants(instants: DataFrame, rates: DataFrame) -> DataFrame:
    """For each (``_cur``, ``_t``) of ``instants``: the latest of ``rates`` known then, as ``_known``.

    Instants and rates of one currency and one hour are unioned, sorted by
    time, and the last rate seen is carried forward with a window.  Rates sort
    before instants of the same time; among rates of one time the larger
    response id wins.  Each hour starts from a seed row holding the last rate
    of all earlier hours, so no task sorts more than one currency-hour.
    """
    point = F.struct("_rate", "_rat")
    wanted = instants.select("_cur", "_t", _bucket("_t").alias("_bk"), F.lit(2).alias("_kind"))
    seen = rates.select("_cur", "_t", _bucket("_t").alias("_bk"), F.lit(1).alias("_kind"), "_rid", point.alias("_point"))
    seeds = (last_rate_before_buckets(rates, wanted).filter(F.col("_seed_rate").isNotNull())
             .select("_cur", "_bk", F.lit(0).alias("_kind"), F.struct(
                 F.col("_seed_rate").alias("_rate"), F.col("_seed_rat").alias("_rat")).alias("_point")))
    events = wanted.unionByName(seen, allowMissingColumns=True).unionByName(seeds, allowMissingColumns=True)
    w = (Window.partitionBy("_cur", "_bk")
         .orderBy(F.col("_t").asc_nulls_first(), "_kind", F.col("_rid").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, 0))
    return (events.withColumn("_known", F.last("_point", ignorenulls=True).over(w))
            .filter((F.col("_kind") == 2) & F.col("_known").isNotNull()).select("_cur", "_t", "_known"))


def dated_rates(rows: DataFrame, rate_responses: DataFrame, currency_col: str, at_col: str) -> DataFrame:
    """As-of join: the latest usable rate of each row's currency known at ``at_col``.

    Adds ``dated_rate`` and ``rate_at``.  Spark has no as-of join.  All rows of
    a file land at one time, so the rate is looked up once for each distinct
    currency and time and joined back by equality.  Only those two columns are
    sorted, and adaptive execution can split the join where one file holds
    many rows.
    """
    rates = usable_rates(rate_responses).select(
        F.col("currency").alias("_cur"), F.col("requested_at").alias("_t"),
        F.col("response_id").alias("_rid"), F.col("rate").alias("_rate"), F.col("requested_at").alias("_rat"))
    instants = rows.select(F.col(currency_col).alias("_cur"), F.col(at_col).alias("_t")).dropna().distinct()
    known = rates_at_instants(instants, rates)
    identity = F.when(F.col(currency_col) == REPORTING_CURRENCY, F.lit(1.0))
    return (rows.join(known, (F.col(currency_col) == F.col("_cur")) & (F.col(at_col) == F.col("_t")), "left")
            .withColumn("dated_rate", F.coalesce("_known._rate", identity))
            .withColumn("rate_at", F.col("_known._rat")).drop("_cur", "_t", "_known"))


def rate_staleness(clean_expenses: DataFrame, rates: DataFrame) -> DataFrame:
    """Per booking currency and month-end: the rate applied and how old it is.

    ``rate_age_days`` is the month-end minus the calendar day of the rate's
    response: negative when a rate fetched after the month was applied to
    it.  Currencies without a rate show null age; EUR's identity rate has no
    response time.
    """
    per = (clean_expenses.filter(F.col("date").isNotNull())
           .groupBy("original_currency", "date").agg(F.count(F.lit(1)).alias("n_rows")))
    side = broadcast_if_small(rates.select(F.col("currency").alias("original_currency"), "rate", "rated_at"))
    j = per.join(side, "original_currency", "left")
    age = F.datediff(F.col("date"), F.to_date("rated_at"))
    return j.select("original_currency", "date", "n_rows", "rate", "rated_at", age.alias("rate_age_days"),
                    F.coalesce(age < 0, F.lit(False)).alias("rate_after_month"))


def conversion_drift(dated: DataFrame) -> DataFrame:
    """Per (booking currency, month): EUR actuals at today's rate and at the rate
    known when each row landed, and the difference.

    ``dated`` holds prepared expense rows with ``dated_rate`` (from
    :func:`dated_rates`) and today's ``amount_eur``.  Only dated rows with a
    parsed amount count; the drift is latest minus dated, and its share is
    relative to the dated total.
    """
    rows = dated.filter(F.col("date").isNotNull() & F.col("amount_local").isNotNull())
    per = rows.groupBy("original_currency", "date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("amount_local").alias("amount_local"),
        F.sum("amount_eur").alias("eur_latest_rate"),
        F.sum(F.col("amount_local") * F.col("dated_rate")).alias("eur_dated_rate"),
        F.count_if(F.col("dated_rate").isNull()).alias("rows_without_dated_rate"))
    drift = F.col("eur_latest_rate") - F.col("eur_dated_rate")
    return per.select("original_currency", "date", "n_rows", "amount_local", "eur_latest_rate",
                      "eur_dated_rate", drift.alias("drift_eur"),
                      F.try_divide(drift, F.abs(F.col("eur_dated_rate"))).alias("drift_share"),
                      "rows_without_dated_rate")


# ---- reference SQL (DuckDB) -------------------------------------------------


def _dated_rate_sql() -> str:
    return f"""
WITH {SILVER_SQL.strip()},
rate_points AS (
  SELECT currency, requested_at, arg_max_null(rate, response_id) AS rate
  FROM rate_usable GROUP BY currency, requested_at
),
j AS (
  SELECT x.*, r.rate AS point_rate, r.requested_at AS point_at
  FROM clean_expenses_all x
  ASOF LEFT JOIN rate_points r ON r.currency = x.original_currency AND r.requested_at <= x.landed_at
)
SELECT project_id, date, department, category, original_currency, amount_local, landed_at,
       CASE WHEN point_rate IS NOT NULL THEN point_rate WHEN original_currency = 'EUR' THEN 1.0 END AS dated_rate,
       point_at AS rate_at,
       amount_local * CASE WHEN point_rate IS NOT NULL THEN point_rate
                           WHEN original_currency = 'EUR' THEN 1.0 END AS amount_eur_dated,
       amount_eur AS amount_eur_latest
FROM j
"""


CONVERT_AT_DATED_RATE_SQL = _dated_rate_sql()

RATE_STALENESS_SQL = f"""
WITH {SILVER_SQL.strip()},
per AS (SELECT original_currency, date, count(*) AS n_rows FROM clean_expenses WHERE date IS NOT NULL GROUP BY ALL)
SELECT p.original_currency, p.date, p.n_rows, r.rate, r.rated_at,
       CAST(datediff('day', CAST(r.rated_at AS DATE), p.date) AS INTEGER) AS rate_age_days,
       coalesce(datediff('day', CAST(r.rated_at AS DATE), p.date) < 0, false) AS rate_after_month
FROM per p LEFT JOIN rate_table r ON r.currency = p.original_currency
"""

CONVERSION_DRIFT_SQL = f"""
WITH d AS ({CONVERT_AT_DATED_RATE_SQL})
SELECT original_currency, date, count(*) AS n_rows, sum(amount_local) AS amount_local,
       sum(amount_eur_latest) AS eur_latest_rate, sum(amount_eur_dated) AS eur_dated_rate,
       sum(amount_eur_latest) - sum(amount_eur_dated) AS drift_eur,
       CASE WHEN sum(amount_eur_dated) <> 0
            THEN (sum(amount_eur_latest) - sum(amount_eur_dated)) / abs(sum(amount_eur_dated)) END AS drift_share,
       count(*) FILTER (WHERE dated_rate IS NULL) AS rows_without_dated_rate
FROM d WHERE date IS NOT NULL AND amount_local IS NOT NULL
GROUP BY original_currency, date
"""
