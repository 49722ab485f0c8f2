"""Exchange rates from stored rate-service responses, and conversion to EUR.

Rates are an input table of landed responses, so a rerun converts exactly as
before.  The latest usable response of a base currency gives its rate; EUR
converts at 1.0 unless it has responses of its own.  The rate table holds one
row per three-letter currency code, a bound that makes it safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from budgetmart.functions.rates import outcome, usable, with_payload_fields
from budgetmart.operators.joins import broadcast_if_small

REPORTING_CURRENCY = "EUR"


def usable_rates(rate_responses: DataFrame) -> DataFrame:
    """Every usable response: ``response_id, currency, requested_at, rate``."""
    parsed = with_payload_fields(rate_responses)
    return parsed.filter(usable()).select(
        "response_id", F.col("base_currency").alias("currency"), "requested_at",
        F.col("eur_rate").alias("rate"))


def rate_table(rate_responses: DataFrame) -> DataFrame:
    """One EUR rate per currency: ``currency, rate, rated_at``.

    Every requested base currency gets a row (null rate when none of its
    responses is usable), plus EUR itself.  Ties on ``requested_at`` go to the
    larger ``response_id``.
    """
    spark = rate_responses.sparkSession
    latest = (usable_rates(rate_responses)
              .groupBy("currency")
              .agg(F.max_by(F.struct("rate", "requested_at"),
                            F.struct("requested_at", "response_id")).alias("_pick"))
              .select("currency", F.col("_pick.rate").alias("rate"),
                      F.col("_pick.requested_at").alias("rated_at")))
    eur = spark.range(1).select(F.lit(REPORTING_CURRENCY).alias("currency"))
    bases = rate_responses.select(F.col("base_currency").alias("currency")).unionByName(eur).distinct()
    joined = bases.join(latest, "currency", "left")
    is_eur = F.col("currency") == F.lit(REPORTING_CURRENCY)
    return joined.select(
        "currency",
        F.when(F.col("rate").isNull() & is_eur, F.lit(1.0)).otherwise(F.col("rate")).alias("rate"),
        F.col("rated_at").cast("timestamp_ntz").alias("rated_at"))


def attach_rate(rows: DataFrame, rates: DataFrame, currency_col: str = "original_currency") -> DataFrame:
    """Left-join the rate of each row's currency as ``rate`` (null when unknown)."""
    side = broadcast_if_small(rates.select(F.col("currency").alias("_rate_currency"),
                                           F.col("rate").alias("rate")))
    return rows.join(side, rows[currency_col] == side["_rate_currency"], "left").drop("_rate_currency")


def rate_history(rate_responses: DataFrame) -> DataFrame:
    """Every usable response with the previous rate of the same currency and the change.

    ``lag`` runs per (currency, day); the first response of a day takes the
    last rate of the earlier days from a per-currency window over one marker
    row per day, so a currency with many responses is never sorted in one task.
    """
    from budgetmart.operators.dated_rates import last_rate_before_buckets
    unit = "day"
    usable = usable_rates(rate_responses).withColumn("_bk", F.date_trunc(unit, "requested_at"))
    w = Window.partitionBy("currency", "_bk").orderBy("requested_at", "response_id")
    within = usable.withColumn("_lag", F.lag("rate").over(w)).withColumn("_rn", F.row_number().over(w))
    events = usable.select(F.col("currency").alias("_cur"), F.col("requested_at").alias("_t"),
                           F.col("response_id").alias("_rid"), F.col("rate").alias("_rate"),
                           F.col("requested_at").alias("_rat"))
    seeds = last_rate_before_buckets(events, usable.select(F.col("currency").alias("_cur"), "_bk"), unit)
    j = within.join(seeds, (within["currency"] == seeds["_cur"]) & (within["_bk"] == seeds["_bk"]), "left")
    r = j.withColumn("prev_rate", F.when(F.col("_rn") == 1, F.col("_seed_rate")).otherwise(F.col("_lag")))
    return r.select(
        "response_id", "currency", "requested_at", "rate", "prev_rate",
        F.when(F.col("prev_rate").isNotNull() & (F.col("prev_rate") != 0),
               F.col("rate") / F.col("prev_rate") - 1).alias("change_pct"))


def rate_fetch_failures(rate_responses: DataFrame) -> DataFrame:
    """Responses per base currency and outcome, with the first and last request time."""
    parsed = with_payload_fields(rate_responses).withColumn("outcome", outcome())
    return (parsed.groupBy("base_currency", "outcome")
            .agg(F.count(F.lit(1)).alias("n_responses"),
                 F.min("requested_at").alias("first_at"), F.max("requested_at").alias("last_at")))


def unmapped_currencies(clean_expenses: DataFrame) -> DataFrame:
    """Registry currencies in use by expenses that no usable rate covers."""
    return (clean_expenses.filter(F.col("rate").isNull() & F.col("original_currency").isNotNull())
            .select(F.col("original_currency").alias("currency")).distinct())


# ---- reference SQL (DuckDB) -------------------------------------------------

USABLE_RATES_SQL = """
rate_checked AS (
  SELECT *,
         coalesce(json_valid(payload) AND json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT',
                  false) AS is_object
  FROM rate_responses
),
rate_parsed AS (
  SELECT * REPLACE (CASE WHEN is_object THEN payload ELSE '{}' END AS payload),
         payload IS NULL AS no_payload
  FROM rate_checked
),
rate_usable AS (
  SELECT response_id, base_currency AS currency, requested_at,
         CAST(json_extract(payload, '$.conversion_rates.EUR') AS DOUBLE) AS rate
  FROM rate_parsed
  WHERE is_object AND json_extract_string(payload, '$.result') = 'success'
    AND json_type(payload, '$.conversion_rates.EUR') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
),
rate_latest AS (
  SELECT currency, arg_max_null(rate, (requested_at, response_id)) AS rate,
         arg_max_null(requested_at, (requested_at, response_id)) AS rated_at
  FROM rate_usable GROUP BY currency
),
rate_table AS (
  SELECT c.currency,
         CASE WHEN l.rate IS NULL AND c.currency = 'EUR' THEN 1.0 ELSE l.rate END AS rate,
         l.rated_at
  FROM (SELECT base_currency AS currency FROM rate_responses UNION SELECT 'EUR') c
  LEFT JOIN rate_latest l USING (currency)
)"""

RATE_TABLE_SQL = f"WITH {USABLE_RATES_SQL.strip()}\nSELECT currency, rate, rated_at FROM rate_table\n"

RATE_HISTORY_SQL = f"""
WITH {USABLE_RATES_SQL.strip()},
h AS (
  SELECT response_id, currency, requested_at, rate,
         lag(rate) OVER (PARTITION BY currency ORDER BY requested_at, response_id) AS prev_rate
  FROM rate_usable
)
SELECT response_id, currency, requested_at, rate, prev_rate,
       CASE WHEN prev_rate IS NOT NULL AND prev_rate <> 0 THEN rate / prev_rate - 1 END AS change_pct
FROM h
"""

RATE_FETCH_FAILURES_SQL = f"""
WITH {USABLE_RATES_SQL.strip()},
o AS (
  SELECT base_currency, requested_at,
    CASE WHEN no_payload THEN 'no_response'
         WHEN NOT is_object THEN 'not_json'
         WHEN coalesce(json_extract_string(payload, '$.result') <> 'success', true)
           THEN 'error:' || coalesce(json_extract_string(payload, '$."error-type"'), 'unknown')
         WHEN coalesce(json_type(payload, '$.conversion_rates.EUR') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT'), true)
           THEN 'no_eur'
         ELSE 'ok' END AS outcome
  FROM rate_parsed
)
SELECT base_currency, outcome, count(*) AS n_responses, min(requested_at) AS first_at,
       max(requested_at) AS last_at
FROM o GROUP BY base_currency, outcome
"""


