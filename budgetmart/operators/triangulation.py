"""EUR rates through cross rates, for currencies without a usable direct rate.

A successful response for base ``B`` quotes many currencies: ``C`` per one
``B``.  When ``B`` has a EUR rate, any quoted ``C`` gets ``EUR per C = EUR
per B / (C per B)``.  Rates spread outward from the currencies with a direct
rate, one hop per round, using each base's latest successful response (even a
body without EUR still carries cross rates).  Among several ways to reach a
currency in the same round, the most recent quote wins.  Every round is a
join of the (small) quote table with the currencies known so far; there are
at most as many rounds as currencies.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetmart.functions.rates import with_payload_fields
from budgetmart.operators.joins import cut_lineage


def latest_quotes(rate_responses: DataFrame) -> DataFrame:
    """``base, quote, units_per_base, quoted_at``, from each base's latest successful body."""
    parsed = with_payload_fields(rate_responses).filter(
        F.col("is_object") & (F.col("result") == "success"))
    payload = F.from_json("payload", "conversion_rates map<string,string>")
    latest = (parsed.withColumn("_rates", payload["conversion_rates"])
              .filter(F.col("_rates").isNotNull())
              .groupBy("base_currency")
              .agg(F.max_by(F.struct("_rates", "requested_at"),
                            F.struct("requested_at", "response_id")).alias("_p")))
    exploded = latest.select(F.col("base_currency").alias("base"), F.col("_p.requested_at").alias("quoted_at"),
                             F.explode(F.col("_p._rates")).alias("quote", "_units_text"))
    units = F.when(F.col("_units_text").rlike(r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"),
                   F.col("_units_text").cast("double"))
    return (exploded.withColumn("units_per_base", units)
            .filter((F.col("units_per_base") > 0) & (F.col("quote") != F.col("base")))
            .select("base", "quote", "units_per_base", "quoted_at"))


def triangulate_missing_rates(rates: DataFrame, rate_responses: DataFrame) -> DataFrame:
    """One row per currency seen as a base or a quote.

    ``rate`` is EUR per unit; ``method`` is ``direct`` (the rate table),
    ``cross`` (derived through ``via_currency``) or ``none``; ``hops`` counts
    the cross steps from a direct rate; ``rated_at`` is the time of the
    latest quote used.
    """
    quotes = cut_lineage(latest_quotes(rate_responses))
    known = cut_lineage(rates.filter(F.col("rate").isNotNull()).select(
        "currency", "rate", F.lit(None).cast("string").alias("via_currency"), F.lit(0).alias("hops"),
        F.col("rated_at")))
    frontier = known
    for round_no in count(1):
        reach = (quotes.join(frontier.select(F.col("currency").alias("base"), F.col("rate").alias("_base_rate"),
                                             F.col("rated_at").alias("_base_at")), "base")
                 .join(known.select("currency"), F.col("quote") == F.col("currency"), "left_anti"))
        best = (reach.groupBy(F.col("quote").alias("currency"))
                .agg(F.max_by(F.struct((F.col("_base_rate") / F.col("units_per_base")).alias("rate"),
                                       F.col("base").alias("via_currency"),
                                       F.greatest("quoted_at", "_base_at").alias("rated_at")),
                              F.struct("quoted_at", "base")).alias("_b"))
                .select("currency", "_b.rate", "_b.via_currency", F.lit(round_no).alias("hops"),
                        "_b.rated_at"))
        frontier = cut_lineage(best)
        if frontier.isEmpty():
            break
        known = cut_lineage(known.unionByName(frontier))
    seen = (rates.select("currency")
            .unionByName(quotes.select(F.col("base").alias("currency")))
            .unionByName(quotes.select(F.col("quote").alias("currency"))).distinct())
    out = seen.join(known, "currency", "left")
    method = (F.when(F.col("hops") == 0, F.lit("direct")).when(F.col("hops") > 0, F.lit("cross"))
              .otherwise(F.lit("none")))
    return out.select("currency", "rate", method.alias("method"), "via_currency",
                      F.col("hops").cast("int").alias("hops"), F.col("rated_at").cast("timestamp_ntz"))
