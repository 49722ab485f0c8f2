"""Stored responses of the "latest rates for one base currency" service.

A body is usable when it is a JSON object with ``result == "success"`` and a
numeric ``conversion_rates.EUR`` (EUR per one unit of the base currency).
Everything else -- error bodies, HTML error pages, truncated JSON, missing
payloads -- yields no rate and a failure outcome instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAYLOAD_SCHEMA = ("result string, `error-type` string, "
                  "conversion_rates map<string,string>, _unparsed string")
NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
EUR_SCHEMA = "conversion_rates struct<EUR: double>"


def parse_payload(payload: Column | str = "payload") -> Column:
    """The payload as a struct; ``_unparsed`` holds bodies that are not JSON."""
    p = F.col(payload) if isinstance(payload, str) else payload
    return F.from_json(p, PAYLOAD_SCHEMA, {"columnNameOfCorruptRecord": "_unparsed"})


def with_payload_fields(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``is_object``, ``result``, ``error_type`` and ``eur_rate`` columns."""
    j = parse_payload(payload)
    eur_text = j["conversion_rates"]["EUR"]
    # Read as a number, a rate sent as a JSON string is null.
    eur = F.from_json(F.col(payload), EUR_SCHEMA)["conversion_rates"]["EUR"]
    return (df
            .withColumn("is_object", F.col(payload).isNotNull() & j["_unparsed"].isNull()
                        & F.json_object_keys(F.col(payload)).isNotNull())
            .withColumn("result", j["result"])
            .withColumn("error_type", j.getField("error-type"))
            .withColumn("eur_rate", F.when(eur_text.rlike(NUMBER), eur)))


def usable() -> Column:
    """Condition on columns added by :func:`with_payload_fields`."""
    return F.coalesce(F.col("is_object") & (F.col("result") == "success")
                      & F.col("eur_rate").isNotNull(), F.lit(False))


def outcome() -> Column:
    """Why a response gave a rate or not (columns from :func:`with_payload_fields`)."""
    return (F.when(F.col("payload").isNull(), F.lit("no_response"))
            .when(~F.col("is_object"), F.lit("not_json"))
            .when(F.coalesce(F.col("result") != "success", F.lit(True)),
                  F.concat(F.lit("error:"), F.coalesce(F.col("error_type"), F.lit("unknown"))))
            .when(F.col("eur_rate").isNull(), F.lit("no_eur"))
            .otherwise(F.lit("ok")))
