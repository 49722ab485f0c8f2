"""Column functions: periods, amounts, calendar fields and rate payloads (made-up rows)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from budgetmart.functions.amounts import is_unparseable_amount, parse_amount
from budgetmart.functions.calendar import date_id, is_weekend, iso_week, weekday_number
from budgetmart.functions.periods import month_end, period_reason
from budgetmart.functions.rates import outcome, usable, with_payload_fields


def test_month_end_guards_invalid_periods(spark):
    rows = [(2024, "2"), (2024, "02"), (2023, "12"), (2024, "4"), (2024, " 4"), (2024, "00"), (2024, "0"),
            (2024, "13"), (2024, "100"), (2024, "2O"), (2024, ""), (2024, None), (None, "05")]
    df = spark.createDataFrame(rows, "year int, month string")
    got = df.select(month_end("year", "month").alias("d"), period_reason("year", "month").alias("r")).collect()
    assert [r["d"] for r in got] == [dt.date(2024, 2, 29), dt.date(2024, 2, 29), dt.date(2023, 12, 31),
                                     dt.date(2024, 4, 30)] + [None] * 9
    assert [r["r"] for r in got] == [None] * 4 + ["bad_month"] * 7 + ["null_month", "null_year"]


def test_amount_text_parsing(spark):
    texts = ["1520.75", "-4", " 12.5 ", "+3", "NA", "NaN", "n/a", "TBD", "-", "#REF!", "1 250,00", "abc", "",
             None, "1e5", ".5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_amount("t").alias("v"), is_unparseable_amount("t").alias("bad")).collect()
    assert [r["v"] for r in got] == [1520.75, -4.0, 12.5, 3.0] + [None] * 12
    assert [r["bad"] for r in got] == [False] * 4 + [True] * 8 + [False, False, True, True]


def test_calendar_fields(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 31),), (dt.date(2023, 9, 30),), (None,)], "d date")
    got = df.select(date_id("d").alias("k"), weekday_number("d").alias("w"), iso_week("d").alias("wk"),
                    is_weekend("d").alias("we")).collect()
    assert (got[0]["k"], got[0]["w"], got[0]["wk"], got[0]["we"]) == (20241231, 1, 1, False)
    assert got[1]["we"] is True and got[1]["w"] == 5
    assert got[2]["k"] is None


def test_rate_payload_outcomes(spark):
    # Bodies made up for the test, shaped like the rate service's answers.
    bodies = [
        ('{"result":"success","conversion_rates":{"EUR":0.5,"USD":1}}', "ok", 0.5),
        ('{"result":"success","conversion_rates":{"USD":1}}', "no_eur", None),
        ('{"result":"success","conversion_rates":{"EUR":"x"}}', "no_eur", None),
        ('{"result":"error","error-type":"unsupported-code"}', "error:unsupported-code", None),
        ('{"result":"error"}', "error:unknown", None),
        ('{"result":"success","base_code":"ETB","c', "not_json", None),
        ("<html><head><title>502 Bad Gateway</title></head></html>", "not_json", None),
        ("[1,2]", "not_json", None),
        (None, "no_response", None),
    ]
    df = spark.createDataFrame([(b,) for b, _, _ in bodies], "payload string")
    got = with_payload_fields(df).select(outcome().alias("o"), F.when(usable(), F.col("eur_rate")).alias("r")) \
        .collect()
    assert [r["o"] for r in got] == [o for _, o, _ in bodies]
    assert [r["r"] for r in got] == [r for _, _, r in bodies]


def test_month_text_with_a_line_break_is_no_month(spark):
    df = spark.createDataFrame([(2024, "04\n"), (2024, "4\r"), (2024, "04")], "year int, month string")
    from budgetmart.functions.periods import month_end
    assert [r[0] is None for r in df.select(month_end()).collect()] == [True, True, False]


def test_rate_sent_as_text_is_no_rate(spark):
    from budgetmart.functions.rates import with_payload_fields
    body = '{"result":"success","conversion_rates":{"EUR":%s,"USD":1}}'
    df = spark.createDataFrame([(body % '"0.5"',), (body % "0.5",)], "payload string")
    assert [r["eur_rate"] for r in with_payload_fields(df).collect()] == [None, 0.5]
