"""Streaming jobs on made-up expense rows landing in two files, with a restart between them."""

from __future__ import annotations

import datetime as dt
import os

from budgetmart.schemas import EXPENSE_ROWS, PROJECT_ALIASES, PROJECTS
from budgetmart.streaming import jobs as sj
from budgetmart.streaming import sinks


def _rates(spark):
    return spark.createDataFrame([("XOF", 0.0015, None), ("EUR", 1.0, None)],
                                 "currency string, rate double, rated_at timestamp_ntz")


def _row(id_, month, amount, landed, source="SN000002.db"):
    return (source, id_, 2024, month, "Ops", "Fuel", amount, None, "XOF", landed)


def _write_file(spark, folder, name, rows):
    spark.createDataFrame(rows, EXPENSE_ROWS).coalesce(1).write.parquet(os.path.join(folder, name))


def _stream(spark, folder):
    return spark.readStream.schema(EXPENSE_ROWS).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(folder)


def test_monthly_actuals_and_month_closing_across_a_restart(spark, tmp_path):
    projects = spark.createDataFrame([("SN000002", "Senegal", "XOF")], PROJECTS)
    aliases = spark.createDataFrame([], PROJECT_ALIASES)
    landing = str(tmp_path / "landing")
    jan_close = dt.datetime(2024, 2, 1) + dt.timedelta(days=90)
    first = [
        _row(1, "01", "100", dt.datetime(2024, 2, 3)),
        _row(1, "01", "100", dt.datetime(2024, 2, 3)),      # an exact repeat: counts once
        _row(2, "01", "n/a", dt.datetime(2024, 2, 4)),       # no amount, still a row
        _row(3, "02", "40", dt.datetime(2024, 3, 2)),
        _row(4, "13", "9", dt.datetime(2024, 3, 2)),         # invalid month: ignored
    ]
    second = [
        _row(5, "01", "7", jan_close - dt.timedelta(hours=1)),   # on time, just before January closes
        _row(6, "01", "1000", jan_close + dt.timedelta(days=3)),  # too late for January
        _row(7, "02", "60", dt.datetime(2024, 6, 1)),            # February closed on 30 May: too late
        _row(1, "01", "100", dt.datetime(2024, 2, 3), "ZZ000009.db"),  # unregistered file: ignored
    ]
    monthly, m_ckpt = str(tmp_path / "monthly"), str(tmp_path / "m_ckpt")
    closing, c_ckpt = str(tmp_path / "closing"), str(tmp_path / "c_ckpt")

    def run():
        sj.await_done(sj.start_monthly_actuals(_stream(spark, landing), projects, aliases, _rates(spark),
                                               monthly, m_ckpt))
        sj.await_done(sj.start_month_closing(_stream(spark, landing), projects, aliases, _rates(spark),
                                             closing, c_ckpt))

    _write_file(spark, landing, "part-1", first)
    run()
    _write_file(spark, landing, "part-2", second)
    run()

    got = {(r["date"].month): (round(r["actual_eur"], 9), r["n_rows"])
           for r in sinks.read_latest(spark, monthly).collect()}
    assert got == {1: (round((100 + 7 + 1000) * 0.0015, 9), 4), 2: (round(100 * 0.0015, 9), 2)}
    closed = {r["date"].month: (round(r["actual_eur"], 9), r["n_on_time"], r["n_too_late"])
              for r in sinks.read_latest(spark, closing).collect()}
    assert closed == {1: (round(107 * 0.0015, 9), 3, 1), 2: (round(40 * 0.0015, 9), 1, 1)}


def test_rows_count_in_whatever_order_their_files_arrive(spark, tmp_path):
    projects = spark.createDataFrame([("SN000002", "Senegal", "XOF")], PROJECTS)
    aliases = spark.createDataFrame([], PROJECT_ALIASES)
    files = [[_row(1, "01", "100", dt.datetime(2024, 2, 9))], [_row(2, "01", "50", dt.datetime(2024, 2, 1))],
             [_row(1, "01", "100", dt.datetime(2024, 2, 9)), _row(3, "01", "7", dt.datetime(2024, 6, 1))]]
    for name, order in (("up", files), ("down", files[::-1])):
        landing = str(tmp_path / name)
        for k, rows in enumerate(order):
            _write_file(spark, landing, f"part-{k}", rows)
            sj.await_done(sj.start_monthly_actuals(_stream(spark, landing), projects, aliases, _rates(spark),
                                                   f"{landing}-monthly", f"{landing}-m"))
            sj.await_done(sj.start_month_closing(_stream(spark, landing), projects, aliases, _rates(spark),
                                                 f"{landing}-closing", f"{landing}-c"))
        monthly = sinks.read_latest(spark, f"{landing}-monthly").first()
        closing = sinks.read_latest(spark, f"{landing}-closing")
        assert (round(monthly["actual_eur"], 9), monthly["n_rows"]) == (round(157 * 0.0015, 9), 3)
        assert tuple(closing.select("n_on_time", "n_too_late").first()) == (2, 1)
        assert sj.closed_months(closing).count() == 1


def test_keyed_table_survives_a_stop_before_its_list_is_written(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "keyed")
    write = sinks.upsert_each_batch(root, ["k"])
    frame = lambda rows: spark.createDataFrame(rows, "k string, v int")
    write(frame([("a", 1), ("b", 1)]), 0)
    with monkeypatch.context() as stop:
        stop.setattr(spark, "createDataFrame", None)  # the list of versions can't be made
        try:
            write(spark.range(1).selectExpr("'a' AS k", "2 AS v"), 1)
        except TypeError:
            pass
    assert {tuple(r) for r in sinks.read_latest(spark, root).select("k", "v").collect()} == {("a", 1), ("b", 1)}
    write(frame([("a", 2)]), 1)
    write(frame([("a", 2)]), 1)  # the same batch once more
    assert {tuple(r) for r in sinks.read_latest(spark, root).select("k", "v").collect()} == {("a", 2), ("b", 1)}


def test_totals_keep_no_state_beside_their_table(spark, tmp_path):
    projects = spark.createDataFrame([("SN000002", "Senegal", "XOF")], PROJECTS)
    aliases = spark.createDataFrame([], PROJECT_ALIASES)
    landing, seen = str(tmp_path / "landing"), dt.datetime(2024, 2, 9)
    for k in range(2):  # the same row again, beside a new one
        _write_file(spark, landing, f"part-{k}", [_row(1, "01", "100", seen), _row(k + 2, "01", "5", seen)])
    query = sj.start_monthly_actuals(_stream(spark, landing), projects, aliases, _rates(spark),
                                     str(tmp_path / "monthly"), str(tmp_path / "ckpt"))
    sj.await_done(query)
    assert [p["stateOperators"] for p in query.recentProgress if p["numInputRows"]] == [[], []]
    assert sinks.read_latest(spark, str(tmp_path / "monthly")).first()["n_rows"] == 3
