"""Files sent again: changes between deliveries, and totals that follow them, against plain versions.

All files are made up for the test; some are damaged on purpose.
"""

from __future__ import annotations

import calendar
import csv
import datetime as dt
import io
import sqlite3
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from budgetmart.plans import audited, deliveries, gold_changes, schema_drift
from budgetmart.plans.landing import ingest_landing_folders
from budgetmart.plans.layers import Layers
from budgetmart.schemas import LANDING_DELIVERIES, PROJECT_ALIASES, PROJECTS, RATE_RESPONSES
from budgetmart.streaming import jobs, landing

_random = np.random.default_rng(3)
PROJECTS_ROWS = [("KE000001", "Kenya", "KES"), ("BE000002", "Belgium", "EUR"), ("HT000003", "Haiti", "HTG")]
RATE = {"KES": 0.5, "EUR": 1.0, "HTG": None}
ALIAS = {"KEOOOOO1": "KE000001"}
START = dt.datetime(2024, 1, 5)


def budget_file(rows: list[tuple], quoted: bool) -> bytes:
    names = ["category", "id", "year", "month", "department", "budget_eur"]
    out = io.StringIO()
    writer = csv.writer(out, quoting=csv.QUOTE_ALL if quoted else csv.QUOTE_MINIMAL)
    writer.writerow(names if quoted else names[::-1])
    for id_, year, month, department, category, amount in rows:
        cells = [category, id_, year, month, department, amount]
        writer.writerow(cells if quoted else cells[::-1])
    return out.getvalue().encode("utf-8-sig" if quoted else "utf-8")


def expense_file(rows: list[tuple]) -> bytes:
    con = sqlite3.connect(":memory:")
    con.execute("create table expenses (year, id, month, department, category, amount_local, currency)")
    con.executemany("insert into expenses values (?2, ?1, ?3, ?4, ?5, ?6, 'XXX')", rows)
    con.commit()
    return con.serialize()


def some_rows() -> list[tuple]:
    pick = lambda *values: values[int(_random.integers(0, len(values)))]
    return [(int(k), 2024, pick("01", "3", "13", None), pick("Ops", " Ops", None), pick("Fuel", "Rent"), pick("10.50", "7", "n/a", None))
            for k in _random.integers(0, 4, int(_random.integers(1, 12)))]


@pytest.fixture(scope="module")
def sent() -> list[tuple[int, str, dt.datetime, bytes, list[tuple]]]:
    """Deliveries with the rows that each should give."""
    paths = ["landing/budget/KE000001_budget.csv", "landing/budget/KEOOOOO1_budget.csv", "landing/budget/BE000002_budget.csv",
             "landing/expenses/KE000001.db", "landing/expenses/BE000002.db", "landing/expenses/HT000003.db"]
    out = []
    for k in range(40):
        path, rows = paths[int(_random.integers(0, len(paths)))], some_rows()
        content = expense_file(rows) if path.endswith(".db") else budget_file(rows, k % 2 == 0)
        if k % 7 == 3:
            content, rows = (b"", content[:len(content) // 2] if path.endswith(".db") else b"id\n1,2\n")[k % 2], []
        out.append((100 - k if k % 5 else 200 + k, path, START + dt.timedelta(hours=k // 2 * 9), content, rows))
    last = max(out, key=lambda row: (row[2], row[0]))
    out.append((300, last[1], START + dt.timedelta(days=90), last[3], last[4]))  # sent again unchanged
    out += [(400 + k, path, START, b"x", []) for k, path in enumerate(
        ["landing/budget/old/KE000001_budget.csv", "landing/budget/KE000001.csv", "landing/expenses/XX999999.db"])]
    return out


@pytest.fixture(scope="module")
def tables(spark, sent, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("tables")
    put = lambda name, rows, schema: spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    put("projects", PROJECTS_ROWS, PROJECTS)
    put("project_aliases", list(ALIAS.items()), PROJECT_ALIASES)
    put("rate_responses", [(1, "KES", START, 200, '{"result":"success","conversion_rates":{"EUR":0.5}}')], RATE_RESPONSES)
    put("landing_deliveries", [row[:4] for row in sent], LANDING_DELIVERIES)
    return str(root)


def amount(text: str | None) -> float | None:
    return None if text in (None, "n/a") else float(text)


def test_changes_between_deliveries(spark, sent, tables):
    content = lambda rows: Counter((*row[:5], amount(row[5])) for row in rows)
    total = lambda rows: round(sum(own), 6) if (own := [amount(row[5]) for row in rows if amount(row[5]) is not None]) else None
    want, before = {}, {}
    for delivery_id, path, at, _, rows in sorted(sent, key=lambda row: (row[2], row[0])):
        if delivery_id >= 400:
            continue
        if path in before:
            old, new = content(before[path]), content(rows)
            want[delivery_id] = (path, at, bool(rows), len(rows), (new - old).total(), (old - new).total(), total(before[path]), total(rows))
        before[path] = rows
    found = {row["delivery_id"]: tuple(row)[1:] for row in deliveries.redelivery_changes(spark, tables).collect()}
    assert found == want and want[300][4:6] == (0, 0)


def plain_totals(sent: list) -> dict:
    last = {}
    for delivery_id, path, at, _, rows in sorted(sent, key=lambda row: (row[2], row[0])):
        if delivery_id < 400:
            last[path] = rows
    out, currency = {}, {project: code for project, _, code in PROJECTS_ROWS}
    for path, rows in last.items():
        budget, token = path.endswith(".csv"), path.split("/")[-1].split(".")[0].removesuffix("_budget")
        project = ALIAS.get(token, token)
        for _, year, month, _, _, text in rows:
            if month in ("01", "3"):
                date = dt.date(year, int(month), calendar.monthrange(year, int(month))[1])
                own = out.setdefault((project, date), [0, 0, None, None])
                own[not budget] += 1
                rate = 1.0 if budget else RATE[currency[project]]
                if amount(text) is not None and rate is not None:
                    own[3 - budget] = (own[3 - budget] or 0) + amount(text) * rate
    return {key: tuple(values) for key, values in out.items()}


def test_files_are_decoded_by_several_tasks(spark, sent, tmp_path):
    # All deliveries come from one partition, as from a table of one small file.
    rows = [(i, path, at, content) for i, path, at, content, _ in sent]
    files = spark.createDataFrame(rows, LANDING_DELIVERIES).coalesce(1).withColumn("is_budget", F.col("path").startswith("landing/budget/"))
    deliveries.decode_deliveries(files.where("is_budget"), str(tmp_path / "cells"))
    written = spark.read.parquet(str(tmp_path / "cells")).select(F.input_file_name().alias("file")).distinct().count()
    assert written > 1


def test_stream_follows_deliveries_across_stops(spark, sent, tables, tmp_path):
    from budgetmart.operators.currency import rate_table
    source, target, checkpoint = (str(tmp_path / name) for name in ("source", "target", "checkpoint"))
    read = lambda name: spark.read.parquet(f"{tables}/{name}.parquet")
    ordered = sorted((row[:4] for row in sent), key=lambda row: (row[2], row[0]))
    totals = lambda: {(r["project_id"], r["date"]): tuple(r)[2:] for r in landing.landing_totals(spark, target).collect()}

    def run() -> None:
        stream = spark.readStream.schema(LANDING_DELIVERIES).option("maxFilesPerTrigger", 1).parquet(source)
        jobs.await_done(landing.start_landing_refresh(stream, read("projects"), read("project_aliases"),
                                                      rate_table(read("rate_responses")), target, checkpoint))

    spark.createDataFrame(ordered[:1], LANDING_DELIVERIES).limit(0).write.parquet(source)
    assert landing.landing_totals(spark, target).count() == 0
    for part in (ordered[:15], ordered[15:30], ordered[30:]):
        spark.createDataFrame(part, LANDING_DELIVERIES).coalesce(1).write.mode("append").parquet(source)
        run()
        done = ordered[:ordered.index(part[-1]) + 1]
        assert totals() == plain_totals([row for row in sent if row[:4] in done])
    again = [(500, *ordered[-1][1:2], START + dt.timedelta(days=99), ordered[-1][3])]
    before = totals()
    spark.createDataFrame(again, LANDING_DELIVERIES).write.mode("append").parquet(source)
    run()
    assert totals() == before
    # Files may also arrive out of order: an older delivery doesn't replace a newer one.
    spark.createDataFrame([(1, ordered[-1][1], START, b"")], LANDING_DELIVERIES).write.mode("append").parquet(source)
    run()
    assert totals() == before


def plain_gold(sent: list, before: dt.datetime) -> Counter:
    last, out, currency = {}, Counter(), {project: (country, code) for project, country, code in PROJECTS_ROWS}
    for delivery_id, path, at, _, rows in sorted(sent, key=lambda row: (row[2], row[0])):
        if delivery_id < 400 and at < before:
            last[path] = rows
    sides = ([], [])
    for path, rows in last.items():
        token = path.split("/")[-1].split(".")[0].removesuffix("_budget")
        for _, year, month, department, category, text in rows:
            date = dt.date(year, int(month), calendar.monthrange(year, int(month))[1]) if month in ("01", "3") else None
            sides[path.endswith(".db")].append(((ALIAS.get(token, token), date, department, category), amount(text)))
    for key, budget in sides[0]:
        for other, spent in sides[1]:
            if key == other:
                (project, date, department, category), (country, code) = key, currency[key[0]]
                eur = None if spent is None or RATE[code] is None else spent * RATE[code]
                out[department, category, budget, project, country, date, spent, code, RATE[code], eur] += 1
    return out


def test_changes_add_up_to_gold_in_every_run(spark, sent, tables, tmp_path):
    # Spread over months, so that files change from run to run.
    spread = [(row[0], row[1], START + 60 * (row[2] - START) if row[0] != 300 else dt.datetime(2027, 1, 1), *row[3:]) for row in sent]
    frame = spark.createDataFrame([row[:4] for row in spread], LANDING_DELIVERIES)
    layers, steps, whole = Layers(spark, tables), str(tmp_path / "steps"), str(tmp_path / "whole")
    last = dt.date(2027, 1, 31)
    for run in (dt.date(2024, 2, 29), dt.date(2024, 9, 30)):
        gold_changes.refresh_gold(layers, frame, steps, run)
    with pytest.MonkeyPatch.context() as patch:  # a stop before the last step
        patch.setattr(gold_changes.RunTables, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            gold_changes.refresh_gold(layers, frame, steps, last)
    found = [gold_changes.refresh_gold(layers, frame, root, last) for root in (steps, whole)]
    assert Counter(found[0].collect()) == Counter(found[1].collect())
    rows = [tuple(row) for row in found[1].collect()]
    assert all(row[-1] for row in rows) and len({row[0] for row in rows}) > 3
    for year, month in ((2024, 1), (2024, 4), (2024, 8), (2025, 1), (2027, 1)):
        end = dt.date(year, month, calendar.monthrange(year, month)[1])
        total = Counter()
        for row in rows:
            if row[0] <= end:
                total[row[1:-1]] += row[-1]
        want = plain_gold(spread, dt.datetime.combine(end + dt.timedelta(days=1), dt.time()))
        assert {key: n for key, n in total.items() if n} == want
    copies = {tuple(row)[:-1]: row["copies"] for row in gold_changes.gold_as_of(found[1], last).collect()}
    assert copies == plain_gold(spread, dt.datetime(2028, 1, 1)) and copies
    assert not [row for row in rows if row[0] == last]  # a file sent again unchanged


def test_whole_numbers_are_read_exactly(spark, tmp_path):
    big = 9007199254740993
    content = f"id,year,month,department,category,budget_eur\n{big},2024.0,1,a,b,5\n7,2024.7,1,a,b,5\n".encode()
    database = expense_file([(big, 2024.0, "1", "a", "b", 5), (7, 2024.7, "1", "a", "b", 5)])
    put = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    put("projects", PROJECTS_ROWS, PROJECTS)
    put("project_aliases", [], PROJECT_ALIASES)
    put("landing_deliveries", [(1, "landing/budget/BE000002_budget.csv", START, content),
                               (2, "landing/expenses/BE000002.db", START, database)], LANDING_DELIVERIES)
    rows = ingest_landing_folders(spark, str(tmp_path)).collect()
    assert sorted((r["id"], r["year"] or 0) for r in rows) == [(7, 0), (7, 0), (big, 2024), (big, 2024)]

    from budgetmart.sources.files import read_budget_csv_folder, read_expense_databases
    folder = tmp_path / "files"
    folder.mkdir()
    (folder / "BE000002_budget.csv").write_bytes(content)
    (folder / "BE000002.db").write_bytes(database)
    for read in (read_budget_csv_folder(spark, str(folder)), *(read_expense_databases(spark, str(folder), in_place=way) for way in (True, False))):
        assert sorted((r["id"], r["year"] or 0) for r in read.collect()) == [(7, 0), (big, 2024)]


def test_only_sound_projects_are_published_anew(spark, sent, tables, tmp_path):
    spread = sorted(((row[0], row[1], START + 60 * (row[2] - START), *row[3:]) for row in sent), key=lambda row: (row[2], row[0]))
    frame = spark.createDataFrame([row[:4] for row in spread], LANDING_DELIVERIES)
    report = audited.publish_sound_projects(Layers(spark, tables), frame, str(tmp_path))
    currency, want, kept, rejected = {project: code for project, _, code in PROJECTS_ROWS}, {}, {}, set()
    month = lambda at: dt.date(at.year, at.month, calendar.monthrange(at.year, at.month)[1])
    for run in sorted({month(row[2]) for row in spread}):
        last = {row[1]: row for row in spread if month(row[2]) <= run and row[0] < 400}
        rejected |= {row[0] for row in last.values() if not row[4]}
        projects = {}
        for path, row in last.items():
            token = path.split("/")[-1].split(".")[0].removesuffix("_budget")
            projects.setdefault(ALIAS.get(token, token), []).append(row)
        for project, files in projects.items():
            bad = sum(not row[4] for row in files)
            if not bad:
                sums = [None, None]
                for row in files:
                    for value in (amount(cells[5]) for cells in row[4]):
                        rate = 1.0 if row[1].endswith(".csv") else RATE[currency[project]]
                        if value is not None and rate is not None:
                            side = row[1].endswith(".db")
                            sums[side] = (sums[side] or 0) + value * rate
                kept[project] = (run, *sums, sum(len(row[4]) for row in files))
            want[run, project] = (not bad, bad, *kept.get(project, (None, None, None))[:3])
    assert {tuple(row)[:2]: tuple(row)[2:] for row in report.collect()} == want
    assert {row[0] for row in want.values()} == {True, False}
    read = lambda name: spark.read.parquet(f"{tmp_path}/{name}")
    assert {row["delivery_id"] for row in read("rejected").collect()} == rejected
    assert read("budget").count() + read("expenses").count() == sum(row[3] for row in kept.values())


def test_changed_columns(spark, tables, tmp_path):
    def database(columns: str, *rows: tuple) -> bytes:
        con = sqlite3.connect(":memory:")
        con.execute(f"create table expenses ({columns})")
        con.executemany(f"insert into expenses values ({','.join('?' * len(rows[0]))})", rows)
        con.commit()
        return con.serialize()

    budget, spent = "landing/budget/KE000001_budget.csv", "landing/expenses/BE000002.db"
    known = "id, year, month, department, category, amount_local, amount_eur, currency"
    files = [
        (budget, b"id,year,month,department,category,budget_eur,version,Note\n1,2024,1,a,b,5.5,v1,\n2,2024,,a,b, 7 ,v1, \n"),
        (budget, b"id\n1,2\n"),  # damaged: not compared
        (budget, b'\xef\xbb\xbf"Note","year","id","month","department","category","budget_eur"\r\n"x","2024","1.0","1","a","b","5"\r\n"3"\r\n'),
        (budget, b"id,year,month,department,category,budget_eur,Note\n1,2024,1,a,b,5,x\n"),
        (spent, database(known, (1, 2024, "1", "a", "b", "5", None, "EUR"))),
        (spent, database("id, year, month, department, category, amount_local, currency, \"odd \"\"name\"",
                         (1, 2024.0, "1", "a", "b", 5, "EUR", b"\xff"), (None, None, "", "a", "b", "n/a", "EUR", None))),
        (spent, database(known.replace(",", " text,"), (b"\xff", *[None] * 7))),  # can't be loaded: not compared
        ("landing/expenses/XX999999.db", database("id", (1,))),
    ]
    rows = [(k, path, START + dt.timedelta(days=k), content) for k, (path, content) in enumerate(files)]
    put = lambda name, frame: frame.write.parquet(f"{tmp_path}/{name}.parquet")
    put("landing_deliveries", spark.createDataFrame(rows, LANDING_DELIVERIES))
    for name in ("projects", "project_aliases"):
        put(name, spark.read.parquet(f"{tables}/{name}.parquet"))
    found = {(r.delivery_id, r.column_name): tuple(r)[3:] for r in schema_drift.landing_schema_drift(spark, str(tmp_path)).collect()}
    assert found == {
        (0, "Note"): ("added", None, "none"),
        (2, "version"): ("removed", "text", None), (2, "id"): ("retyped", "whole", "decimal"),
        (2, "Note"): ("retyped", "none", "text"), (2, "budget_eur"): ("retyped", "decimal", "whole"),
        (3, "id"): ("retyped", "decimal", "whole"),
        (5, "amount_eur"): ("removed", "none", None), (5, 'odd "name'): ("added", None, "text"),
        (5, "year"): ("retyped", "whole", "decimal"), (5, "amount_local"): ("retyped", "whole", "text"),
    }
