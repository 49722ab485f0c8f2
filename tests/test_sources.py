"""Readers of real landing folders: budget CSV files, expense databases, listings.

All files here are made up for the tests: a few budget lines and expense rows
with deliberately broken files next to good ones.
"""

from __future__ import annotations

import os
import sqlite3

import pytest

from budgetmart.sources.files import (decode_expense_databases, list_landing, read_budget_csv_folder,
                                      read_expense_databases)

HEADER = "id,year,month,department,category,budget_eur,version"


def _write(path: str, text: str) -> None:
    with open(path, "w", newline="") as f:
        f.write(text)


@pytest.fixture()
def budget_folder(tmp_path):
    d = tmp_path / "landing" / "budget"
    d.mkdir(parents=True)
    _write(d / "KE000001_budget.csv",
           HEADER + "\r\n1,2024,01,Medical,Drugs,100.5,v1\r\n2,2024,2,Medical, Drugs,200,v1\r\n")
    # Columns in another order: must still bind by name.
    _write(d / "SN000002_budget.csv",
           "year,month,id,category,department,version,budget_eur\n2024,03,1,Fuel,Logistics,v2,50\n")
    # A line with an extra field spoils the whole file.
    _write(d / "ML000003_budget.csv", HEADER + "\n1,2024,01,HR,Salaries,10,v1\n2,2024,01,HR,Salaries,10,v1,x\n")
    _write(d / "QA000008_budget.csv", HEADER + "\n1,2024,01,HR,Salaries,10,v1\n2,2024,01,HR,Salaries,10,v1,x,y\n")
    # A short line is padded with nulls.
    _write(d / "TD000004_budget.csv", HEADER + "\n1,2024,05,HR\n")
    _write(d / "BE000005_budget.CSV", HEADER + "\n1,2024,01,HR,Salaries,10,v1\n")
    _write(d / "BE000005_budget.csv.bak", HEADER + "\n1,2024,01,HR,Salaries,10,v1\n")
    _write(d / "NG000006_budget.csv", "")
    (d / "archive").mkdir()
    _write(d / "archive" / "XX000007_budget.csv", HEADER + "\n1,2024,01,HR,Salaries,10,v1\n")
    return str(d)


def _make_db(path: str, rows, table: str = "expenses") -> None:
    con = sqlite3.connect(path)
    con.execute(f"CREATE TABLE {table} (id INTEGER, year INTEGER, month TEXT, department TEXT, "
                "category TEXT, amount_local TEXT, amount_eur REAL, currency TEXT)")
    con.executemany(f"INSERT INTO {table} VALUES (?,?,?,?,?,?,?,?)", rows)
    con.commit()
    con.close()


@pytest.fixture()
def expense_folder(tmp_path):
    d = tmp_path / "landing" / "expenses"
    d.mkdir(parents=True)
    _make_db(str(d / "KE000001.db"), [(1, 2024, "01", "Medical", "Drugs", "12.5", None, "KES"),
                                      (2, 2024, "02", "Medical", "Drugs", "n/a", 3.0, "kes"),
                                      (3, None, "13", None, None, None, None, None)])
    _make_db(str(d / "SN000002.db"), [(1, 2024, "3", "Fuel", "Logistics", "-4", None, "XOF")], table="other")
    with open(d / "ML000003.db", "wb") as f:
        f.write(b"not a database at all" * 10)
    with open(d / "KE000001.db-journal", "wb") as f:
        f.write(b"\0" * 512)
    return str(d)


def test_budget_csv_binds_by_name_and_skips_bad_files(spark, budget_folder):
    rows = read_budget_csv_folder(spark, budget_folder).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["source_file"], []).append(r)
    assert set(by_file) == {"KE000001_budget.csv", "SN000002_budget.csv", "TD000004_budget.csv"}
    ke = sorted(by_file["KE000001_budget.csv"], key=lambda r: r["id"])
    assert [r["month"] for r in ke] == ["01", "2"]
    assert ke[1]["category"] == " Drugs" and ke[0]["budget_eur"] == 100.5 and ke[1]["version"] == "v1"
    sn = by_file["SN000002_budget.csv"][0]
    assert (sn["id"], sn["year"], sn["month"], sn["department"], sn["category"], sn["budget_eur"],
            sn["version"]) == (1, 2024, "03", "Logistics", "Fuel", 50.0, "v2")
    td = by_file["TD000004_budget.csv"][0]
    assert td["department"] == "HR" and td["category"] is None and td["budget_eur"] is None
    assert all(r["landed_at"] is not None for r in rows)


def test_budget_csv_missing_folder_fails_at_once(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_budget_csv_folder(spark, str(tmp_path / "nowhere"))


def test_expense_databases_read_by_name_and_skip_bad_files(spark, expense_folder):
    rows = read_expense_databases(spark, expense_folder).collect()
    assert {r["source_file"] for r in rows} == {"KE000001.db"}
    got = sorted((r["id"], r["year"], r["month"], r["amount_local"], r["currency"]) for r in rows)
    assert got == [(1, 2024, "01", "12.5", "KES"), (2, 2024, "02", "n/a", "kes"), (3, None, "13", None, None)]
    errors = {r["source_file"]: r["error"] for r in decode_expense_databases(spark, expense_folder)
              .filter("error IS NOT NULL").collect()}
    assert set(errors) == {"SN000002.db", "ML000003.db"}


def test_large_databases_split_into_rowid_ranges(spark, expense_folder):
    whole = sorted(map(tuple, read_expense_databases(spark, expense_folder).collect()), key=str)
    split = sorted(map(tuple, read_expense_databases(spark, expense_folder, rows_per_split=1).collect()), key=str)
    assert split == whole and len(whole) == 3


def test_listing_includes_folders_and_empty_files(spark, budget_folder, expense_folder):
    root = os.path.dirname(budget_folder)
    listing = {r["path"]: r for r in list_landing(spark, root).collect()}
    assert listing["landing/budget/archive"]["is_dir"]
    assert listing["landing/budget/NG000006_budget.csv"]["size_bytes"] == 0
    assert "landing/expenses/KE000001.db-journal" in listing


def test_manifest_over_real_folders(spark, budget_folder, expense_folder):
    from budgetmart.operators import quality, registry
    from budgetmart.schemas import PROJECT_ALIASES, PROJECTS

    root = os.path.dirname(budget_folder)
    projects = spark.createDataFrame([("KE000001", "Kenya", "KES"), ("SN000002", "Senegal", "XOF"),
                                      ("ML000003", "Mali", "XOF"), ("TD000004", "Chad", "XAF"),
                                      ("NG000006", "Nigeria", "NGN"), ("QA000008", "Qatar", "QAR")], PROJECTS)
    lookup = registry.project_lookup(projects, spark.createDataFrame([], PROJECT_ALIASES))
    manifest = quality.ingest_manifest(list_landing(spark, root), read_budget_csv_folder(spark, budget_folder),
                                       read_expense_databases(spark, expense_folder), lookup)
    got = {r["file_name"]: (r["kind"], r["status"], r["n_rows"]) for r in manifest.collect()}
    assert got == {
        "KE000001_budget.csv": ("budget", "loaded", 2),
        "SN000002_budget.csv": ("budget", "loaded", 1),
        "TD000004_budget.csv": ("budget", "loaded", 1),
        "ML000003_budget.csv": ("budget", "unreadable", 0),
        "QA000008_budget.csv": ("budget", "unreadable", 0),
        "BE000005_budget.CSV": ("budget", "wrong_suffix", 0),
        "BE000005_budget.csv.bak": ("budget", "wrong_suffix", 0),
        "NG000006_budget.csv": ("budget", "empty", 0),
        "KE000001.db": ("expenses", "loaded", 3),
        "SN000002.db": ("expenses", "unreadable", 0),
        "ML000003.db": ("expenses", "unreadable", 0),
        "KE000001.db-journal": ("expenses", "wrong_suffix", 0),
    }


@pytest.mark.parametrize("in_place", [True, False])
def test_wal_mode_databases_are_read_both_ways(spark, tmp_path, in_place):
    d = tmp_path / "wal"
    d.mkdir()
    path = str(d / "KE000009.db")
    con = sqlite3.connect(path)
    con.execute("PRAGMA journal_mode=WAL")
    con.execute("CREATE TABLE expenses (id INTEGER, year INTEGER, month TEXT, department TEXT, "
                "category TEXT, amount_local TEXT, amount_eur REAL, currency TEXT)")
    con.executemany("INSERT INTO expenses VALUES (?,?,?,?,?,?,?,?)",
                    [(i, 2024, "05", "Ops", "Fuel", str(i * 10), None, "KES") for i in range(1, 6)])
    con.commit()
    con.execute("PRAGMA wal_checkpoint(TRUNCATE)")
    con.close()
    with open(path, "rb") as f:
        assert f.read(20)[18] == 2  # still marked as a WAL-mode file
    rows = read_expense_databases(spark, str(d), in_place=in_place).collect()
    assert sorted(r["id"] for r in rows) == [1, 2, 3, 4, 5]


def test_budget_csv_dialects(spark, tmp_path):
    # Made-up files: quoted header, byte-order mark, doubled quotes, line breaks in cells, blanks in names.
    folder = tmp_path / "budget"
    folder.mkdir()
    head = '"id","year","month","department","category","budget_eur","version"'
    (folder / "A 1_budget.csv").write_text(
        "\ufeff" + head + '\r\n"1","2024","01","say ""hi"" now","a,\nb","10.5","v1"\r\n\r\n', encoding="utf-8", newline="")
    (folder / "B_budget.csv").write_bytes("id,department\n1,Caf\u00e9\n".encode("latin-1"))
    for k in range(70):  # as many header layouts as files
        (folder / f"L{k:02d}_budget.csv").write_text(f"note{k},budget_eur,id\nx,{k},7\n")
    rows = read_budget_csv_folder(spark, str(folder)).collect()
    assert len(rows) == 71 and sorted(r["budget_eur"] for r in rows if r["id"] == 7) == list(range(70))
    one = next(r for r in rows if r["source_file"] == "A 1_budget.csv")
    assert (one["id"], one["department"], one["category"], one["budget_eur"]) == (1, 'say "hi" now', "a,\nb", 10.5)


def test_folders_read_alike_by_every_spelling_of_their_path(spark, budget_folder, expense_folder):
    read = lambda reader, path: sorted(map(tuple, reader(spark, path).collect()), key=str)
    assert read(read_budget_csv_folder, budget_folder) == read(read_budget_csv_folder, f"file://{budget_folder}")
    assert read(read_expense_databases, expense_folder) == read(read_expense_databases, f"file://{expense_folder}")


def test_database_damaged_behind_its_first_rows_adds_none(spark, tmp_path):
    # A made-up database whose last pages are overwritten.
    folder = tmp_path / "expenses"
    folder.mkdir()
    _make_db(str(folder / "KE000001.db"), [(i, 2024, "01", "d", "c", "1.5", None, "KES") for i in range(20000)])
    data = bytearray((folder / "KE000001.db").read_bytes())
    data[-40000:] = b"\xff" * 40000
    (folder / "KE000001.db").write_bytes(bytes(data))
    for in_place in (True, False):
        assert read_expense_databases(spark, str(folder), rows_per_split=5000, in_place=in_place).count() == 0
