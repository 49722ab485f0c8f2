"""Readers for real landing folders: budget CSV files, expense database files, listings.

Both readers return rows in the shape of the landing tables (``budget_rows``,
``expense_rows``): one row per data line or database row, tagged with the
file name and the file's modification time as ``landed_at``.  Files are
selected by a case-sensitive suffix and never recursively.  A file that
cannot be read adds no rows and does not stop the run.
"""

from __future__ import annotations

import contextlib
import csv
import functools
import io
import math
import sqlite3
from decimal import Decimal
from typing import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetmart.functions.amounts import parse_whole
from budgetmart.plans.sinks import file_system, path_exists
from budgetmart.session import work_path
from budgetmart.schemas import (BUDGET_FILE_COLUMNS, BUDGET_ROWS, EXPENSE_FILE_COLUMNS, EXPENSE_ROWS,
                                LANDING_FILES)

BUDGET_GLOB = "*_budget.csv"
DATABASE_GLOB = "*.db"
EXPENSE_TABLE = "expenses"
FETCH_ROWS = 50_000


def _require(spark: SparkSession, folder: str) -> None:
    if not path_exists(spark, folder):
        raise FileNotFoundError(f"landing folder not found: {folder}")


def _typed(df: DataFrame, schema, text_cols: dict[str, str]) -> DataFrame:
    """Cast text columns to the declared types by name; a bad cell becomes null.

    NaN and the usual missing-value tokens are read as missing for numbers.
    """
    out = []
    for field in schema.fields:
        name = field.name
        if name in text_cols:
            c = F.col(text_cols[name])
            if field.dataType.simpleString() == "string":
                out.append(c.alias(name))
            elif field.dataType.simpleString() in ("int", "bigint"):
                out.append(parse_whole(c, field.dataType.simpleString()).alias(name))
            else:
                casted = c.try_cast(field.dataType)
                if field.dataType.simpleString() == "double":
                    casted = F.nanvl(casted, F.lit(None).cast("double"))
                out.append(casted.alias(name))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(name))
    return df.select(*out)


# ---- budget CSV files ---------------------------------------------------------

BUDGET_CELLS = "path string, landed_at timestamp, error string, " + ", ".join(f"{c} string" for c in BUDGET_FILE_COLUMNS)


def split_budget_file(content: bytes) -> tuple[list[str], list[list[str]]]:
    """Header and data lines of a budget file.

    The text is UTF-8, with or without byte-order mark.  Quoted cells may hold
    commas, line breaks and doubled quotes; blank lines don't count.  A line with
    more cells than the header, other damage or a file without data lines raises
    ValueError.
    """
    try:
        lines = [line for line in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""), strict=True) if line]
    except csv.Error as exc:
        raise ValueError(str(exc)) from exc
    if len(lines) < 2:
        raise ValueError("no data lines")
    if any(len(line) > len(lines[0]) for line in lines):
        raise ValueError("a line has more cells than the header")
    return lines[0], lines[1:]


def parse_budget_file(content: bytes) -> list[dict[str, str | None]]:
    """The data lines of a budget file by column name; empty cells, missing columns and the ends of short lines are null."""
    header, lines = split_budget_file(content)
    names = [name.strip() for name in header]
    empty = dict.fromkeys(BUDGET_FILE_COLUMNS)
    return [empty | {name: cell or None for name, cell in zip(names, line, strict=False) if name in empty} for line in lines]


def spread_files(files: DataFrame) -> DataFrame:
    """Deal whole files evenly over the cores: they are small to move, but each takes long to decode."""
    return files.repartition(max(files.sparkSession.sparkContext.defaultParallelism, 1))


def decode_budget_files(files: DataFrame) -> DataFrame:
    """Every data line of ``files`` (path, landed_at, content) as text cells; one row with an ``error`` for a bad file.

    A budget file holds one project's plan, so each is parsed whole.
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, landed_at, content in zip(batch["path"], batch["landed_at"], batch["content"], strict=True):
                try:
                    rows, error = parse_budget_file(bytes(content)), None
                except (ValueError, TypeError) as exc:
                    rows, error = [dict.fromkeys(BUDGET_FILE_COLUMNS)], f"{type(exc).__name__}: {exc}"
                out = pd.DataFrame(rows, columns=BUDGET_FILE_COLUMNS, dtype=object)
                out.insert(0, "path", path)
                out.insert(1, "landed_at", landed_at)
                out.insert(2, "error", error)
                yield out

    return files.select("path", "landed_at", "content").mapInPandas(decode, BUDGET_CELLS)


def read_budget_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line of every ``*_budget.csv`` file in ``folder`` (not recursive).

    Columns bind by header name.  A file that can't be read whole adds no rows.
    """
    _require(spark, folder)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", BUDGET_GLOB).load(folder)
             .withColumnRenamed("modificationTime", "landed_at"))
    rows = (decode_budget_files(files).where("error is null")
            .withColumn("source_file", F.element_at(F.split("path", "/"), -1))
            .withColumn("_landed_at", F.col("landed_at").cast("timestamp_ntz")))
    return _typed(rows, BUDGET_ROWS, {c: c for c in (*BUDGET_FILE_COLUMNS, "source_file")} | {"landed_at": "_landed_at"})


# ---- expense database files ------------------------------------------------------

DECODED_SCHEMA = ("source_file string, " + ", ".join(f"{c} string" for c in EXPENSE_FILE_COLUMNS)
                  + ", landed_at timestamp, error string")
SPLIT_SCHEMA = "path string, source_file string, landed_at timestamp, lo long, hi long, error string"
# Rows of one database file read by one task; bigger files are split by rowid range.
ROWS_PER_SPLIT, ROW_BYTES = 1_000_000, 8


def _open_by_path(path: str) -> sqlite3.Connection:
    local = path[len("file:"):] if path.startswith("file:") else path
    return sqlite3.connect(f"file:{quote(local)}?mode=ro&immutable=1", uri=True)


def _select_sql(have: set[str]) -> str:
    cols = ", ".join(f'"{c}"' if c in have else "NULL" for c in EXPENSE_FILE_COLUMNS)
    return f"SELECT {cols} FROM {EXPENSE_TABLE}"


def _columns(con: sqlite3.Connection) -> set[str]:
    have = {r[1] for r in con.execute(f"PRAGMA table_info({EXPENSE_TABLE})")}
    if not have:
        raise sqlite3.DatabaseError(f"no {EXPENSE_TABLE} table")
    return have


def _cell_text(value) -> str | None:
    """A database cell as text; numbers in plain decimal notation."""
    if isinstance(value, float):
        return format(Decimal(repr(value)), "f") if math.isfinite(value) else None
    if isinstance(value, bytes):
        return value.decode("utf-8")
    return None if value is None else str(value)


def _rows_frame(rows, name, landed) -> pd.DataFrame:
    pdf = pd.DataFrame([[_cell_text(value) for value in row] for row in rows], columns=EXPENSE_FILE_COLUMNS, dtype=object)
    pdf.insert(0, "source_file", name)
    pdf["landed_at"] = landed
    pdf["error"] = None
    return pdf


def _error_frame(name, landed, exc) -> pd.DataFrame:
    err = {c: None for c in EXPENSE_FILE_COLUMNS}
    return pd.DataFrame([{"source_file": name, **err, "landed_at": landed,
                          "error": f"{type(exc).__name__}: {exc}"}])


def _plan_splits(files: Iterator[pd.DataFrame], rows_per_split: int = ROWS_PER_SPLIT) -> Iterator[pd.DataFrame]:
    """Per database file: rowid ranges of at most ``rows_per_split`` rows (or one error row)."""
    for batch in files:
        out = []
        for _, f in batch.iterrows():
            name = f["path"].rsplit("/", 1)[-1]
            base = {"path": f["path"], "source_file": name, "landed_at": f["modificationTime"]}
            try:
                con = _open_by_path(f["path"])
                try:
                    _columns(con)
                    try:
                        # Two subqueries: each looks up one end of the index; one query would scan the table.
                        lo, hi = con.execute(f"SELECT (SELECT min(rowid) FROM {EXPENSE_TABLE}), "
                                             f"(SELECT max(rowid) FROM {EXPENSE_TABLE})").fetchone()
                    except sqlite3.OperationalError:
                        lo, hi = None, None  # a table without rowids: read whole
                finally:
                    con.close()
                if lo is None:
                    out.append({**base, "lo": None, "hi": None, "error": None})
                else:
                    # Ids may be sparse, but a row takes ROW_BYTES at least.
                    most = f["length"] // (rows_per_split * ROW_BYTES) + 1
                    width = max(rows_per_split, -(-(int(hi) - int(lo) + 1) // most))
                    for start in range(int(lo), int(hi) + 1, width):
                        out.append({**base, "lo": start, "hi": min(start + width - 1, int(hi)), "error": None})
            except (sqlite3.Error, ValueError, OSError) as exc:
                out.append({**base, "lo": None, "hi": None, "error": f"{type(exc).__name__}: {exc}"})
        if out:
            yield pd.DataFrame(out)


def _read_splits(splits: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stream the rows of each rowid range as text, in bounded batches."""
    for batch in splits:
        for _, sp in batch.iterrows():
            name, landed = sp["source_file"], sp["landed_at"]
            if sp["error"] is not None:
                yield _error_frame(name, landed, sqlite3.DatabaseError(sp["error"]))
                continue
            con = _open_by_path(sp["path"])
            try:
                sql = _select_sql(_columns(con))
                if pd.notna(sp["lo"]):
                    cur = con.execute(sql + " WHERE rowid BETWEEN ? AND ?", (int(sp["lo"]), int(sp["hi"])))
                else:
                    cur = con.execute(sql)
                while True:
                    rows = cur.fetchmany(FETCH_ROWS)
                    if not rows:
                        break
                    yield _rows_frame(rows, name, landed)
            except (sqlite3.Error, ValueError, OSError) as exc:
                yield _error_frame(name, landed, exc)
            finally:
                con.close()


# Bytes 18 and 19 of a database header are its read and write format versions:
# 1 for rollback-journal files, 2 for write-ahead-log (WAL) files.
WAL_FORMAT_OFFSETS = (18, 19)


def _as_rollback_file(content: bytes) -> bytes:
    """A WAL-mode file's bytes marked as a rollback-journal file.

    An in-memory copy cannot be opened in WAL mode; the main file already
    holds every checkpointed page, which is all a landed copy can offer.
    """
    data = bytearray(content)
    if len(data) > max(WAL_FORMAT_OFFSETS) and all(data[i] == 2 for i in WAL_FORMAT_OFFSETS):
        for i in WAL_FORMAT_OFFSETS:
            data[i] = 1
    return bytes(data)


@contextlib.contextmanager
def open_in_memory(content: bytes) -> Iterator[sqlite3.Connection]:
    """A sound database opened from its bytes; a damaged one raises sqlite3.Error."""
    con = sqlite3.connect(":memory:")
    try:
        con.deserialize(_as_rollback_file(content))
        if (state := con.execute("PRAGMA quick_check(1)").fetchone()[0]) != "ok":
            raise sqlite3.DatabaseError(state)
        yield con
    finally:
        con.close()


def decode_in_memory(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Open each database file from its bytes and stream its ``expenses`` rows as text."""
    for files in batches:
        for _, f in files.iterrows():
            name = f["path"].rsplit("/", 1)[-1]
            landed = f["modificationTime"]
            try:
                with open_in_memory(bytes(f["content"])) as con:
                    cur = con.execute(_select_sql(_columns(con)))
                    while rows := cur.fetchmany(FETCH_ROWS):
                        yield _rows_frame(rows, name, landed)
            except (sqlite3.Error, ValueError, MemoryError) as exc:
                yield _error_frame(name, landed, exc)


def decode_expense_databases(spark: SparkSession, folder: str, rows_per_split: int = ROWS_PER_SPLIT,
                             in_place: bool | None = None) -> DataFrame:
    """Raw decode of every ``*.db`` file: text cells plus an ``error`` column per failed file.

    On a mounted file system files are opened in place,
    read-only, and split into rowid ranges, so one large file is read by
    many tasks and no file is ever held in memory whole.  Other storage
    reads each file's bytes (Spark's binary-file source, up to 2 GB a file)
    and opens them in memory.  Either way a bad file yields one error row.
    ``in_place`` forces one way or the other.
    """
    _require(spark, folder)
    listing = spark.read.format("binaryFile").option("pathGlobFilter", DATABASE_GLOB).load(folder)
    if in_place is None:
        in_place = file_system(spark, folder) == "file"
    if in_place:
        files = listing.select("path", "modificationTime", "length")
        splits = files.mapInPandas(functools.partial(_plan_splits, rows_per_split=rows_per_split), SPLIT_SCHEMA)
        # Spread the ranges of a large file over many tasks.
        spread = splits.repartition(max(spark.sparkContext.defaultParallelism, 1))
        return spread.mapInPandas(_read_splits, DECODED_SCHEMA)
    return listing.mapInPandas(decode_in_memory, DECODED_SCHEMA)


def read_expense_databases(spark: SparkSession, folder: str, rows_per_split: int = ROWS_PER_SPLIT,
                           in_place: bool | None = None) -> DataFrame:
    """Every row of the ``expenses`` table of every ``*.db`` file in ``folder``."""
    path = work_path(spark, "decoded", unique=True)
    decode_expense_databases(spark, folder, rows_per_split, in_place).write.parquet(path)
    decoded = spark.read.schema(DECODED_SCHEMA).parquet(path)
    # A file that is damaged anywhere adds no rows, whichever of its parts could be read.
    damaged = decoded.where("error is not null").select("source_file").distinct()
    decoded = decoded.join(damaged, "source_file", "left_anti")
    mapping = {c: c for c in EXPENSE_FILE_COLUMNS}
    mapping["source_file"] = "source_file"
    mapping["landed_at"] = "_landed_at"
    decoded = decoded.withColumn("_landed_at", F.col("landed_at").cast("timestamp_ntz"))
    return _typed(decoded, EXPENSE_ROWS, mapping)


# ---- folder listing ------------------------------------------------------------------

def list_landing(spark: SparkSession, root: str, folders: tuple[str, ...] = ("budget", "expenses")) -> DataFrame:
    """A listing of ``root/<folder>`` entries in the shape of ``landing_files``.

    Uses the Hadoop file system so that sub-folders and zero-byte files are
    listed too (a binary-file scan skips both).  Paths are relative to
    ``root`` (``landing/<folder>/<name>`` when ``root`` ends in ``landing``).
    """
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = root.rstrip("/").rsplit("/", 1)[-1]
    rows = []
    for folder in folders:
        p = jvm.org.apache.hadoop.fs.Path(base, folder)
        if not fs.exists(p):
            raise FileNotFoundError(f"landing folder not found: {root}/{folder}")
        for st in fs.listStatus(p):
            rows.append((f"{prefix}/{folder}/{st.getPath().getName()}", int(st.getLen()),
                         pd.Timestamp(st.getModificationTime(), unit="ms").to_pydatetime(), bool(st.isDirectory())))
    return spark.createDataFrame(rows, LANDING_FILES)
