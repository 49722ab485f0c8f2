"""The columns of delivered files and the type that fits all cells of each."""

from __future__ import annotations

import re
import sqlite3
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from budgetmart.schemas import EXPENSE_FILE_COLUMNS
from budgetmart.sources.files import EXPENSE_TABLE, open_in_memory, split_budget_file

#: From narrow to wide: each type also fits the cells of those before it.
TYPES = ["none", "whole", "decimal", "text"]
NONE, WHOLE, DECIMAL, TEXT = range(4)
NUMBER = re.compile(r"\s*[+-]?[0-9]+(\.[0-9]+)?\s*", re.ASCII)
BLANK = re.compile(r"\s*", re.ASCII)

SCHEMA = "delivery_id bigint, column_name string, type string"


def cell_type(cell: str | float | None) -> int:
    """The narrowest type that fits one cell; null and blank cells fit every type."""
    if cell is None or isinstance(cell, str) and BLANK.fullmatch(cell):
        return NONE
    if isinstance(cell, str):
        number = NUMBER.fullmatch(cell)
        return TEXT if not number else DECIMAL if number[1] else WHOLE
    return WHOLE if isinstance(cell, int) else DECIMAL


def column_types(names: list[str], rows: Iterable[Iterable]) -> dict[str, str]:
    """Each column's type; rows are read one by one, and a text column's cells aren't looked at again."""
    widest = [NONE] * len(names)
    for row in rows:
        for i, cell in enumerate(row):
            if widest[i] < TEXT:
                widest[i] = max(widest[i], cell_type(cell))
    return {name: TYPES[kind] for name, kind in zip(names, widest, strict=True)}


def database_types(con: sqlite3.Connection) -> dict[str, str]:
    """The types of the expense table, or nothing if it has no rows.

    Text that isn't UTF-8 raises ValueError in a column that is loaded, as it does on loading.
    """
    con.text_factory = bytes
    cursor = con.execute(f"SELECT * FROM {EXPENSE_TABLE}")
    names = [column[0] for column in cursor.description]
    ways = ["strict" if name in EXPENSE_FILE_COLUMNS else "replace" for name in names]
    first = cursor.fetchone()
    if first is None:
        return {}

    def rows() -> Iterator[list]:
        row = first
        while row is not None:
            yield [cell.decode("utf-8", way) if isinstance(cell, bytes) else cell for cell, way in zip(row, ways, strict=True)]
            row = cursor.fetchone()

    return column_types(names, rows())


def delivered_columns(files: DataFrame) -> DataFrame:
    """delivery_id, column_name and type for every column of each readable file (delivery_id, is_budget, content).

    A file that can't be loaded, or has no rows, gives nothing.
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for delivery, is_budget, content in zip(batch["delivery_id"], batch["is_budget"], batch["content"], strict=True):
                try:
                    if is_budget:
                        types = column_types(*split_budget_file(bytes(content)))
                    else:
                        with open_in_memory(bytes(content)) as con:
                            types = database_types(con)
                except (sqlite3.Error, ValueError, MemoryError):
                    continue
                yield pd.DataFrame({"delivery_id": delivery, "column_name": list(types), "type": list(types.values())})

    return files.select("delivery_id", "is_budget", "content").mapInPandas(decode, SCHEMA)
