"""Declared schemas of the landing tables and of every published layer.

Readers always pass a declared schema, so a scan never infers types and a
column is bound by its name, never by its position.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, DT, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.DateType(), T.BooleanType()
TS = T.TimestampNTZType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# ---- landing tables -------------------------------------------------------

PROJECTS = struct(("project_id", S), ("country", S), ("currency", S))
PROJECT_ALIASES = struct(("alias_id", S), ("project_id", S))
BUDGET_ROWS = struct(("source_file", S), ("id", L), ("year", I), ("month", S), ("department", S),
                     ("category", S), ("budget_eur", D), ("version", S), ("landed_at", TS))
EXPENSE_ROWS = struct(("source_file", S), ("id", L), ("year", I), ("month", S), ("department", S),
                      ("category", S), ("amount_local", S), ("amount_eur", D), ("currency", S),
                      ("landed_at", TS))
RATE_RESPONSES = struct(("response_id", L), ("base_currency", S), ("requested_at", TS),
                        ("http_status", I), ("payload", S))
LANDING_FILES = struct(("path", S), ("size_bytes", L), ("modified_at", TS), ("is_dir", B))

LANDING_DELIVERIES = T.StructType([
    T.StructField("delivery_id", T.LongType()), T.StructField("path", T.StringType()),
    T.StructField("delivered_at", T.TimestampNTZType()), T.StructField("content", T.BinaryType())])

LANDING_TABLES: dict[str, T.StructType] = {
    "landing_deliveries": LANDING_DELIVERIES,
    "projects": PROJECTS,
    "project_aliases": PROJECT_ALIASES,
    "budget_rows": BUDGET_ROWS,
    "expense_rows": EXPENSE_ROWS,
    "rate_responses": RATE_RESPONSES,
    "landing_files": LANDING_FILES,
}

# Raw columns of a budget CSV file and of the ``expenses`` table of a database file.
BUDGET_FILE_COLUMNS = ["id", "year", "month", "department", "category", "budget_eur", "version"]
EXPENSE_FILE_COLUMNS = ["id", "year", "month", "department", "category", "amount_local",
                        "amount_eur", "currency"]

# ---- layers ---------------------------------------------------------------

BRONZE_BUDGET = struct(("id", L), ("year", I), ("month", S), ("department", S), ("category", S),
                       ("budget_eur", D), ("version", S), ("project_id", S), ("country", S))
BRONZE_EXPENSES = struct(("id", L), ("year", I), ("month", S), ("department", S), ("category", S),
                         ("amount_local", S), ("amount_eur", D), ("currency", S), ("project_id", S),
                         ("country", S), ("original_currency", S))
SILVER_BUDGET = struct(("department", S), ("category", S), ("budget_eur", D), ("project_id", S),
                       ("country", S), ("date", DT))
SILVER_EXPENSES = struct(("department", S), ("category", S), ("amount_local", D), ("project_id", S),
                         ("country", S), ("original_currency", S), ("date", DT), ("rate", D),
                         ("amount_eur", D))
GOLD = struct(("department", S), ("category", S), ("budget_eur", D), ("project_id", S), ("country", S),
              ("date", DT), ("amount_local", D), ("original_currency", S), ("rate", D),
              ("amount_eur", D))
RATE_TABLE = struct(("currency", S), ("rate", D), ("rated_at", TS))
FACT_EXPENSES = struct(("date_id", I), ("department_id", I), ("country_id", I), ("category_id", I),
                       ("project_id_numeric", I), ("budget_eur", D), ("amount_eur", D))
FACT_ANALYSIS = struct(("date_key", I), ("year_month_key", I), ("date", DT), ("record_type", S),
                       ("amount_eur_final", D), ("project_id", S), ("country", S), ("department", S),
                       ("category", S))

# The grain that budgets and actuals share.
GRAIN = ["date", "project_id", "country", "department", "category"]
