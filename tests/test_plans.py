"""Published outputs, staged restarts, incremental loads and keyed merges."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from budgetmart import schemas
from budgetmart.plans import incremental, publish
from budgetmart.plans.layers import Layers
from budgetmart.plans.sinks import read_csv
from budgetmart.sources.tables import read_table
from compare import normalized

OUTPUTS = ["gold_df", "dim_date", "dim_department", "dim_country", "dim_category", "dim_project",
           "fact_expenses"]


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_publish_writes_seven_outputs_and_reruns_replace(spark, small_dir, scratch):
    out = os.path.join(scratch, "published")
    first = _rows(publish.publish_star_schema(spark, small_dir, out))
    for name in OUTPUTS:
        assert os.path.exists(os.path.join(out, name, "_SUCCESS")), name
    layers = Layers(spark, small_dir)
    gold_back = read_csv(spark, os.path.join(out, "gold_df"), schemas.GOLD)
    assert _rows(gold_back) == _rows(layers.gold)
    second = _rows(publish.publish_star_schema(spark, small_dir, out))
    assert first == second
    assert sum(first.values()) == layers.gold.count()


def test_gold_csv_round_trip_keeps_blanks_and_nulls(spark, scratch):
    # Made-up gold rows with blanks, commas, quotes and line breaks in text.
    rows = [(" Medical", "a, \"b\"\nc", 1.5, "KE000001", "Kenya", None, None, "KES", None, None),
            ("", None, None, "KE000001", "Kenya", None, 2.0, "KES", 0.5, 1.0)]
    df = spark.createDataFrame(rows, schemas.GOLD)
    path = os.path.join(scratch, "gold")
    from budgetmart.plans.sinks import write_csv
    write_csv(df, path)
    assert sorted(map(tuple, read_csv(spark, path, schemas.GOLD).collect()), key=str) == \
        sorted(map(tuple, df.collect()), key=str)


def test_staged_run_resumes_from_stored_layers(spark, small_dir, scratch):
    stages = os.path.join(scratch, "stage")
    stage = publish.stage_root(spark, small_dir, stages)
    layers = Layers(spark, small_dir)
    # A run that stopped after bronze: only the bronze layers are stored.
    publish._stage(spark, f"{stage}/bronze_budget", lambda: layers.bronze_budget)
    publish._stage(spark, f"{stage}/bronze_expenses", lambda: layers.bronze_expenses)
    assert not os.path.exists(f"{stage}/silver_budget")
    resumed = _rows(publish.staged_layer_run(spark, small_dir, stages))
    from budgetmart.operators import star
    assert resumed == _rows(star.fact_analysis(layers.clean_budget, layers.clean_expenses))
    assert _rows(publish.staged_layer_run(spark, small_dir, stages)) == resumed


def _folder_with_listing(spark, src: str, dst: str, keep) -> str:
    """A copy of the tables folder whose landing listing keeps only some files (test input)."""
    for name in schemas.LANDING_TABLES:
        df = read_table(spark, src, name)
        if name == "landing_files":
            df = df.filter(keep)
        df.write.mode("overwrite").parquet(os.path.join(dst, f"{name}.parquet"))
    return dst


def test_incremental_ingest_over_two_runs_equals_full_load(spark, small_dir, scratch):
    state = os.path.join(scratch, "state")
    half = _folder_with_listing(spark, small_dir, os.path.join(scratch, "half"),
                                F.col("path") < "landing/expenses/M")
    full = _folder_with_listing(spark, small_dir, os.path.join(scratch, "full"), F.lit(True))
    first = incremental.incremental_file_ingest(spark, half, state).count()
    after = incremental.incremental_file_ingest(spark, full, state)
    again = incremental.incremental_file_ingest(spark, full, state)
    layers = Layers(spark, small_dir)
    assert 0 < first < after.count()
    assert _rows(after) == _rows(layers.clean_expenses) == _rows(again)
    assert _rows(incremental.incremental_silver_budget(spark, state)) == _rows(layers.clean_budget)


def test_files_loaded_earlier_convert_at_new_rates(spark, small_dir, scratch):
    state, later = os.path.join(scratch, "state"), os.path.join(scratch, "later")
    before = incremental.incremental_file_ingest(spark, small_dir, state)
    assert _rows(before) == _rows(Layers(spark, small_dir).clean_expenses)
    _folder_with_listing(spark, small_dir, later, F.lit(True))
    doubled = F.regexp_replace("payload", '"EUR": *([0-9.]+)', '"EUR": 2.5')
    responses = read_table(spark, small_dir, "rate_responses").withColumn("payload", doubled)
    responses.write.mode("overwrite").parquet(os.path.join(later, "rate_responses.parquet"))
    after = _rows(incremental.incremental_file_ingest(spark, later, state))
    assert after == _rows(Layers(spark, later).clean_expenses) != _rows(before)


def test_file_delivered_again_replaces_its_rows(spark, small_dir, scratch):
    state = os.path.join(scratch, "state")
    first = _folder_with_listing(spark, small_dir, os.path.join(scratch, "first"), F.lit(True))
    incremental.incremental_file_ingest(spark, first, state)
    again = os.path.join(scratch, "again")
    _folder_with_listing(spark, small_dir, again, F.lit(True))
    listing = spark.read.parquet(os.path.join(first, "landing_files.parquet"))
    newer = F.when(F.col("path").endswith(".db"), F.col("modified_at") + F.expr("interval 1 day")).otherwise(F.col("modified_at"))
    listing.withColumn("modified_at", newer).write.mode("overwrite").parquet(os.path.join(again, "landing_files.parquet"))
    got = incremental.incremental_file_ingest(spark, again, state)
    assert _rows(got) == _rows(Layers(spark, small_dir).clean_expenses)


def test_staged_run_follows_changed_inputs(spark, small_dir, scratch):
    tables = _folder_with_listing(spark, small_dir, os.path.join(scratch, "tables"), F.lit(True))
    stages = os.path.join(scratch, "stages")
    before = publish.staged_layer_run(spark, tables, stages).count()
    half = read_table(spark, small_dir, "expense_rows").where("id % 2 = 0")
    half.write.mode("overwrite").parquet(os.path.join(tables, "expense_rows.parquet"))
    after = publish.staged_layer_run(spark, tables, stages)
    from budgetmart.operators import star
    layers = Layers(spark, tables)
    assert after.count() < before
    assert _rows(after) == _rows(star.fact_analysis(layers.clean_budget, layers.clean_expenses))


def test_merge_takes_the_newest_rate_of_an_equal_row(spark):
    columns = ["source_file", "id", *incremental.RAW_ORDER, "rate"]
    row = lambda rate, landed="2024-01-02", id_=1: ("KE000001.db", id_, landed, 2024, "01", "d", "c", "5", None, "KES", rate)
    schema = ", ".join(f"{c} {'double' if c in ('rate', '_src_amount_eur') else 'int' if c in ('id', 'year') else 'string'}"
                       for c in columns)
    frame = lambda *rows: spark.createDataFrame(rows, schema)
    rates = lambda stored, updates: [r["rate"] for r in incremental.changed_rows(stored, updates).collect()]
    stored = frame(row(0.009), row(0.009, id_=None))
    assert rates(stored, frame(row(0.007))) == [0.007]
    assert rates(stored, frame(row(0.007, id_=None))) == [0.007]
    assert rates(stored, frame(row(0.007, landed="2024-01-01"))) == []
    assert rates(stored, stored) == []
    assert rates(None, frame(row(0.007, landed="2024-01-01"), row(0.009))) == [0.009]


def test_merge_writes_only_buckets_with_changes(spark, small_dir, scratch):
    tables = _folder_with_listing(spark, small_dir, os.path.join(scratch, "tables"), F.lit(True))
    target = os.path.join(scratch, "merged")
    before = incremental.expense_upsert_merge(spark, tables, target)
    rows = read_table(spark, small_dir, "expense_rows")
    file = before.first()["source_file"]
    # Made-up late delivery: one file lands again a day later.
    later = F.when(F.col("source_file") == file, F.col("landed_at") + F.expr("interval 1 day")).otherwise(F.col("landed_at"))
    rows.withColumn("landed_at", later).write.mode("overwrite").parquet(os.path.join(tables, "expense_rows.parquet"))
    after = incremental.expense_upsert_merge(spark, tables, target)
    assert len([n for n in os.listdir(os.path.join(target, "table", "v=1")) if n.startswith("_bucket=")]) == 1
    assert _rows(after) == _rows(incremental.expense_upsert_merge(spark, tables, os.path.join(scratch, "fresh")))


def test_text_that_reads_like_the_null_marker_survives_an_export(spark, scratch):
    from budgetmart.plans.sinks import write_csv
    df = spark.createDataFrame([("\\N",), ("\\\\N",), (None,), ("",), ("N",)], "a string")
    write_csv(df, os.path.join(scratch, "text"))
    assert _rows(read_csv(spark, os.path.join(scratch, "text"), df.schema)) == _rows(df)


def test_merge_twice_changes_nothing(spark, small_dir, scratch):
    target = os.path.join(scratch, "merged")
    once = _rows(incremental.expense_upsert_merge(spark, small_dir, target))
    twice = _rows(incremental.expense_upsert_merge(spark, small_dir, target))
    assert once == twice
    keys = incremental.expense_upsert_merge(spark, small_dir, target).groupBy("source_file", "id").count()
    assert keys.filter("count > 1").count() == 0


def test_publish_from_landing_folders_matches_the_same_rows_as_tables(spark, scratch):
    import datetime as dt
    import sqlite3

    from budgetmart.schemas import BUDGET_ROWS, EXPENSE_ROWS, PROJECT_ALIASES, PROJECTS, RATE_RESPONSES

    # Made-up registry, files and rate bodies for two projects, one of them behind an alias.
    landing = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(landing, "budget"))
    os.makedirs(os.path.join(landing, "expenses"))
    budget_lines = {"KE000001_budget.csv": [(1, 2024, "01", "Medical", "Drugs", 100.0, "v1"),
                                            (2, 2024, "02", "Medical", "Drugs", 120.0, "v1")],
                    "SNO00002_budget.csv": [(1, 2024, "01", "Logistics", "Fuel", 50.0, "v1")]}
    for name, lines in budget_lines.items():
        with open(os.path.join(landing, "budget", name), "w") as f:
            f.write("id,year,month,department,category,budget_eur,version\n")
            f.writelines(",".join(str(v) for v in line) + "\n" for line in lines)
    expense_rows = {"KE000001.db": [(1, 2024, "1", "Medical", "Drugs", "1000", None, "KES"),
                                    (2, 2024, "02", "Medical", "Drugs", "n/a", None, "KES")],
                    "SN000002.db": [(1, 2024, "01", "Logistics", "Fuel", "650.5", 1.0, "EUR")]}
    for name, rows in expense_rows.items():
        con = sqlite3.connect(os.path.join(landing, "expenses", name))
        con.execute("CREATE TABLE expenses (id INTEGER, year INTEGER, month TEXT, department TEXT, "
                    "category TEXT, amount_local TEXT, amount_eur REAL, currency TEXT)")
        con.executemany("INSERT INTO expenses VALUES (?,?,?,?,?,?,?,?)", rows)
        con.commit()
        con.close()
    t0 = dt.datetime(2025, 1, 1)
    registry = os.path.join(scratch, "registry")
    frames = {
        "projects": spark.createDataFrame([("KE000001", "Kenya", "KES"), ("SN000002", "Senegal", "XOF")], PROJECTS),
        "project_aliases": spark.createDataFrame([("SNO00002", "SN000002")], PROJECT_ALIASES),
        "rate_responses": spark.createDataFrame(
            [(1, "KES", t0, 200, '{"result":"success","conversion_rates":{"EUR":0.007}}'),
             (2, "XOF", t0, 200, '{"result":"success","conversion_rates":{"EUR":0.0015}}')], RATE_RESPONSES),
    }
    for name, df in frames.items():
        df.write.parquet(os.path.join(registry, f"{name}.parquet"))
    from_files = _rows(publish.publish_from_landing(spark, landing, registry, os.path.join(scratch, "out1")))

    budget_df = spark.createDataFrame([(name, *line, t0) for name, lines in budget_lines.items()
                                       for line in lines], BUDGET_ROWS)
    expense_df = spark.createDataFrame([(name, *row, t0) for name, rows in expense_rows.items()
                                        for row in rows], EXPENSE_ROWS)
    layers = Layers.from_frames(spark, projects=frames["projects"], aliases=frames["project_aliases"],
                                rate_responses=frames["rate_responses"], budget_rows=budget_df,
                                expense_rows=expense_df)
    from_tables = _rows(publish.publish_layers(spark, layers, os.path.join(scratch, "out2")))
    assert from_files == from_tables and sum(from_files.values()) == 3


def test_results_do_not_depend_on_partition_count(spark, odd_dir):
    from budgetmart.plans import jobs
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([_rows(getattr(jobs, q)(spark, odd_dir))
                            for q in ("fact_expenses", "dim_project", "variance_rollup", "latest_budget_version")])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
