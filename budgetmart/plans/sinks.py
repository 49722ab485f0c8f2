"""Writers and readers for published and staged tables.

CSV exports keep text exactly: leading and trailing blanks are preserved (Spark
trims them by default), fields with separators, quotes or line breaks are
quoted, multi-line records are read back whole, and nulls are written as a
backslash and ``N`` so that an empty text and a missing one stay apart; a text
that reads like that marker gets one more backslash.  Every
write replaces its target folder; Spark commits through a temporary folder and a ``_SUCCESS``
marker, so a half-written output is never mistaken for a complete one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "escape": '"',
    # Nulls are written as backslash-N so that an empty text value stays distinguishable.
    "nullValue": "\\N",
}


def _each_text(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(*(change(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f"`{f.name}`") for f in df.schema.fields))


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Headed CSV, replacing ``path``.  ``single_file`` only for small, bounded tables."""
    df = _each_text(df, lambda c: F.regexp_replace(c, r"^(\\+N)\z", r"\\$1"))
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export back with its declared schema (bound by header name)."""
    rows = (spark.read.schema(schema).options(**CSV_OPTIONS)
            .option("multiLine", "true").option("enforceSchema", "false").csv(path))
    return _each_text(rows, lambda c: F.regexp_replace(c, r"^\\(\\+N)\z", "$1"))


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_if_not_empty(df: DataFrame, path: str) -> bool:
    """Write ``df`` unless it has no rows, so an earlier output survives an empty rerun."""
    if df.isEmpty():
        return False
    write_parquet(df, path)
    return True


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def file_system(spark: SparkSession, path: str) -> str:
    """The scheme of the store that ``path`` resolves to, such as ``file``."""
    return _fs(spark, path)[0].getUri().getScheme()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files below ``path``."""
    fs, hpath = _fs(spark, path)
    return fs.getContentSummary(hpath).getLength()


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the names, sizes and times of all files below ``paths``."""
    digest = hashlib.sha256()
    for path in paths:
        fs, hpath = _fs(spark, path)
        files, seen = fs.listFiles(hpath, True), []
        while files.hasNext():
            st = files.next()
            seen.append(f"{st.getPath().toUri().getPath()}|{st.getLen()}|{st.getModificationTime()}")
        digest.update("\n".join([path, *sorted(seen)]).encode())
    return digest.hexdigest()[:16]


def require_paths(spark: SparkSession, paths: list[str]) -> None:
    """Fail at once, before any work, when an input is missing."""
    missing = [p for p in paths if not path_exists(spark, p)]
    if missing:
        raise FileNotFoundError(f"missing input: {', '.join(missing)}")


def folder_key(tables_dir: str) -> str:
    """A short stable name for a tables folder, used to keep its outputs apart."""
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table (replacing ``path``) and return the table as written."""
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv_export(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a headed CSV export (replacing ``path``) and return it read back."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)
