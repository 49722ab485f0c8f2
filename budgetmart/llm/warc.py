"""Content-addressed web archive: payload bytes once, exact record headers for every record.

An archive folder holds ``payloads``, gzipped WARC files with one record for each
distinct payload, and ``records``, a table with the header text of every record
and the digest of its payload.  Joining both gives the original records back.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetmart.session import work_path
from budgetmart.sources.tables import table_path

#: Equal payloads of at least so many bytes are written as revisits of one response.
REVISIT_BYTES = 1000
#: A file is read back whole, so it should stay well below 2 GB.
RECORDS_PER_FILE = 512
REVISIT_PROFILE = "http://netpreservation.org/warc/1.1/revisit/identical-payload-digest"
LINE, RECORD_END = "\r\n", "\r\n\r\n"


def write_archive(pages: DataFrame, path: str, revisit_bytes: int = REVISIT_BYTES, archived_at: datetime | None = None) -> None:
    """Archive ``pages`` (page_id, url, html) below ``path``.

    The payload is the html in UTF-8; null counts as empty.  Of equal payloads
    of at least ``revisit_bytes``, the record with the largest page_id is the
    response and the others refer to it.  A null page_id gives an id-less record;
    rows that share the largest page_id are all responses.  Line breaks in a url
    are written as spaces, as they would end the header.  All records are dated
    ``archived_at``, by default now.
    """
    dated = f"WARC-Date: {(archived_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}{LINE}"
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("payload"),
        F.sha2(html, 256).alias("digest"))
    keepers = rows.groupBy("digest").agg(F.max(F.coalesce("page_id", F.lit(-2 ** 63))).alias("keeper"))
    size = F.octet_length("payload")
    # Headers need no payload bytes in the shuffle that finds each payload's keeper.
    heads = rows.select("page_id", "url", "digest", F.sha1("payload").alias("sha1"), size.alias("size")).join(keepers, "digest")
    revisit = (F.col("size") >= revisit_bytes) & ~F.col("keeper").eqNullSafe(F.coalesce("page_id", F.lit(-2 ** 63)))
    name = lambda column: F.concat(F.lit("<urn:page:"), column.cast("string"), F.lit(">"))
    line = lambda key, value: F.concat(F.lit(f"{key}: "), value, F.lit(LINE))
    header = F.concat(
        F.lit(f"WARC/1.1{LINE}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")), F.lit(dated),
        F.coalesce(line("WARC-Record-ID", name(F.col("page_id"))), F.lit("")),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", " ")), F.lit("")),
        F.when(revisit, F.concat(line("WARC-Refers-To", name(F.col("keeper"))), line("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        line("Content-Length", F.when(revisit, 0).otherwise(F.col("size")).cast("string")))
    heads.select("page_id", "digest", header.alias("header")).write.parquet(f"{path}/records")

    # One row of each payload: its keeper's.
    kept = (rows.withColumn("keeper", F.coalesce("page_id", F.lit(-2 ** 63)))
            .join(keepers, ["digest", "keeper"], "left_semi").dropDuplicates(["digest", "keeper"]))
    size = F.octet_length("payload")
    stored = F.concat(
        F.lit(f"WARC/1.1{LINE}WARC-Type: resource{LINE}{dated}"),
        line("WARC-Record-ID", F.concat(F.lit("<urn:sha256:"), F.col("digest"), F.lit(">"))),
        line("Content-Length", size.cast("string")), F.lit(LINE), F.col("payload").cast("string"))
    (kept.select(stored).write.option("lineSep", RECORD_END).option("maxRecordsPerFile", RECORDS_PER_FILE)
     .option("compression", "gzip").text(f"{path}/payloads"))


def split_records(data: memoryview) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Header fields and content block of each record of a WARC file."""
    at, whole = 0, data.obj if isinstance(data.obj, bytes) else bytes(data)
    while at < len(whole):
        end = whole.index(b"\r\n\r\n", at)
        lines = whole[at:end].decode().split(LINE)
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        begin = end + 4
        at = begin + int(fields["Content-Length"])
        yield fields, memoryview(whole)[begin:at]
        if whole[at:at + 4] != b"\r\n\r\n":
            raise ValueError(f"the record before byte {at} has a wrong length")
        at += 4


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Each stored payload once, with its digests; a payload that doesn't match its digest raises an error."""

    def payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, block in split_records(memoryview(gzip.decompress(content.as_py()))):
                    digest = hashlib.sha256(block).hexdigest()
                    if fields["WARC-Record-ID"] != f"<urn:sha256:{digest}>":
                        raise ValueError(f"{fields['WARC-Record-ID']} has other bytes than its digest says")
                    rows.append((digest, hashlib.sha1(block).hexdigest(), len(block), bytes(block)))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)],
                                                     ["digest", "payload_digest", "payload_bytes", "payload"])

    return (spark.read.format("binaryFile").load(f"{path}/payloads").select("content")
            .mapInArrow(payloads, "digest string, payload_digest string, payload_bytes long, payload binary"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every archived record: page_id, exact header text, record_type, refers_to, and its payload with size and digest."""
    records = spark.read.schema("page_id long, digest string, header string").parquet(f"{path}/records")
    field = lambda pattern: F.regexp_extract("header", pattern, 1)
    refers = field(r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>\r\n")
    return records.join(read_payloads(spark, path), "digest").select(
        "page_id", "header", field(r"\r\nWARC-Type: (\w+)\r\n").alias("record_type"),
        F.when(refers != "", refers.cast("long")).alias("refers_to"), "payload_bytes", "payload_digest", "payload")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages below the work folder, read the archive back and describe each record."""
    path = work_path(spark, "llm", "archive", unique=True)
    write_archive(spark.read.parquet(table_path(tables_dir, "pages")), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
