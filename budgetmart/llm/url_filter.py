"""Allow or block URLs by a list of hosts and path beginnings.

Each URL is looked up under every shape that the list could hold: its host and
all parent domains, each with the beginnings of its path that are as long as
some listed path.  A blocked Bloom filter passes the few that may be listed, and
an exact hash join drops its false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetmart.llm.blocked_filter import build_filter, may_hold
from budgetmart.sources.tables import table_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Host, path beginning and verdict of the standard list.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or text without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, UPPER.lower()), path


def judge_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block).  A rule
    fits its host and all subdomains, if the URL's path starts with the rule's.
    The longest rule wins, then the one with the longer host, then block.  URLs
    that no rule fits are allowed, with a null ``rule``.  Columns with these
    four names are replaced.
    """
    host, path = url_parts(F.col("url"))
    kept = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    urls = urls.select(*kept, host.alias("host"), path.alias("path"))
    rules = rules.dropna().select("host", "path", "verdict").distinct()
    hashed = lambda host, path: F.xxhash64(host, path)

    # As many lengths as the longest listed path has characters, at most.
    lengths = F.array(*(F.lit(row[0]) for row in rules.select(F.length("path")).distinct().collect()))
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.concat_ws(".", F.slice(labels, i, F.size(labels))))
    starts = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    shapes = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.struct(
        h.alias("rule_host"), p.alias("rule_path")))))
    places = urls.select("host", "path").distinct()
    found = build_filter(rules.select(hashed(F.col("host"), F.col("path"))))
    if found:
        array, words = found
        places = places.withColumn("listed", array)
        shapes = F.filter(shapes, lambda x: may_hold(hashed(x["rule_host"], x["rule_path"]), F.col("listed"), words))
    hits = places.select("host", "path", F.inline(shapes)).join(
        rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict"),
        ["rule_host", "rule_path"])
    size = F.length("rule_host") + F.length("rule_path")
    best = hits.groupBy("host", "path").agg(F.max(F.struct(
        size, F.length("rule_host"), F.col("verdict").alias("verdict"),
        F.concat("rule_host", "rule_path").alias("rule"))).alias("best"))
    return (urls.join(best, ["host", "path"], "left")
            .select(*kept, "host", "path", "best.rule", F.coalesce("best.verdict", F.lit("allow")).alias("verdict")))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict under the standard list."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url"), rules).drop("url")
