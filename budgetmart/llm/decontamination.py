"""Find benchmark passages in training documents by winnowed fingerprints.

Of every window of ten words the smallest hash of five consecutive words is
kept.  Equal windows keep equal hashes, so every shared span of at least ten
words shares a fingerprint.  A filter over the benchmark's fingerprints passes
the few document positions worth a join; each joined pair is then extended and
compared word by word.  Benchmark items of fewer than ten words are one window,
whose only fingerprint is all of its words.

All of it is column expressions: texts stay in the JVM and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetmart.llm.batches import stage
from budgetmart.llm.blocked_filter import build_filter, drop_rows, may_hold, text_key
from budgetmart.sources.tables import table_path

WINDOW, GRAM = 10, 5
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def word_array(text: Column) -> Column:
    """Words of a text with A-Z lower-cased; none for null."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    # lower() is quick, and right where all characters are ASCII.
    folded = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))
    return F.array_remove(F.split(folded, NOT_WORD), "")


def gram_hashes(words: Column, size: int) -> Column:
    """Hash of each run of ``size`` consecutive words, by its first word."""
    def grams(hashes: Column) -> Column:
        return F.transform(
            F.slice(hashes, F.lit(1), F.greatest(F.lit(0), F.size(hashes) - size + 1)),
            lambda first, i: F.xxhash64(first, *(F.get(hashes, i + k) for k in range(1, size))))
    return let(F.transform(words, lambda w: F.xxhash64(w)), grams)


def winnow(grams: Column, per_window: int) -> Column:
    """The smallest hash of each window of ``per_window`` consecutive hashes."""
    if per_window == 1:
        return grams
    return F.transform(F.slice(grams, F.lit(1), F.greatest(F.lit(0), F.size(grams) - per_window + 1)),
                       lambda _, i: F.array_min(F.slice(grams, i + 1, per_window)))


def around(words: Column, at: Column, span: int, size: int, pad: str) -> Column:
    """The words of all windows of ``span`` words that hold the ``size`` words from ``at`` (from 0)."""
    reach = span - size
    padded = F.concat(F.array_repeat(F.lit(pad), reach), words, F.array_repeat(F.lit(pad), reach)) if reach else words
    return F.slice(padded, at + 1, span + reach)


def _shapes(span: int) -> tuple[int, int]:
    """Words in a fingerprint, and fingerprints in a window, for windows of ``span`` words."""
    return (GRAM, span - GRAM + 1) if span == WINDOW else (span, 1)


def item_fingerprints(items: DataFrame, span: int) -> DataFrame:
    """Each place of a kept fingerprint in the items whose windows have ``span`` words."""
    size, per_window = _shapes(span)
    fits = F.size("words") >= WINDOW if span == WINDOW else F.size("words") == span
    grams = items.where(fits).select("item_id", "words", gram_hashes(F.col("words"), size).alias("grams"))
    kept = grams.select("item_id", "words", "grams", winnow(F.col("grams"), per_window).alias("kept"))
    places = kept.select("item_id", "words", "kept", F.posexplode("grams").alias("at", "print"))
    return places.where(F.array_contains("kept", F.col("print"))).select(
        "item_id", F.lit(span).alias("span"), "print", around(F.col("words"), F.col("at"), span, size, "\n").alias("item_near"))


def listed_places(span: int, test: Callable[[Column], Column]) -> Callable[[Column], Column]:
    """From the hashes of a text's ``words``, those places that pass ``test``; null if no window keeps such a hash."""
    size, per_window = _shapes(span)

    def places(grams: Column) -> Column:
        every = F.transform(grams, lambda x, i: F.struct(x.alias("print"), i.alias("at")))
        passed = F.transform(F.filter(every, lambda x: test(x["print"])), lambda x: F.struct(
            F.lit(span).alias("span"), x["print"].alias("print"), (x["at"] - (span - size)).alias("begin"),
            around(F.col("words"), x["at"], span, size, "").alias("near")))
        # Most texts hold no listed hash at all, and need no winnowing to tell.
        listed = F.exists(grams, lambda x: test(x)) & F.exists(winnow(grams, per_window), lambda x: test(x))
        return F.when(listed, passed)

    return places


def contaminated_words(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the words of ``docs`` (doc_id, text) inside occurrences of benchmark windows.

    A window is ten consecutive words of an item of ``benchmark`` (item_id,
    text), or a whole shorter item.  Returns one row for each row of ``docs``,
    those that share a doc_id or have none included: doc_id, ``text_key`` (a hash
    of the text), n_words, ``hits``
    (runs of words as structs of begin and end, counted from 0, end not
    included, windows not yet merged) and ``item_ids`` (strings in ascending
    order).  Null text has no words; other columns are ignored.
    """
    items = stage(benchmark.select(F.col("item_id").cast("string").alias("item_id"), word_array(F.col("text")).alias("words"))
                  .where(F.size("words") > 0), "benchmark-words")
    spans = sorted(row[0] for row in items.select(F.least(F.size("words"), F.lit(WINDOW))).distinct().collect())
    words = docs.select("doc_id", text_key().alias("text_key"), word_array(F.col("text")).alias("words"))
    found, prints = [], None
    for span in spans:
        size, _ = _shapes(span)
        own = stage(item_fingerprints(items, span), "benchmark-fingerprints")
        prints = own if prints is None else prints.unionByName(own)
        listed = build_filter(own.select("print").distinct())
        test = lambda _: F.lit(True)
        if listed:
            words = words.withColumn(f"filter_{span}", listed[0])
            test = partial(may_hold, array=F.col(f"filter_{span}"), words=listed[1])
        found.append(F.coalesce(let(gram_hashes(F.col("words"), size), listed_places(span, test)), F.array()))
    if not found:
        return docs.select("doc_id", text_key().alias("text_key"), F.size(word_array(F.col("text"))).cast("long").alias("n_words"),
                           F.expr("cast(array() as array<struct<begin:int,end:int>>)").alias("hits"),
                           F.expr("cast(array() as array<string>)").alias("item_ids"))
    rows = stage(words.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text_key",
                              F.size("words").cast("long").alias("n_words"), F.concat(*found).alias("found")), "fingerprints")
    pairs = rows.select("row", F.inline("found")).join(prints, ["span", "print"])
    equal = F.filter(F.sequence(F.lit(0), F.size("near") - F.col("span")), lambda j: F.slice("near", j + 1, F.col("span"))
                     == F.slice("item_near", j + 1, F.col("span")))
    windows = pairs.select("row", "item_id", "span", "begin", F.explode(equal).alias("j")).select(
        "row", "item_id", (F.col("begin") + F.col("j")).alias("begin"), (F.col("begin") + F.col("j") + F.col("span")).alias("end"))
    hits = windows.groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("hits"), F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    return rows.join(hits, "row", "left").select(
        "doc_id", "text_key", "n_words", F.coalesce("hits", F.array()).alias("hits"), F.coalesce("item_ids", F.array()).alias("item_ids"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark window."""
    found = stage(contaminated_words(docs, benchmark).where(F.size("hits") > 0).select("doc_id", "text_key"), "contaminated")
    return drop_rows(docs, found)


def covered(hits: Column) -> Column:
    """How many words lie in at least one of ``hits`` (sorted by begin)."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))
    return F.aggregate(hits, start, lambda seen, hit: F.struct(
        (seen["n"] + F.greatest(F.lit(0), hit["end"] - F.greatest(seen["upto"], hit["begin"]))).alias("n"),
        F.greatest(seen["upto"], hit["end"]).alias("upto")), lambda seen: seen["n"].cast("long"))


def decontaminate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: its words, how many of them the benchmark holds, and which items they come from."""
    read = lambda name: spark.read.parquet(table_path(tables_dir, name))
    return contaminated_words(read("documents"), read("benchmark")).select(
        "doc_id", "n_words", covered(F.col("hits")).alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))
