"""Mix sources to target weights, hitting each source's budget of words with whole documents.

A source that is to give more words than it has repeats all its documents, and
what remains of its budget is filled with some of them once more.  Those are
chosen by length: the source's documents are counted by their exact number of
words, each length gives its share, and a bounded-knapsack dynamic program over
the lengths finds which further ones add up to the rest.  Which documents of a
length are taken follows from a seeded hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from budgetmart.llm.batches import stage
from budgetmart.operators.joins import broadcast_if_small, number_in_order
from budgetmart.sources.tables import table_path

#: A run of characters other than ASCII blanks is a word.
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
#: The dynamic program fills the last so many words of a budget; longer documents fill it up to there.
LAST_WORDS = 1 << 15
#: Documents of one source and length are ranked in groups of about this size.
GROUP_DOCS = 4096


def fill_exactly(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take, so that their sum comes as near to ``budget`` as it can from below.

    Bits of one number mark the sums within reach.  A length's documents are
    added in bundles of 1, 2, 4, ... and the rest, which can make any number of
    them.  Each sum remembers the bundle that first reached it.
    """
    taken = np.zeros(len(lengths), np.int64)
    reached, within = 1, (1 << budget + 1) - 1
    bundle_of = np.full(budget + 1, -1, np.int64)
    bundles: list[tuple[int, int]] = []
    for k in np.flatnonzero((lengths <= budget) & (lengths > 0) & (counts > 0)):
        left, size = min(int(counts[k]), budget // int(lengths[k])), 1
        while left:
            size = min(size, left)
            new = (reached << size * int(lengths[k])) & within & ~reached
            bits = np.frombuffer(new.to_bytes(budget // 8 + 1, "little"), np.uint8)
            bundle_of[np.flatnonzero(np.unpackbits(bits, bitorder="little")[:budget + 1])] = len(bundles)
            bundles.append((int(k), size))
            reached, left, size = reached | new, left - size, size * 2
        if reached >> budget & 1:
            break
    total = reached.bit_length() - 1
    while total:
        k, size = bundles[bundle_of[total]]
        taken[k] += size
        total -= size * int(lengths[k])
    return taken


def choose_counts(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length give about ``budget`` words; each length gives its share, but for the rest."""
    whole = int((lengths * counts).sum())
    if not whole or budget <= 0:
        return np.zeros(len(lengths), np.int64)
    if budget >= whole:
        return counts.copy()
    taken = np.array([int(n) * budget // whole for n in counts], np.int64)
    rest = budget - int((lengths * taken).sum())
    for k in np.argsort(-lengths, kind="stable"):
        if rest <= LAST_WORDS:
            break
        if lengths[k]:
            more = min(int(counts[k] - taken[k]), (rest - LAST_WORDS // 2) // int(lengths[k]))
            taken[k] += max(more, 0)
            rest -= max(more, 0) * int(lengths[k])
    return taken + fill_exactly(lengths, counts - taken, min(rest, LAST_WORDS))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row for each source (source, source_size).

    Sources in code-point order, null last, take ``weights`` in turn and share
    the sum of all sizes.  None gets over ``max_repeats`` times its size; the
    others share the excess by weight.  Only totals reach the driver.
    """
    turn = F.pmod(F.col("place") - 1, F.lit(len(weights))).cast("int")
    placed = stage(number_in_order(sizes, ["source"], "place").select(
        "source", "source_size", F.get(F.array(*map(F.lit, weights)), turn).alias("weight"),
        (F.col("source_size") * max_repeats).alias("most")), "sources")
    level, full = -1.0, None
    while True:
        # Words for each unit of weight; it only rises as more sources are full.
        capped = F.col("most") <= F.col("weight") * F.lit(level)
        row = placed.agg(F.sum("source_size"), F.sum(F.when(capped, F.col("most"))), F.sum(F.when(~capped, F.col("weight"))),
                         F.count_if(capped)).first()
        if row[2] is None or row[3] == full:
            break
        full, level = row[3], (row[0] - (row[1] or 0)) / row[2]
    return placed.select("source", "source_size", F.least("most", F.col("weight") * F.lit(max(level, 0.0))).alias("target"))


def plan_lengths(histogram: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source and size of ``histogram`` (source, size, n): how often all its documents are taken, and how many once more."""

    def plan(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("size", ignore_index=True)
        whole, target = int(own["source_size"][0]), round(own["target"][0])
        repeats = target // whole if whole else 0
        own["repeats"] = repeats
        own["extra"] = choose_counts(own["size"].to_numpy(), own["n"].to_numpy(), target - repeats * whole)
        return own[["source", "size", "n", "source_size", "target", "repeats", "extra"]]

    same = histogram["source"].eqNullSafe(targets["source"])
    return (histogram.join(targets, same).select(histogram["source"], "size", "n", "source_size", "target")
            .groupBy("source").applyInPandas(
                plan, "source string, size long, n long, source_size long, target double, repeats long, extra long"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """How often each of ``docs`` (doc_id, text, source) goes into a mix of sources by ``weights``.

    Returns for each row doc_id, ``size`` (its words), ``source_size``,
    ``target`` (the words that its source should give) and ``taken`` (the words
    that the mix takes from it: its size times 0, 1, 2 or 3).  Null text has no
    words; null is a source of its own.  Rows with equal doc_id and text are
    interchangeable.  Other columns are ignored.
    """
    sized = stage(docs.select(
        "doc_id", F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text", F.lit(seed)).alias("draw")), "sizes")
    histogram = stage(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "lengths")
    totals = histogram.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    plan = stage(plan_lengths(histogram, source_targets(totals, weights)), "plan")

    small = broadcast_if_small(plan.withColumnsRenamed({"source": "_source", "size": "_size"}))
    each = sized.join(small, sized["source"].eqNullSafe(small["_source"]) & (sized["size"] == small["_size"])).drop("_source", "_size")
    some = (F.col("extra") > 0) & (F.col("extra") < F.col("n"))
    part = F.when(some, F.pmod("draw", F.ceil(F.col("n") / GROUP_DOCS).cast("long")))
    each = each.withColumn("part", part)
    # A group of a length is taken whole, not at all or, where the wanted number ends, by rank.
    groups = each.where(some).groupBy("source", "size", "part").agg(F.count(F.lit(1)).alias("docs"))
    before = F.sum("docs").over(Window.partitionBy("source", "size").orderBy("part")) - F.col("docs")
    groups = broadcast_if_small(stage(groups.select(
        F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("part").alias("_part"), "docs",
        before.alias("before")), "groups"))
    each = each.join(groups, each["source"].eqNullSafe(groups["_source"]) & (each["size"] == groups["_size"])
                     & (each["part"] == groups["_part"]), "left")
    cut = F.coalesce((F.col("before") < F.col("extra")) & (F.col("before") + F.col("docs") > F.col("extra")), F.lit(False))
    result = lambda rows, chosen: rows.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * (F.col("repeats") + chosen.cast("long"))).alias("taken"))
    whole = F.when(some, F.col("before") < F.col("extra")).otherwise(F.col("extra") > 0)
    rank = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("draw", "doc_id"))
    ranked = each.where(cut).withColumn("place", F.col("before") + rank)
    return result(each.where(~cut), whole).unionByName(result(ranked, F.col("place") <= F.col("extra")))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents, by source."""
    return mix_sources(spark.read.parquet(table_path(tables_dir, "documents")))
