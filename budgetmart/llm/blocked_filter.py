"""A blocked Bloom filter in plain column expressions.

Each key sets a few bits of one 64-bit word, so a test reads one array element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from budgetmart.llm.batches import unused

#: Words for each key.  A long text tests thousands of keys, so false hits must be rare.
WORDS_PER_KEY = 2
#: Beyond this size a filter isn't built, and all keys pass on to the exact join.
MAX_FILTER_BYTES = 64 << 20


def _mask(key: Column) -> Column:
    """Four bits, picked by four groups of six bits of the key's hash."""
    one = F.lit(1).cast("long")
    bit = lambda shift: F.call_function("shiftleft", one, F.shiftrightunsigned(key, shift).bitwiseAND(63).cast("int"))
    return bit(8).bitwiseOR(bit(20)).bitwiseOR(bit(32)).bitwiseOR(bit(44))


def build_filter(keys: DataFrame) -> tuple[Column, int] | None:
    """The filter's words as a scalar column, and their number; None if it would exceed ``MAX_FILTER_BYTES``.

    ``keys`` has one column of well-mixed 64-bit hashes.
    """
    key = F.col(keys.columns[0])
    words = max(1, keys.count() * WORDS_PER_KEY)
    if words * 8 > MAX_FILTER_BYTES:
        return None
    bits = keys.groupBy(F.pmod(key, F.lit(words)).alias("id")).agg(F.bit_or(_mask(key)).alias("bits"))
    full = keys.sparkSession.range(words).join(bits, "id", "left").select("id", F.coalesce("bits", F.lit(0)).alias("bits"))
    array = full.agg(F.sort_array(F.collect_list(F.struct("id", "bits"))).alias("all")).select(F.col("all.bits"))
    return array.scalar(), words


def may_hold(key: Column, array: Column, words: int) -> Column:
    """False only for keys that the filter surely doesn't hold."""
    mask = _mask(key)
    return F.get(array, F.pmod(key, F.lit(words)).cast("int")).bitwiseAND(mask) == mask


def split_listed(rows: DataFrame, listed: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into those whose ``columns`` may equal a row of ``listed``, and those whose surely don't.

    Only the first part needs a join, so the texts of the second stay where they
    are.  Without a filter (see ``build_filter``) the first part is everything
    and the second None.
    """
    key = F.xxhash64(*columns)
    found = build_filter(listed.select(key).distinct())
    if not found:
        return rows, None
    words, hit = unused(rows, "filter"), unused(rows, "listed")
    marked = rows.withColumn(words, found[0]).withColumn(hit, may_hold(key, F.col(words), found[1]))
    return marked.where(F.col(hit)).drop(words, hit), marked.where(~F.col(hit)).drop(words, hit)


def text_key() -> Column:
    """Tells rows that share a doc_id apart by their text."""
    return F.xxhash64(F.col("text").cast("string"))


def drop_rows(docs: DataFrame, dropped: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """``docs`` without the rows that ``dropped`` names by doc_id and text_key.

    Of equal rows that ``kept`` names too, one stays.
    """
    key = unused(docs, "text_key")
    own = lambda named: named.select("doc_id", F.col("text_key").alias(key))
    some, rest = split_listed(docs.withColumn(key, text_key()), own(dropped), "doc_id", key)
    names = own(dropped if kept is None else kept).distinct()
    same = some["doc_id"].eqNullSafe(names["doc_id"]) & (some[key] == names[key])
    if kept is None:
        some = some.join(names, same, "left_anti")
    else:
        some = some.join(names, same, "left_semi").dropDuplicates(["doc_id", key])
    return (some if rest is None else some.unionByName(rest)).drop(key)
