"""Which languages a text is written in, and in what proportions.

Each word belongs to one language, and gives every language a likelihood by its
letter trigrams.  Expectation-maximisation estimates each text's proportions of
languages.  Of the sets made of its one, two, ... most frequent languages, that
with the best likelihood is kept, less a penalty for each language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from budgetmart.llm.batches import PAD, bounded, extended, text_bytes
from budgetmart.sources.tables import table_path

BINS = 1 << 16
STEPS = 6
UNKNOWN = "und"
HELD_OUT_ONE_IN = 5

_LETTER = np.zeros(256, np.uint32)
for _code in (*range(97, 123), *range(128, 256)):
    _LETTER[_code] = _code
_LETTER[65:91] = _LETTER[97:123]


def letter_trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bin of each letter with its neighbours, whether it begins a word, and each text's n + 1 offsets."""
    raw, offsets = text_bytes(column)
    size = len(raw) - PAD
    own = _LETTER[raw[:size]]
    before, after = np.zeros(size, np.uint32), np.zeros(size, np.uint32)
    before[1:], after[:-1] = own[:-1], own[1:]
    edges = offsets[(offsets > 0) & (offsets < size)]
    before[edges] = after[edges - 1] = 0
    at = np.flatnonzero(own)
    code = before[at] << np.uint32(16) | own[at] << np.uint32(8) | after[at]
    return (code * np.uint32(2654435761)) >> np.uint32(16), before[at] == 0, np.searchsorted(at, offsets)


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log-likelihoods by trigram bin, from all rows with ``text`` and ``lang``.

    What reaches the driver is bounded by the number of languages times the bins.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in bounded(batches, "text", 1 << 20):
            bins, _, first = letter_trigrams(batch.column("text"))
            lang = np.repeat(batch.column("lang").to_numpy(zero_copy_only=False), np.diff(first))
            for name in set(batch.column("lang").to_pylist()):
                totals[name] = totals.get(name, 0) + np.bincount(bins[lang == name], minlength=BINS)
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(total[used])], ["lang", "bin", "n"])

    rows = (labelled.where("text is not null and lang is not null").select("text", F.col("lang").cast("string"))
            .mapInArrow(count, "lang string, bin long, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(rows["lang"].unique())
    counts = np.zeros((BINS, len(names)))
    counts[rows["bin"], [names.index(name) for name in rows["lang"]]] = rows["n"]
    return names, np.log((counts + 0.1) / (counts.sum(0) + 0.1 * BINS)).astype(np.float32)


def fit_mixtures(words: np.ndarray, text: np.ndarray, texts: int, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions and log-likelihood of each text, from each word's likelihoods and its text's number.

    ``words``, ``allowed`` (the languages that each text may use) and the
    proportions have one row for each language.
    """
    size = np.maximum(np.bincount(text, minlength=texts), 1)
    share = allowed / allowed.sum(0)
    for _ in range(STEPS if allowed.sum(0).max(initial=0) > 1 else 0):
        part = words * share[:, text]
        part /= part.sum(0)
        share = np.stack([np.bincount(text, own, texts) for own in part]) / size
    fit = np.bincount(text, np.log((words * share[:, text]).sum(0)), texts)
    return share, fit


def mixtures(column: pa.Array, scores: np.ndarray) -> np.ndarray:
    """The proportions of languages in each text, after the choice of its set of languages; zeros without letters."""
    bins, begins, first = letter_trigrams(column)
    texts, langs = len(column), scores.shape[1]
    out = np.zeros((texts, langs))
    if not len(bins) or not langs:
        return out
    start = np.flatnonzero(begins)
    logs = np.add.reduceat(scores[bins], start, axis=0)
    top = logs.max(1, keepdims=True)
    # Even the least likely language keeps a small chance, so that no word rules one out.
    words = np.ascontiguousarray(np.maximum(np.exp(logs - top), 1e-6).T, np.float64)
    text = np.searchsorted(first, start, side="right") - 1
    share, _ = fit_mixtures(words, text, texts, np.ones((langs, texts)))
    place = np.argsort(np.argsort(-share, 0, kind="stable"), 0)
    count = np.bincount(text, minlength=texts)
    best = np.full(texts, -np.inf)
    for number in range(1, langs + 1):
        own, fit = fit_mixtures(words, text, texts, (place < number).astype(float))
        fit -= number * np.log(np.maximum(count, 2))
        better = (fit > best) & (count > 0)
        out[better], best = own.T[better], np.where(better, fit, best)
    return out


def identify_languages(docs: DataFrame, names: list[str], scores: np.ndarray) -> DataFrame:
    """Add ``lang_pred``, ``score`` (its proportion) and ``languages`` (all found) to rows with a ``text``.

    Text that is null or has no letter gets ``und`` with score 0.  Columns with
    these three names are replaced; all others stay.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "languages")]
    docs = docs.select(*kept)
    model = docs.sparkSession.sparkContext.broadcast((names, scores))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, table = model.value
        labels = np.array([*known, UNKNOWN], object)
        for batch in bounded(batches, "text", 1 << 20):
            share = mixtures(batch.column("text"), table)
            score = share.max(1, initial=0)
            found = np.where(score > 0, share.argmax(1) if known else 0, len(known))
            plain = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\pL"), False)
            none = ~plain.to_numpy(zero_copy_only=False)
            found[none], score[none], share[none] = len(known), 0, 0
            sets = [",".join(labels[:-1][row > 0.005]) for row in share]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(labels[found], pa.string()), pa.array(np.minimum(score, 1.0)), pa.array(sets, pa.string())],
                [*kept, "lang_pred", "score", "languages"])

    return docs.mapInArrow(predict, extended(docs.schema, lang_pred=StringType(), score=DoubleType(), languages=StringType()))


def held_out(doc_id: Column) -> Column:
    """One in five documents, by a checksum of its id: kept out of learning, for measuring accuracy."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % HELD_OUT_ONE_IN == 0


def learn_from_documents(spark: SparkSession, tables_dir: str) -> tuple[list[str], np.ndarray]:
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return learn_languages(docs.where(~held_out(F.col("doc_id"))).select("text", "lang"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from the labelled documents that aren't held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    return identify_languages(docs, *learn_from_documents(spark, tables_dir)).select("doc_id", "held_out", "lang_pred", "score", "languages")
