"""Find license notices in texts by their rare words.

Each notice is indexed under its words that the fewest documents hold.  Where a
text has such a word, the notice is laid over it and the positions of its other
words are compared; a mandatory key phrase must then stand there word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetmart.llm.batches import bounded
from budgetmart.llm.words import Words, split_words
from budgetmart.sources.tables import table_path

#: Label, notice, and the phrase of it that must match word for word.  The first three are the phrases counted as places.
NOTICES = [
    ("cc-by", "cc by", "cc by"),
    ("gpl", "general public license", "general public license"),
    ("reserved", "all rights reserved", "all rights reserved"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted free of charge"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
]
BASE_LABELS = ("cc-by", "gpl", "reserved")
RARE_WORDS = 2
#: The least share of a notice's weight that must match around its key phrase.
LEAST_MATCH = 0.5
MATCHES = "doc_id long, n_words long, matches array<struct<label: string, begin: long, end: long, score: double>>"


@dataclass
class Notice:
    label: str
    words: np.ndarray  # hashes
    weight: np.ndarray  # of each word, by how few documents hold it
    rare: list[int]  # positions of the words it is looked up by
    key: tuple[int, int]  # range of the key phrase
    phrase: bytes


def _hashes(text: str) -> np.ndarray:
    return split_words(pa.array([text])).hash


def document_frequencies(docs: DataFrame, words: np.ndarray) -> tuple[int, dict[int, int]]:
    """The number of documents, and of those that hold each of ``words`` (hashes, as many as the notices have)."""
    words = np.unique(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held = 0, np.zeros(len(words), np.int64)
        for batch in bounded(batches, "text", 4 << 20):
            text = split_words(batch.column("text"))
            at = np.minimum(np.searchsorted(words, text.hash), len(words) - 1)
            own = np.flatnonzero(words[at] == text.hash)
            document = np.searchsorted(text.first, own, side="right") - 1
            pairs = np.unique(document * len(words) + at[own])
            held += np.bincount(pairs % len(words), minlength=len(words))
            total += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array([-1, *range(len(words))]), pa.array([total, *held])], ["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    found = {row["word"]: row["n"] for row in rows}
    return found.get(-1, 0), {int(word): found.get(k, 0) for k, word in enumerate(words)}


def index_notices(docs: DataFrame, notices: list[tuple[str, str, str]]) -> list[Notice]:
    """Weigh the words of ``notices`` by all of ``docs`` and choose those to look each notice up by."""
    hashes = [_hashes(text) for _, text, _ in notices]
    total, held = document_frequencies(docs, np.concatenate(hashes))
    out = []
    for (label, _, phrase), words in zip(notices, hashes, strict=True):
        weight = np.array([np.log((total + 2) / (held[int(word)] + 1)) for word in words])
        key = _hashes(phrase)
        begin = next(i for i in range(len(words)) if (words[i:i + len(key)] == key).all())
        inside = sorted(range(begin, begin + len(key)), key=lambda i: (-weight[i], i))
        out.append(Notice(label, words, weight, inside[:RARE_WORDS], (begin, begin + len(key)), phrase.encode()))
    return out


def find_notices(text: Words, notices: list[Notice]) -> list[tuple[int, str, int, int, float]]:
    """Document, label, first word, word behind the last, and score of each key phrase that stands in a document."""
    out, size = [], len(text.hash)
    rare = np.unique([notice.words[i] for notice in notices for i in notice.rare])
    at = np.minimum(np.searchsorted(rare, text.hash), len(rare) - 1)
    held = np.flatnonzero(rare[at] == text.hash)
    words = text.hash[held]
    for notice in notices:
        begins = np.unique(np.concatenate([held[words == notice.words[i]] - i for i in notice.rare]))
        document = np.searchsorted(text.first, begins + notice.key[0], side="right") - 1
        place = begins[:, None] + np.arange(len(notice.words))
        inside = (place >= text.first[document][:, None]) & (place < text.first[document + 1][:, None])
        same = inside & (text.hash[np.clip(place, 0, size - 1)] == notice.words) if size else inside
        score = np.minimum(1, (same * notice.weight).sum(1) / max(notice.weight.sum(), 1e-9))
        a, b = notice.key
        whole = same[:, a:b].all(1) & ((score >= LEAST_MATCH) | (b - a == len(notice.words)))
        for begin, doc, found in zip(begins[whole].tolist(), document[whole].tolist(), score[whole].tolist(), strict=True):
            spans = zip(text.start[begin + a:begin + b].tolist(), text.end[begin + a:begin + b].tolist(), strict=True)
            if b" ".join(text.data[x:y].tobytes() for x, y in spans) == notice.phrase:
                out.append((doc, notice.label, begin + a - int(text.first[doc]), begin + b - int(text.first[doc]), found))
    return out


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): its number of words and all places of license notices.

    ``notices`` defaults to ``NOTICES``.  Null text has no words.  Rows that
    share a doc_id are judged apart; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    index = docs.sparkSession.sparkContext.broadcast(index_notices(docs, notices or NOTICES))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct({"label": pa.string(), "begin": pa.int64(), "end": pa.int64(), "score": pa.float64()}))
        for batch in bounded(batches, "text", 4 << 20):
            text = split_words(batch.column("text"))
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for document, label, begin, end, score in sorted(find_notices(text, index.value)):
                found[document].append({"label": label, "begin": begin, "end": end, "score": score})
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(text.first)), pa.array(found, kind)], ["doc_id", "n_words", "matches"])

    return docs.mapInArrow(scan, MATCHES)


def scan_document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's license labels, with the places of the three base phrases."""
    found = scan_licenses(spark.read.parquet(table_path(tables_dir, "documents")))
    base = F.filter("matches", lambda m: m["label"].isin(*BASE_LABELS))
    names = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    starts = F.transform(base, lambda m: m["begin"])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), names(base).alias("base_labels"), names(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["score"])), F.lit(0.0)).alias("score"))
