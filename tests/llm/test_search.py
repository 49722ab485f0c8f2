"""Ranked search against scores worked out one by one."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from budgetmart.llm import search

_random = np.random.default_rng(13)
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = [f"{a}{b}" for a in ("ka", "Tö", "x9", "ÉE", "mi", "lu") for b in range(150)]


def text(length: int) -> str:
    return " ".join(WORDS[int(k)] for k in np.minimum(_random.zipf(1.3, length), len(WORDS)) - 1)


DOCS = [(k, text(int(_random.choice([1, 5, 40, 200, 900])))) for k in range(600)]
DOCS += [(600, None), (601, ""), (602, "..."), (603, DOCS[5][1]), (603, DOCS[5][1]), (604, DOCS[5][1].upper()), (None, DOCS[7][1])]
QUERIES = [(k, text(int(_random.choice([1, 4, 30])))) for k in range(40)] + [(40, None), (41, "-"), (42, "nowhere"), (1, WORDS[3]), (None, WORDS[40])]


def terms(value: str | None) -> list[str]:
    return TERM.findall((value or "").translate(UPPER))


def plain_scores(docs: list, queries: list, best: int) -> list[tuple]:
    counts = [(doc_id, Counter(terms(value))) for doc_id, value in docs]
    filled = [own for _, own in counts if own]
    n_docs, size = len(filled), sum(own.total() for own in filled)
    held = Counter(word for own in filled for word in own)
    asked = {}
    for item, value in queries:
        asked.setdefault(item, set()).update(terms(value))
    out = []
    for item, own in asked.items():
        ranked = []
        for doc_id, words in counts:
            m = 50 + 50 * words.total() * n_docs // size
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1))) * (10 ** 9 * words[w] // (1000 * words[w] + 20 * m))
                        for w in own if words[w])
            if score > 0:
                ranked.append((-score, -1 if doc_id is None else doc_id, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(ranked, key=lambda row: row[:2])[:best], 1)]
    return out


@pytest.mark.parametrize("best", [3, 50])
def test_ranks_equal_those_of_scoring_everything(spark, monkeypatch, best):
    monkeypatch.setattr(search, "BLOCK_QUERIES", 16)
    docs = spark.createDataFrame([(*row, 1, "s") for row in DOCS], "doc_id long, text string, rank int, score string").repartition(5)
    queries = spark.createDataFrame([(*row, 7) for row in QUERIES], "item_id long, text string, doc_id int")
    found = [tuple(row) for row in search.search_documents(docs, queries, best).collect()]
    order = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted(found, key=order) == sorted(plain_scores(DOCS, QUERIES, best), key=order)


def test_bounds_hold_and_spare_most_scores():
    counts = search.count_words(pa.array([value for _, value in DOCS]))
    words = np.unique(counts.word)
    held = np.bincount(np.searchsorted(words, counts.word))
    corpus = search.Corpus(int(np.count_nonzero(counts.size)), int(counts.size.sum()), held)
    weight = np.floor(1000 * np.log((2 * corpus.docs + 2) / (2 * held + 1))).astype(np.int64)
    own = [np.searchsorted(words, np.unique(search.count_words(pa.array([value])).word)) for _, value in DOCS[:30]]
    queries = search.Queries(list(range(30)), words, weight, own, corpus)
    impact = queries.impacts(counts)
    table = np.zeros((len(DOCS), len(words)), np.int64)
    table[counts.text, np.searchsorted(words, counts.word)] = impact
    exact = np.stack([table[:, places] @ weight[places] for places in own])
    assert (search.score_bounds(queries, counts, impact, {}) >= exact).all()
    best = [search.BestTexts(1) for _ in own]
    scored = search.score_texts(queries, counts, np.arange(len(DOCS)), best, {})
    assert [int(top.score[0]) for top in best] == exact.max(1).tolist()
    assert scored < 30 * len(DOCS) / 2


def test_no_documents_and_no_queries(spark):
    docs = spark.createDataFrame(DOCS[:3], "doc_id long, text string")
    queries = spark.createDataFrame(QUERIES[:3], "item_id long, text string")
    assert not search.search_documents(docs.limit(0), queries).collect()
    assert not search.search_documents(docs, queries.limit(0)).collect()
