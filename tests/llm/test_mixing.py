"""Mixes of sources: targets by hand and by rule, budgets met, reruns that agree."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest

from budgetmart.llm import mixing

_random = np.random.default_rng(12)
SCHEMA = "doc_id long, text string, source string, size string, n int, target string"


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weight = {source: 1 + place % 3 for place, source in enumerate(order)}
    target, left, open_ = {}, float(sum(sizes.values())), set(order)
    while open_:
        share = {source: left * weight[source] / sum(weight[other] for other in open_) for source in open_}
        over = {source for source in open_ if share[source] > 3 * sizes[source]}
        target |= {source: 3.0 * sizes[source] for source in over} if over else share
        left -= sum(3 * sizes[source] for source in over)
        open_ = open_ - over if over else set()
    return target


def test_exact_fill_is_the_best_sum():
    for _ in range(200):
        lengths = _random.choice(np.arange(1, 40), 5, replace=False)
        counts, budget = _random.integers(0, 3, 5), int(_random.integers(0, 90))
        taken = mixing.fill_exactly(lengths, counts, budget)
        items = np.repeat(lengths, counts)
        sums = {sum(some) for k in range(len(items) + 1) for some in combinations(items, k)}
        assert (taken <= counts).all() and lengths @ taken == max(total for total in sums if total <= budget)


def test_a_large_budget_is_met_within_a_document():
    lengths, counts = np.arange(1, 20_001), _random.integers(1, 1000, 20_000)
    for share in (0.001, 0.3, 0.97):
        budget = int(lengths @ counts * share)
        taken = mixing.choose_counts(lengths, counts, budget)
        assert lengths @ taken == budget and (taken <= counts).all() and (taken >= 0).all()


@pytest.fixture(scope="module")
def docs(spark):
    names = ["b", "a", "É", "", None, "Z"]
    rows = [(k, " ".join(["wörd"] * int(_random.integers(0, 60))), names[int(_random.integers(0, 6) ** 2 / 6)], "x", 1, "y") for k in range(3000)]
    rows += [(3000, None, "only null", "x", 1, "y"), (None, "a b\tc d\x1ce", "tiny", "x", 1, "y"), (None, "a b\tc d\x1ce", "tiny", "x", 1, "y")]
    return spark.createDataFrame(rows, SCHEMA)


def test_mix_meets_the_target_of_each_source(docs, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP_DOCS", 4)
    rows, mixed = docs.collect(), mixing.mix_sources(docs).collect()
    assert len(mixed) == len(rows)
    words = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    source = {row["doc_id"]: row["source"] for row in rows}
    size = {}
    for row in rows:
        size[row["source"]] = size.get(row["source"], 0) + words(row["text"])
    target, taken = plain_targets(size), dict.fromkeys(size, 0)
    text = {row["doc_id"]: row["text"] for row in rows}
    for row in mixed:
        own = source[row["doc_id"]]
        assert row["size"] == words(text[row["doc_id"]]) and row["source_size"] == size[own]
        assert row["target"] == pytest.approx(target[own])
        assert row["taken"] in {k * row["size"] for k in range(4)}
        taken[own] += row["taken"]
    for name in size:
        assert abs(taken[name] - target[name]) <= (3 if name == "tiny" else 1)
    assert sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect())) == sorted(map(str, mixed))


def test_no_documents_and_no_words(spark, docs):
    assert not mixing.mix_sources(docs.limit(0)).collect()
    row = mixing.mix_sources(spark.createDataFrame([(1, None, None, "", 0, "")], SCHEMA)).first()
    assert tuple(row) == (1, 0, 0, 0.0, 0)
