"""Each corpus operator against a plain version of itself, on small made-up rows.

The rows hold what real tables may: nulls, empty and long texts, repeated rows,
ids that several texts share, and columns named like the operators' own.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from budgetmart.llm import (decontamination, language, licenses, near_duplicates, nearest, packing, repeats,
                            token_files, url_filter, warc)
from budgetmart.llm.tokens import END_ID, VOCABULARY, Encoder

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
CLASHING = ("row long, words string, label string, spans string, text_key string, offset long, kept string, given_id long, "
            "filter string, listed string")
SCHEMA = f"doc_id long, text string, {CLASHING}"

_random = np.random.default_rng(5)
_syllables = ["ka", "to", "mi", "ré", "lu", "Ne", "so", "ÉT", "wa", "9x"]
PROSE = [" ".join("".join(_random.choice(_syllables, 3)) for _ in range(n)) for n in (40, 60, 80, 300, 3000)]
TEXTS = [
    *PROSE, PROSE[2], PROSE[3] + " and one more word", PROSE[0] + ". " + PROSE[1], None, "", " \n ", "...", "one", "One two, three",
    "x" * 5000, "ab " * 400, "Licensed under CC BY-NC 4.0. All rights\nreserved, ALL RIGHTS RESERVED",
    "This work is licensed under the GNU General Public License, version 3.", "general public\u00a0license",
]


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(UPPER))


def frame(spark, rows: list[tuple], schema: str = SCHEMA):
    extra = (7, "w", "l", "s", "t", 3, "k", 4, "f", "x")
    return spark.createDataFrame([(*row, *extra) for row in rows], schema)


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, list(enumerate(TEXTS)))


@pytest.fixture(scope="module")
def odd_ids(spark):
    """Repeated rows, one id for two texts, and rows without an id."""
    return frame(spark, [(1, PROSE[2]), (1, PROSE[2]), (2, PROSE[3]), (2, PROSE[4]), (None, PROSE[2]), (None, None)])


@pytest.fixture(scope="module")
def encoder():
    import os
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return Encoder(file.read())


def test_encoder_agrees_with_the_tokenizer_on_odd_texts(encoder):
    pieces = [*" \n\t\x1c\x85\xa0abZ'9²½éßΩ中.,-_\r", "'s", " the", "<|endoftext|>", "  ", "!", " ré"]
    for _ in range(5000):
        text = "".join(_random.choice(pieces, _random.integers(0, 12)))
        assert encoder.encode(text) == encoder.whole(text), repr(text)


def test_packing_places_every_piece_once_and_leaves_little_room(spark, docs, encoder):
    rows = packing.pack_pieces(packing.token_pieces(docs)).toPandas()
    for doc_id, own in rows.sort_values("piece").groupby("doc_id"):
        ids = encoder.whole(TEXTS[doc_id] or "") + END_ID.to_bytes(4, "little")
        assert own["length"].sum() == len(ids) // 4 and (own["length"][1:] == 1024).all()
        for start, length, found in zip(own["start"], own["length"], own["ids_crc32"], strict=True):
            assert found == zlib.crc32(ids[4 * start:4 * (start + length)])
    placed = rows.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (placed["length"].cumsum() - rows["length"] == rows["offset"]).all() and placed["length"].sum().max() <= 1024
    assert placed.ngroups <= rows["length"].sum() / 1024 * 1.1 + 1
    assert packing.pack_pieces(packing.token_pieces(docs.limit(0))).count() == 0


def test_pieces_are_ranked_apart_from_cutting_them(docs):
    # Python steps in a row would double the Python processes of every task.
    assert "MapInArrow" not in packing.token_pieces(docs)._jdf.queryExecution().executedPlan().toString()


def least_sequences(counts: dict[int, int], capacity: int) -> int:
    """A number of sequences that no packing can go below.

    Pieces over half a sequence never share one.  For any ``k``, pieces of at
    least ``k`` only find room beside those of up to ``capacity - k``.
    """
    def least(k: int) -> int:
        large = sum(n for length, n in counts.items() if 2 * length > capacity)
        room = sum(n * (capacity - length) for length, n in counts.items() if capacity < 2 * length <= 2 * (capacity - k))
        rest = sum(n * length for length, n in counts.items() if k <= length and 2 * length <= capacity)
        return large + max(0, -(-(rest - room) // capacity))

    return max(map(least, range(capacity // 2 + 1)))


def test_rounded_patterns_hold_each_length_as_often_as_asked():
    counts = {int(length): int(n) for length, n in zip(_random.permutation(100)[:30] + 1, _random.integers(1, 50, 30), strict=True)}
    patterns = packing.round_patterns(packing.solve_patterns(counts, 100), counts, 100)
    held = Counter()
    for pattern, times in patterns:
        assert sum(length * n for length, n in pattern) <= 100
        for length, n in pattern:
            held[length] += n * times
    assert held == Counter(counts)
    assert sum(times for _, times in patterns) <= 1.05 * least_sequences(counts, 100) + 1


def test_token_words_round_trip():
    for ids in ([], [0], [1] * 130, [2 ** 31, 5, 2 ** 32 - 1, 70000] * 9, _random.integers(0, 60000, 5000)):
        packed, escapes = token_files.encode_ids(np.array(ids, np.uint32))
        assert token_files.decode_ids(packed, escapes, len(ids)).tolist() == [int(x) for x in ids]


def test_token_files_round_trip(spark, docs, encoder, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "ids"))
    rows = {r["doc_id"]: r for r in token_files.token_file_index(spark, str(tmp_path / "ids")).collect()}
    start = 0
    for doc_id, text in enumerate(TEXTS):
        ids = encoder.whole(text or "") + END_ID.to_bytes(4, "little")
        assert (rows[doc_id]["start"], rows[doc_id]["n_tokens"], rows[doc_id]["ids_crc32"]) == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4


def test_archive_gives_every_record_back(spark, tmp_path):
    long = "é\r\n\r\nWARC/1.1\r\n" * 200
    pages = [(1, "http://a/\r\nX: y", long), (2, None, long), (3, "http://b/", "short"), (4, "http://c/", "short"), (5, "u", None), (9, "u", "")]
    warc.write_archive(frame(spark, pages, f"page_id long, url string, html string, {CLASHING}"), str(tmp_path / "a"))
    rows = {r["page_id"]: r for r in warc.read_archive(spark, str(tmp_path / "a")).collect()}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        data, row = (html or "").encode(), rows[page_id]
        assert bytes(row["payload"]) == data and row["payload_digest"] == hashlib.sha1(data).hexdigest()
        assert (row["record_type"], row["refers_to"]) == (("revisit", 2) if page_id == 1 else ("response", None))
        # A date is mandatory in every record, and revisits name their profile.
        fields = dict(line.split(": ", 1) for line in row["header"].strip().split("\r\n")[1:])
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"]) and ("WARC-Profile" in fields) == (page_id == 1)


def test_archive_takes_less_room_than_its_payloads(spark, tmp_path):
    html = "<p>a line of a page</p>\n" * 2000
    warc.write_archive(spark.createDataFrame([(1, "u", html)], "page_id long, url string, html string"), str(tmp_path / "a"))
    assert sum(file.stat().st_size for file in (tmp_path / "a" / "payloads").glob("part-*")) < len(html) / 4
    assert bytes(warc.read_archive(spark, str(tmp_path / "a")).first()["payload"]) == html.encode()


def test_groups_are_the_texts_with_similar_shingles(docs, odd_ids):
    rows = {r["doc_id"]: r for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert len(rows) == len(TEXTS)
    assert rows[5]["class_id"] == 2 and rows[6]["class_id"] == 3 and rows[9]["class_id"] == 8
    alone = [i for i in rows if i not in (5, 6, 9)]
    assert all(rows[i]["class_id"] == i and rows[i]["kept"] for i in alone)
    left = near_duplicates.drop_near_duplicates(odd_ids)
    assert left.columns == odd_ids.columns
    assert Counter((r["doc_id"], r["text"]) for r in left.collect()) == Counter(
        [(1, PROSE[2]), (2, PROSE[3]), (2, PROSE[4]), (None, None)])
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def edited_copies(text: str, copies: int, edits: int) -> list[str]:
    """Copies of ``text``, each with its own made-up words at places far enough apart to change five shingles each."""
    out = []
    for copy in range(copies):
        own = text.split()
        for k, at in enumerate(_random.choice(len(own) // 10 - 1, edits, replace=False)):
            own[10 * at + 5 + int(_random.integers(0, 5))] = f"edit{copy}x{k}"
        out.append(" ".join(own))
    return out


def test_copies_unlike_each_other_meet_through_their_original(spark):
    copies = edited_copies(PROSE[3], 100, 5)  # 0.84 to the original, about 0.73 to each other
    others = [f"other{i} " * 3 + " ".join(f"w{i}x{j}" for j in range(40)) for i in range(300)]
    rows = near_duplicates.near_duplicate_classes(frame(spark, list(enumerate([*copies, PROSE[3], *others])))).collect()
    assert {r["class_id"] for r in rows if r["doc_id"] <= 100} == {0}
    assert all(r["class_id"] == r["doc_id"] for r in rows if r["doc_id"] > 100)


def test_texts_unlike_the_middle_of_their_band_are_compared_with_the_others():
    words = [f"w{i}" for i in range(100)]
    chain = [" ".join(words[k:k + 60]) for k in (0, 5, 10, 15)]  # each like the next one only
    weights = np.ones(1 << near_duplicates.BIN_BITS, np.float32)
    links = near_duplicates.joining_links(pa.array([*chain, "some other words that stand alone"]), np.array([0, 0, 2, 3, 4]),
                                          np.array([False, False, True, True, True]), weights)
    assert sorted(map(sorted, links)) == [[1, 2], [2, 3]]


def test_copies_in_a_third_of_all_rows_are_near(spark):
    # A pair at 0.86, whose shared shingles are common and whose edits are rare.
    copies = edited_copies(PROSE[3], 60, 2)
    others = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(120)]
    rows = near_duplicates.near_duplicate_classes(frame(spark, list(enumerate([*copies, *others])))).collect()
    assert {r["class_id"] for r in rows if r["doc_id"] < 60} == {0}


def test_near_copies_of_rows_without_an_id_are_found(spark):
    rows = [(None, PROSE[3]), (4, PROSE[3] + " and more"), (None, PROSE[4]), (5, PROSE[4] + " and more")]
    found = near_duplicates.near_duplicate_classes(frame(spark, rows)).collect()
    assert sorted((r["class_id"], r["kept"]) for r in found) == [(4, False), (4, True), (5, False), (5, True)]


def test_license_places(docs):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    rows = {r["doc_id"]: r for r in licenses.scan_licenses(docs).collect()}
    for doc_id, text in enumerate(TEXTS):
        own = words(text)
        places = {(label, i) for phrase, label in phrases.items() for i in range(len(own))
                  if own[i:i + len(phrase.split())] == phrase.split()}
        assert rows[doc_id]["n_words"] == len(own)
        assert {(m["label"], m["begin"]) for m in rows[doc_id]["matches"] if m["label"] in licenses.BASE_LABELS} == places
    assert {m["label"] for m in rows[17]["matches"]} == {"gpl", "gpl-3.0"}


def test_languages_of_held_out_and_mixed_texts(spark):
    make = lambda parts, n: " ".join("".join(_random.choice(parts, 3)) for _ in range(n))
    kinds = {"aa": ["ka", "to", "mi"], "bb": ["ré", "lu", "ñe"], "cc": ["sch", "üb", "erg"]}
    labelled = spark.createDataFrame([(make(p, 50), lang) for lang, p in kinds.items() for _ in range(20)] + [(None, "aa"), ("x", None)],
                                     "text string, lang string")
    model = language.learn_languages(labelled)
    asked = [*((make(p, 30), lang) for lang, p in kinds.items()), (None, "und"), ("", "und"), ("12 — !", "und"),
             (make(kinds["aa"], 60) + " " + make(kinds["bb"], 30), "aa")]
    found = language.identify_languages(frame(spark, list(enumerate(x for x, _ in asked))), *model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == [lang for _, lang in asked]
    assert found[-1]["languages"] == "aa,bb" and abs(found[-1]["score"] - 2 / 3) < 0.05
    nothing = language.learn_languages(labelled.limit(0))
    assert {r["lang_pred"] for r in language.identify_languages(frame(spark, [(1, "abc")]), *nothing).collect()} == {"und"}


def test_nearest_rows_equal_brute_force_with_ties(spark):
    vectors = _random.integers(-9, 9, (300, 6))
    vectors[100:160] = vectors[7]  # one vector that many rows share
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, [1] * 6), (900, None)]
    from pyspark.sql import functions as F
    found = nearest.nearest_rows(frame(spark, rows, f"vec_id long, vector array<long>, {CLASHING}"), F.col("vec_id") % 10 == 0, 5)
    want = []
    for q in range(0, 300, 10):
        score = vectors @ vectors[q]
        want += [(q, k + 1, int(i), int(score[i])) for k, i in enumerate([i for i in np.lexsort((np.arange(300), -score)) if i != q][:5])]
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)


def test_benchmark_windows(spark, docs):
    items = [(1, " ".join(PROSE[3].split()[50:75])), (2, "One two three"), (3, None), (4, "..."), (5, " ".join(PROSE[4].split()[-10:])), (2, "one")]
    windows = {}
    for item_id, text in items:
        own = words(text)
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            windows.setdefault(tuple(own[i:i + size]), set()).add(str(item_id))
    benchmark = frame(spark, items, f"item_id long, text string, {CLASHING}")
    rows = decontamination.contaminated_words(docs, benchmark).withColumn("n_hit", decontamination.covered("hits")).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        own, hit, found = words(TEXTS[row["doc_id"]]), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if ids := windows.get(tuple(own[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= ids
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (len(own), len(hit), sorted(found))
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(TEXTS)


def test_repeats_equal_brute_force(docs, odd_ids):
    seen, want = set(), {}
    for doc_id, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = True
            seen.add(data[i:i + 100])
        want[doc_id] = (np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()))
    rows = repeats.remove_repeats(docs.withColumnRenamed("kept", "given")).collect()
    assert {r["doc_id"]: (bytes(r["kept"]), r["n_removed"]) for r in rows} == want
    odd = repeats.remove_repeats(odd_ids).collect()
    assert len(odd) == 6 and sum(r["n_removed"] > 0 for r in odd) == 2
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_runs_around_a_common_phrase_are_spread_over_groups(spark, monkeypatch):
    limit, groups, settle = 3000, [], repeats.settle_differing

    def watched(texts):
        groups.extend(r["sum(n)"] for r in texts.selectExpr("anchor", "length(bytes) n").groupBy("anchor").sum("n").collect())
        return settle(texts)

    monkeypatch.setattr(repeats, "MERGED_BYTES", limit)
    monkeypatch.setattr(repeats, "settle_differing", watched)
    letters = lambda n: "".join(_random.choice(list("abcdefgh"), n))
    phrase, heads, tails = letters(70), [letters(90) for _ in range(6)], [letters(90) for _ in range(6)]
    texts = [(letters(90) if i % 3 else heads[i % 6]) + phrase + (letters(90) if i % 4 else tails[i % 5]) for i in range(80)]
    seen, want = set(), {}
    for doc_id, text in enumerate(texts):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 99):
            if text[i:i + 100] in seen:
                gone[i:i + 100] = True
            seen.add(text[i:i + 100])
        want[doc_id] = int(gone.sum())
    found = {r["doc_id"]: r["n_removed"] for r in repeats.remove_repeats(frame(spark, list(enumerate(texts)))).collect()}
    assert found == want and any(want.values())
    assert max(groups, default=0) <= limit


def test_url_rules(spark):
    urls = ["http://WWW.Example.com/en/a?b", "http://example.com/en", "http://a.example.com/en/", "x://net/es/#", "http://com", "com/", None,
            "http://xcom/", "a://b://net/fr/", "http://É.com/x"]
    pages = frame(spark, list(enumerate(urls)), f"page_id long, url string, {CLASHING}")
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules).collect()}
    assert found == {
        0: ("www.example.com", "/en/a", "www.example.com/en/", "allow"), 1: ("example.com", "/en", "com/", "allow"),
        2: ("a.example.com", "/en/", "example.com/en/", "block"), 3: ("net", "/es/", "net/es/", "block"), 4: ("com", "", None, "allow"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("xcom", "/", None, "allow"), 8: ("b:", "//net/fr/", None, "allow"),
        9: ("É.com", "/x", "com/", "allow")}
