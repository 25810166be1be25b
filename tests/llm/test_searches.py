"""Searches of test items and anchors against plain Python, on small rows with odd ones."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from listingkit.llm import hard_negatives, phrase_index, reverse_search
from listingkit.llm.topk import BestRows

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, item_id string, term string, doc string"
ITEMS = "item_id long, text string, words string"


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(ASCII_LOWER))


def sample() -> tuple[list[tuple], list[tuple]]:
    """Documents that hold whole items, parts of them and none, with few different words so that chance matches occur."""
    rng = np.random.default_rng(11)
    prose = lambda n, kinds=40: " ".join(f"w{i}" for i in rng.zipf(1.3, n) % kinds)
    items = [(i, prose(int(n)), "x") for i, n in enumerate(rng.integers(1, 40, 20))]
    items += [(20, None, "x"), (21, "", "x"), (22, "!!", "x"), (23, items[3][1], "x"), (None, prose(12, 900), "x"), items[5], (24, "same " * 14, "x")]
    docs = [(i, prose(60), "x", "y", "z") for i in range(60)]
    for i, (_, text, _) in enumerate(items):
        words = (text or "").split()
        docs.append((100 + i, f". {prose(5)}, {(text or '').upper()}; {prose(5)}", "x", "y", "z"))
        docs.append((200 + i, " ".join(words[:len(words) * 2 // 3]) + " other " + prose(3), "x", "y", "z"))
    docs += [(300, None, None, None, None), (301, "", "x", "y", "z"), (302, "É É same é " * 3, "x", "y", "z"), (303, "same " * 40000, "x", "y", "z"),
             (304, docs[70][1], "x", "y", "z"), docs[70], (None, docs[71][1], "x", "y", "z")]
    return docs, items


def hits(text: str | None, items: list[tuple], length: int) -> tuple[int, int, list[str]]:
    words = terms(text)
    hit, found = set(), set()
    for item_id, item, _ in items:
        sought = terms(item)
        for start in range(max(1, len(sought) - length + 1) if sought else 0):
            window = sought[start:start + length]
            for at in range(len(words) - len(window) + 1):
                if words[at] == window[0] and words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(item_id)
    return len(words), len(hit), sorted(str(i) for i in found if i is not None)


def test_benchmark_hits_equal_a_plain_search(spark):
    docs, items = sample()
    found = phrase_index.benchmark_hits(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), 6, 5).collect()
    key = lambda row: (str(row[0]), *row[1:])
    expected = [(doc[0], *hits(doc[1], items, 6)) for doc in docs]
    assert sorted([tuple(r)[:4] for r in found], key=key) == sorted(expected, key=key)
    assert all(set(r["items"]) <= set(r.near_items) for r in found)


def test_near_matches_allow_a_changed_word(spark):
    item = "one rare two common three words four here five then six last"
    docs = [(1, "x " + item), (2, "x " + item.replace("four", "4")), (3, "four four four common words here then last one two")]
    found = phrase_index.benchmark_hits(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert {r.doc_id: (r.n_hit, r["items"], r.near_items) for r in found.collect()} == {1: (12, ["7"], ["7"]), 2: (0, [], ["7"]), 3: (0, [], [])}


@pytest.mark.parametrize("index_size", [reverse_search.INDEX_SIZE, 60])
def test_best_matches_equal_a_plain_ranking(spark, monkeypatch, index_size):
    monkeypatch.setattr(reverse_search, "INDEX_SIZE", index_size)
    docs, items = sample()
    counts = [(doc[0], Counter(terms(doc[1]))) for doc in docs if terms(doc[1])]
    n_docs, length = len(counts), sum(c.total() for _, c in counts)
    having = Counter(term for _, c in counts for term in c)
    weight = lambda term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[term] + 1)))
    expected = []
    for item_id, text, _ in set(items):
        scores = []
        for doc_id, c in counts:
            damping = 8 * (25 + 75 * c.total() * n_docs // length)
            score = sum(n * weight(t) * (1_000_000_000 * c[t] // (1000 * c[t] + damping)) for t, n in Counter(terms(text)).items() if c[t])
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        expected += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:4], 1)]
    found = reverse_search.best_matches(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), 4)
    key = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected, key=key)


def test_best_rows_stay_bounded():
    rng = np.random.default_rng(2)
    group, score, row = rng.integers(0, 5, 3000), rng.integers(0, 40, 3000), rng.permutation(3000)
    best = BestRows(6, 7)
    for part in np.array_split(np.arange(3000), 17):
        best.offer(group[part], score[part], row[part])
    expected = {(g, s, r) for i in range(5) for g, s, r in sorted(zip(group, score, row), key=lambda x: (x[0] != i, -x[1], x[2]))[:7]}
    assert set(zip(best.group, best.score, best.row)) == expected
    assert best.least[5] == np.iinfo(np.int64).min


def test_hard_negatives_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    rows = [(i, int(i % 3), v) for i, v in enumerate((rng.standard_normal(8) + 1).round(1).astype("float32").tolist() for _ in range(240))]
    rows += [(500 + i, int(i % 2), rows[i % 4][2]) for i in range(40)]  # many ties
    odd = [(600, None, [1.0] * 8), (None, 1, [1.0] * 8), (601, 1, None), (602, 1, [float("nan")] * 8), (603, 1, [None] * 8), (604, 1, [1e30] * 8), (605, 1, []), (610, 2, [9.0] * 3)]
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows]
    expected = []
    for anchor, label, vector in whole:
        if anchor % 10 == 0:
            scored = sorted((-sum(map(int.__mul__, vector, v)), i, other == label) for i, other, v in whole if i != anchor)
            for positive, i, _ in [s for s in scored if s[2]][:5]:
                close = [s for s in scored if not s[2] and 80 * -positive <= 100 * -s[0] <= 100 * -positive][:5]
                expected += [(anchor, i, rank, j, -positive, -score) for rank, (score, j, _) in enumerate(close, 1)]
    table = spark.createDataFrame([(*row, 1) for row in rows + odd], "vec_id long, label int, embedding array<float>, score int").repartition(7)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert len(expected) > 100 and sorted(map(tuple, found.collect())) == sorted(expected)


def test_large_components_are_scored_exactly():
    a = np.array([[2.0 ** 26 - 1] * 4])
    assert hard_negatives.products(a, a).tolist() == [[4 * (2 ** 26 - 1) ** 2]]


def test_searches_of_empty_tables(spark):
    docs, items = sample()
    docs, items = spark.createDataFrame(docs[:3], DOCS), spark.createDataFrame(items[:3], ITEMS)
    vectors = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert phrase_index.benchmark_hits(docs.limit(0), items).count() == 0
    assert [r.n_hit for r in phrase_index.benchmark_hits(docs, items.limit(0)).collect()] == [0, 0, 0]
    assert reverse_search.best_matches(docs.limit(0), items).count() == 0
    assert reverse_search.best_matches(docs, items.limit(0)).count() == 0
    assert hard_negatives.hard_negatives(vectors, F.col("vec_id") == 1).count() == 0
