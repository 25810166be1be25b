"""What the corpus jobs return, against plain Python over whole small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

import corpus_pipeline
from listingkit.llm import jobs
from tests.conftest import data_dir
from tests.llm.test_searches import terms

FOLDER = "odd"
WORD = re.compile(r"[^ \t-\r]+")


@pytest.fixture(scope="module")
def tables(spark):
    read = lambda name: spark.read.parquet(os.path.join(data_dir(FOLDER), f"{name}.parquet")).collect()
    return {name: read(name) for name in ("documents", "benchmark", "embeddings", "pages")}


def run(spark, job, key="doc_id"):
    rows = job(spark, data_dir(FOLDER)).collect()
    found = {row[key]: row for row in rows}
    assert len(found) == len(rows)
    return found


def test_quality_verdicts(spark, tables):
    found = run(spark, jobs.quality_verdicts)
    for doc in tables["documents"]:
        text = doc.text or ""
        words, lines, places = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)], defaultdict(list)
        for i in range(len(words) - 2):
            places[tuple(words[i:i + 3])].append(i)
        repeated = len({i + k for starts in places.values() if len(starts) > 1 for i in starts for k in range(3)})
        row = found[doc.doc_id]
        assert tuple(row)[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated,
                                   len(words) < 50 or 100 * repeated > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_secret_spans(spark, tables):
    found = run(spark, jobs.secret_spans)
    kinds = [("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
             ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]
    for doc in tables["documents"]:
        spans = sorted((m.start(), order, m.end(), kind) for order, (kind, pattern, group, least) in enumerate(kinds)
                       for m in pattern.finditer(doc.text or "") if len(m[group]) >= least)
        row, counts = found[doc.doc_id], Counter(s[3] for s in spans)
        listed = [f"{kind}:{start}:{end}" for start, _, end, kind in spans]
        assert tuple(row)[1:5] == (counts["assign"], counts["access"], counts["hex"], hashlib.sha256(",".join(listed).encode()).hexdigest())
        assert set(listed) <= set(row.spans.split(","))


def smallest_reachable(ids, links):
    root = {i: i for i in ids}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in links:
        a, b = top(a), top(b)
        root[max(a, b)] = min(a, b)
    return {i: top(i) for i in ids}


def test_near_duplicate_documents(spark, tables):
    prints = {}
    for doc in tables["documents"]:
        words = (doc.text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = np.array([xxh64_intdigest(s, 42) for s in shingles], np.uint64)
        prints[doc.doc_id] = sum(1 << bit for bit in range(64) if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes))
    ids, values = list(prints), np.array(list(prints.values()), np.uint64)
    near = np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values) <= 4, 1))
    groups = smallest_reachable(ids, [(ids[a], ids[b]) for a, b in near])
    found = run(spark, jobs.near_duplicate_documents)
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {i: (f"{prints[i]:016x}", groups[i]) for i in ids}


def test_near_duplicate_vectors(spark, tables):
    found = run(spark, jobs.near_duplicate_vectors, "vec_id")
    usable = [r for r in tables["embeddings"] if r.label is not None and r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding) and any(r.embedding)]
    unit = np.array([r.embedding for r in usable], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r.label for r in usable])
    pairs = np.argwhere(np.triu((unit @ unit.T >= 0.98) & (labels[:, None] == labels), 1))
    links = Counter(usable[i].vec_id for pair in pairs for i in pair)
    groups = smallest_reachable([r.vec_id for r in tables["embeddings"]], [(usable[a].vec_id, usable[b].vec_id) for a, b in pairs])
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in found.items()} == {i: (links[i], groups[i], groups[i] == i) for i in groups}


def test_archived_pages(spark, tables):
    payloads = {r.page_id: (r.html or "").encode() for r in tables["pages"]}
    last = {payload: page for page, payload in sorted(payloads.items())}
    found = run(spark, jobs.archived_pages, "page_id")
    for page, payload in payloads.items():
        origin = last[payload] if len(payload) >= 1000 and last[payload] != page else None
        assert tuple(found[page]) == (page, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if origin is not None else "response", origin)


def test_source_mix(spark, tables):
    found = run(spark, jobs.source_mix)
    sizes = {d.doc_id: len(WORD.findall(d.text or "")) for d in tables["documents"]}
    totals = defaultdict(int)
    for doc in tables["documents"]:
        totals[doc.source] += sizes[doc.doc_id]
    order = sorted(totals, key=lambda s: (s is None, s))
    weight, target, left = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, {}, 1.5 * sum(totals.values())
    while True:  # share anew whatever is above twice a source's size
        free = [s for s in order if s not in target]
        rate = left / max(1, sum(weight[s] for s in free))
        full = [s for s in free if weight[s] * rate > 2 * totals[s]]
        if not full:
            target |= {s: weight[s] * rate for s in free}
            break
        target |= {s: 2.0 * totals[s] for s in full}
        left -= sum(2 * totals[s] for s in full)
    for doc in tables["documents"]:
        row = found[doc.doc_id]
        assert (row.size, row.source_size) == (sizes[doc.doc_id], totals[doc.source]) and row.target == pytest.approx(target[doc.source])
        assert row.taken <= 2 * row.size


def test_toxicity_scores(spark, tables):
    found = run(spark, jobs.toxicity_scores)
    for doc in tables["documents"]:
        row = found[doc.doc_id]
        assert row.held_out == (zlib.crc32(str(doc.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)


def test_benchmark_contamination(spark, tables):
    found = run(spark, jobs.benchmark_contamination)
    windows = defaultdict(set)
    for item in tables["benchmark"]:
        words = terms(item.text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i:i + 10])].add(item.item_id)
    contaminated = 0
    for doc in tables["documents"]:
        words, hit, items = terms(doc.text), set(), set()
        for size in {len(window) for window in windows}:
            for i in range(len(words) - size + 1):
                if held := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    items |= held
        listed = ",".join(sorted(map(str, items)))
        assert tuple(found[doc.doc_id])[1:6] == (len(words), len(hit), len(items), hashlib.sha256(listed.encode()).hexdigest(), bool(hit))
        contaminated += bool(hit)
    assert contaminated


def test_pipeline_stages_keep_the_columns_and_take_effect(spark):
    folder = data_dir(FOLDER)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts, columns = [docs.count()], docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        counts.append(docs.count())
        assert docs.columns == columns or name == "sentence_pieces"
        if name == "near_duplicates":
            assert docs.select("doc_id").distinct().count() == counts[-1]
    judged, single, masked, mixed, encoded = counts[1:]
    assert counts[0] > judged > single == masked > 0 and mixed > masked and encoded == mixed
    assert docs.where("not restored").count() == 0
