"""Near-duplicate documents by SimHash and multi-index hashing.

A fingerprint is cut into segments.  If two fingerprints differ in few bits,
at least one segment differs in even fewer, so each fingerprint looks up the
small Hamming ball around each of its segments in a table of segments and
compares whole fingerprints only with what it finds there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from listingkit.llm.common import stored
from listingkit.llm.graph import components, star_forest
from listingkit.session import ship_package

SEED = 42
SEGMENTS = 3
#: Shingles hashed, and fingerprint pairs compared, at a time.
CHUNK = 1 << 17
PAIRS = 1 << 21


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z count as a-z; words end at ASCII blanks.  A text with fewer words than
    a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else iter([b" ".join(words)])
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    total, counts = 0, np.zeros(64, np.int64)
    while len(part := np.fromiter(islice(hashes, CHUNK), np.uint64)):
        total += len(part)
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, fingerprint`` for each row of ``docs``."""
    ship_package(docs.sparkSession)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(text.as_py(), shingle) for text in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], found], ["doc_id", "fingerprint"])

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return narrow.mapInArrow(work, "doc_id long, fingerprint long")


def balls(bits: int) -> list[tuple[int, int, list[int]]]:
    """Start, width and ball of each segment, for links of up to ``bits`` bits.

    If every segment differed in more bits than its radius, the sum would
    exceed ``bits``.  A ball is the list of masks that flip up to radius bits.
    """
    edges = [64 * i // SEGMENTS for i in range(SEGMENTS + 1)]
    out = []
    for i, (start, end) in enumerate(zip(edges, edges[1:])):
        radius = bits // SEGMENTS - (i > bits % SEGMENTS)
        masks = [sum(1 << bit for bit in flips) for r in range(radius + 1) for flips in combinations(range(end - start), r)]
        out.append((start, end - start, masks))
    return out


def _lookups(key: Column, masks: list[int]) -> list[Column]:
    """Arrays of ``key, asks``: the segment's place in the table and its questions to it."""
    place = F.array(F.struct(key.alias("key"), F.lit(False).alias("asks")))
    asked = F.transform(F.array(*[F.lit(m).cast("long") for m in masks]), lambda m: F.struct(
        key.bitwiseXOR(m).alias("key"), F.lit(True).alias("asks")))
    return [place, asked] if masks else [place]


def linked_fingerprints(distinct: DataFrame, bits: int) -> DataFrame:
    """Links ``a, b`` that join the fingerprints within ``bits`` bits of each other.

    All such pairs are found, but only a spanning forest of them per group of
    segments leaves a task: a group of many near copies costs one link each.
    """
    ship_package(distinct.sparkSession)
    lookups = []
    for i, (start, width, masks) in enumerate(balls(bits)):
        segment = F.shiftrightunsigned("fingerprint", start).bitwiseAND(F.lit((1 << width) - 1))
        lookups += _lookups(segment.bitwiseOR(F.lit(i << 60)), masks)
    rows = distinct.select("fingerprint", F.inline(F.concat(*lookups)))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, asks, value in whole_groups(batches):
            a, b = matches(key, asks, value, bits)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return rows.repartition("key").sortWithinPartitions("key").select("key", "asks", "fingerprint").mapInArrow(work, "a long, b long")


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """The sorted columns of ``batches``, cut only where the first one changes."""
    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        now = tuple(column.to_numpy(zero_copy_only=False) for column in batch.columns)
        if not len(now[0]):
            continue
        cut = np.searchsorted(now[0], now[0][-1])
        if held and (cut or now[0][0] != held[-1][0][-1]):
            yield tuple(map(np.concatenate, zip(*held, tuple(c[:cut] for c in now))))
            held = []
        elif cut:
            yield tuple(c[:cut] for c in now)
        held.append(tuple(c[cut:] for c in now))
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def matches(key: np.ndarray, asks: np.ndarray, value: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A forest of the links between asking rows and table rows of equal key."""
    table_key, table, ask_key, ask = key[~asks], value[~asks], key[asks], value[asks]
    first = np.searchsorted(table_key, ask_key, "left")
    size = np.searchsorted(table_key, ask_key, "right") - first
    first, ask, size = first[size > 0], ask[size > 0], size[size > 0]
    a = b = np.empty(0, np.int64)
    upto = np.cumsum(size)
    begin = 0
    while begin < len(ask):
        done = upto[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(upto, done + PAIRS, "right")))
        n = size[begin:end]
        left = np.repeat(ask[begin:end], n)
        right = table[np.repeat(first[begin:end] - (upto[begin:end] - n - done), n) + np.arange(n.sum())]
        near = (left != right) & (np.bitwise_count((left ^ right).view(np.uint64)) <= bits)
        a, b = star_forest(np.concatenate([a, left[near]]), np.concatenate([b, right[near]]))
        begin = end
    return a, b


def near_duplicates(docs: DataFrame, shingle: int, bits: int) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs``.

    Fingerprints that differ in at most ``bits`` bits are linked, and
    ``component_id`` is the smallest doc_id that links reach.  Equal
    fingerprints are compared once, whatever the number of their documents.
    NULL texts count as empty.  A row without a doc_id is grouped like any
    other but can't give the group its id.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = components(linked_fingerprints(distinct, bits))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle: int, bits: int) -> DataFrame:
    """The documents that give their group its id: one of each group stays.

    Columns are those of ``docs``.  Of rows repeated under one doc_id one is
    kept; a group in which no row has a doc_id is kept whole.
    """
    grouped = stored(near_duplicates(docs, shingle, bits), "near-duplicates")
    staying = grouped.where("doc_id <=> component_id").groupBy("doc_id").agg(F.count("*").alias("n"))
    staying = stored(staying, "staying-documents")
    # The ids grow with the documents, so they are never broadcast; the texts are shuffled once.
    single = staying.where("n = 1 or doc_id is null").hint("merge")
    once = docs.join(single, docs["doc_id"].eqNullSafe(single["doc_id"]), "left_semi")
    # Stored apart, so that the usual few are broadcast and the texts stay put.
    twice = stored(staying.where("n > 1 and doc_id is not null").select("doc_id"), "repeated-documents")
    repeated = docs.join(twice, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(repeated.select(*docs.columns))
