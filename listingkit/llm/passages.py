"""Passages that occur in more than one place, wherever they start and end.

A passage repeats if a window of ``WINDOW`` words does.  Of each window, the
run of ``ANCHOR`` words with the lowest hash is its anchor.  Equal windows have
equal anchors, and neighbouring windows mostly share one, so anchors are few.
Windows are compared only where their anchor occurs more than once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingkit.llm.common import join_groups, stored
from listingkit.llm.simhash import whole_groups
from listingkit.session import ship_package

WINDOW = 50
ANCHOR = 25
#: Runs of ``ANCHOR`` words in a window.
RUNS = WINDOW - ANCHOR + 1
#: Odd factors of the rolling hashes: of characters and anchors, and two of windows.
BASE, HIGH, LOW = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93
#: Thai to Burmese, Khmer, kana, and Chinese characters: scripts without spaces between words.
SPACELESS = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0x20000, 0x3FFFF)]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A 64-bit hash of ``values`` from each start to its end, whatever its place."""
    powers = lambda x: np.cumprod(np.append(np.uint64(1), np.full(len(values) - 1, x, np.uint64)), dtype=np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(values * powers(base), dtype=np.uint64))
    found = (sums[ends] - sums[starts]) * powers(pow(base, -1, 1 << 64))[starts]
    for _ in range(2):
        found = (found ^ (found >> np.uint64(32))) * np.uint64(BASE)
    return found ^ (found >> np.uint64(29))


def words_of(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word, without regard to letter case.

    Words end at ASCII blanks.  In scripts without spaces each character
    counts as a word.
    """
    # The one letter whose lower case is longer would move all offsets after it.
    codes = np.frombuffer(text.replace("İ", "i").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    blank = (codes == 32) | (codes - np.uint32(9) <= 4)
    alone = np.zeros(len(codes), bool)
    if len(codes) and codes.max() >= SPACELESS[0][0]:
        for first, last in SPACELESS:
            alone |= (codes >= first) & (codes <= last)
    edge = blank | alone
    starts = np.flatnonzero(~blank & (alone | np.append(True, edge[:-1])))
    ends = np.flatnonzero(~blank & (alone | np.append(edge[1:], True))) + 1
    if not len(starts):
        return starts, starts, starts.astype(np.uint64)
    return starts, ends, run_hashes(codes.astype(np.uint64), starts, ends, BASE)


def window_anchors(words: np.ndarray) -> np.ndarray:
    """The anchor of each window of a text with ``WINDOW`` words or more."""
    at = np.arange(len(words) - ANCHOR + 1)
    low, size = run_hashes(words, at, at + ANCHOR, BASE), 1
    while size < RUNS:
        step = min(size, RUNS - size)
        low = np.minimum(low[:-step], low[step:])
        size += step
    return low.view(np.int64)


def anchors(docs: DataFrame) -> DataFrame:
    """``doc_id, anchor`` for each place that is the anchor of windows."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = words_of(text.as_py())[2]
                if len(words) < WINDOW:
                    continue
                low = window_anchors(words)
                first = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
                # One place serves up to RUNS windows in a row; more of them have equal anchors in several places.
                places = -(-np.diff(np.append(first, len(low))) // RUNS)
                found.append(np.repeat(low[first], places))
                ids.append(np.full(len(found[-1]), doc_id))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(found))], ["doc_id", "anchor"])

    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, anchor long")


def windows(docs: DataFrame) -> DataFrame:
    """The windows of ``doc_id, text, anchors, removed`` that have one of the anchors.

    Windows that lie in ``removed`` spans as a whole are left out.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, known, removed in zip(batch["doc_id"].to_pylist(), batch["text"], batch["anchors"], batch["removed"]):
                starts, ends, words = words_of(text.as_py())
                if len(words) < WINDOW:
                    continue
                stays = np.ones(len(words), np.int64)
                for span in removed.as_py() or ():
                    stays[np.searchsorted(starts, span["start"]):np.searchsorted(starts, span["end"])] = 0
                left = np.append(0, np.cumsum(stays))
                chosen = np.isin(window_anchors(words), known.values.to_numpy()) & (left[WINDOW:] > left[:-WINDOW])
                at = np.flatnonzero(chosen)
                if len(at):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), doc_id)), pa.array(at.astype(np.int32)), pa.array(starts[at].astype(np.int32)), pa.array(ends[at + WINDOW - 1].astype(np.int32)),
                         *[pa.array(run_hashes(words, at, at + WINDOW, base).view(np.int64)) for base in (HIGH, LOW)]],
                        ["doc_id", "place", "start", "end", "high", "low"])

    return docs.select("doc_id", "text", "anchors", "removed").mapInArrow(work, "doc_id long, place int, start int, end int, high long, low long")


def joined_windows(found: DataFrame) -> DataFrame:
    """One span for each run of windows that repeats one run of the kept place."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, place, start, end, kept_doc_id, kept_place, kept_start in whole_groups(batches):
            goes_on = (np.diff(doc_id) == 0) & (np.diff(place) <= 1) & (np.diff(kept_doc_id) == 0) & (np.diff(kept_place - place) == 0)
            first, last = np.flatnonzero(np.append(True, ~goes_on)), np.flatnonzero(np.append(~goes_on, True))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (doc_id[first], start[first], end[last], kept_doc_id[first], kept_start[first])],
                                             ["doc_id", "start", "end", "kept_doc_id", "kept_start"])

    columns = ["doc_id", "place", "start", "end", "kept_doc_id", "kept_place", "kept_start"]
    return found.select(*columns).repartition("doc_id").sortWithinPartitions("doc_id", "place").mapInArrow(
        work, "doc_id long, start int, end int, kept_doc_id long, kept_start int")


def repeated_passages(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``doc_id, start, end, kept_doc_id, kept_start`` of each passage to remove.

    ``removed`` has the spans (``doc_id, removed``) that go anyway.  The
    earliest place of a window, by doc_id and then by offset, stays, and so do
    windows of the same document that overlap it.  Spans may overlap.
    """
    ship_package(docs.sparkSession)
    held = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    places = stored(anchors(held), "anchors")
    repeated = stored(places.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "common-anchors")
    known = stored(join_groups(places, repeated, ["anchor"]).groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")), "repeated-anchors")
    units = stored(windows(held.join(known.join(removed, "doc_id", "left"), "doc_id")), "windows")
    first = units.groupBy("high", "low").agg(F.min(F.struct("doc_id", "place", "start")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    found = join_groups(units, stored(first, "repeated-windows"), ["high", "low"]).select(
        *units.columns, F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.place").alias("kept_place"), F.col("kept.start").alias("kept_start"))
    return joined_windows(found.where((F.col("doc_id") != F.col("kept_doc_id")) | (F.col("place") >= F.col("kept_place") + WINDOW)))
