"""The best documents for each of many queries, in one pass over the documents.

The search is reversed: the index is over the terms of the queries, which are
few, and the documents are streamed through it.  Each task keeps the best
documents of each query in a bounded list; the lists are merged at the end.
Queries whose index would be too large to send to every task are dealt into
blocks, each with passes of its own.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingkit.llm.common import spaced_terms, stored
from listingkit.llm.topk import BestRows, merge_best
from listingkit.session import ship_package

#: Terms of queries in an index that is sent to the tasks.
INDEX_SIZE = 200_000
#: Scores, or parts of scores, held at a time.
CHUNK = 1 << 21
#: Every byte that ends a term becomes a blank, and A-Z become a-z.
PLAIN = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def query_terms(queries: DataFrame) -> DataFrame:
    """``item_id, term, n``: how often a query has a term.

    Equal rows count once; different texts of one item_id make one query.
    """
    terms = queries.select("item_id", "text").distinct().select("item_id", F.explode(spaced_terms(F.col("text"))).alias("term"))
    return terms.where("term != ''").groupBy("item_id", "term").agg(F.count("*").alias("n"))


def term_counts(docs: DataFrame, terms: list[str]) -> DataFrame:
    """Per document: its length in terms, and how often it has each of ``terms``.

    Returns ``doc_id, length, terms, counts``; a term is given by its place in the list.
    """
    place = {term.encode("utf-8", "surrogatepass"): i for i, term in enumerate(terms)}

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ends, found, counts = [], [0], [], []
            for text in batch["text"]:
                has = Counter((text.as_py() or b"").translate(PLAIN).split())
                lengths.append(has.total())
                for term in has.keys() & place.keys():
                    found.append(place[term])
                    counts.append(has[term])
                ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int64())) for values in (found, counts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lengths, pa.int64()), *lists], ["doc_id", "length", "terms", "counts"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(work, "doc_id long, length long, terms array<long>, counts array<long>")


class QueryIndex:
    """For each term the queries that have it, with their weights."""

    def __init__(self, query: np.ndarray, term: np.ndarray, n: np.ndarray, weight: np.ndarray) -> None:
        order = np.argsort(term, kind="stable")
        self.query, self.weight = query[order], (n * weight[term])[order]
        self.ends = np.cumsum(np.bincount(term, minlength=len(weight)))
        self.size = np.diff(self.ends, prepend=0)
        self.queries = int(query.max()) + 1

    def scores(self, doc: np.ndarray, term: np.ndarray, worth: np.ndarray, docs: int) -> np.ndarray:
        """Scores of ``docs`` documents by query, from what each of their terms is worth."""
        size = self.size[term]
        entry = np.repeat(self.ends[term] - np.cumsum(size), size) + np.arange(size.sum())
        total = np.zeros(docs * self.queries, np.int64)
        np.add.at(total, np.repeat(doc, size) * self.queries + self.query[entry], np.repeat(worth, size) * self.weight[entry])
        return total.reshape(docs, self.queries)


def parts(size: np.ndarray, rows: int) -> Iterator[tuple[int, int]]:
    """Consecutive documents, ``rows`` at most, whose sizes add up to ``CHUNK`` or that stand alone."""
    start, ends = 0, np.cumsum(size)
    while start < len(size):
        before = ends[start - 1] if start else 0
        end = min(start + rows, max(start + 1, int(np.searchsorted(ends, before + CHUNK, "right"))))
        yield start, end
        start = end


def best_documents(counted: DataFrame, index: QueryIndex, documents: int, length: int, k: int) -> DataFrame:
    """``query, rank, row, score``: the ``k`` best documents of each query, ``row`` being the doc_id."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestRows(index.queries, k)
        for batch in batches:
            ids, lengths = (batch[c].to_numpy(zero_copy_only=False) for c in ("doc_id", "length"))
            ends = np.append(0, np.cumsum(batch["terms"].value_lengths().to_numpy(zero_copy_only=False)))
            terms, counts = (batch[c].flatten().to_numpy() for c in ("terms", "counts"))
            damping = 8 * (100 - 75 + 75 * lengths * documents // length)
            added = np.append(0, np.cumsum(index.size[terms]))[ends]
            for a, b in parts(np.diff(added), max(1, CHUNK // index.queries)):
                part = slice(ends[a], ends[b])
                doc = np.repeat(np.arange(b - a), np.diff(ends[a:b + 1]))
                worth = 1_000_000_000 * counts[part] // (1000 * counts[part] + damping[a:b][doc])
                scores = index.scores(doc, terms[part], worth, b - a)
                at, query = np.nonzero((scores > 0) & (scores >= best.least))
                if len(at):
                    best.offer(query, scores[at, query], ids[a:b][at])
        task = np.full(len(best.row), TaskContext.get().partitionId())
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (best.group, best.score, best.row, task)], ["query", "score", "row", "task"])

    lists = counted.where("doc_id is not null and size(terms) > 0").mapInArrow(work, "query long, score long, row long, task long")
    return merge_best(lists, ["query"], k)


def best_matches(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for each query.

    ``docs`` has ``doc_id, text`` and ``queries`` has ``item_id, text``.  The
    score is a BM25 in whole numbers, so it is the same on every machine:
    rare terms weigh more, repeats of a term add less and less, and terms of
    long documents count less.  Only documents with a score above 0 are
    returned; equal scores go by ascending doc_id.

    NULL and empty texts have no terms.  Rows repeated under one doc_id are
    ranked one by one; rows without a doc_id count in the statistics but are
    not returned.  A query without terms has no rows.
    """
    ship_package(docs.sparkSession)
    asked = stored(query_terms(queries), "query-terms")
    blocks = math.ceil(asked.count() / INDEX_SIZE)
    found = []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not len(rows):
            continue
        item_ids = rows["item_id"].combine_chunks().dictionary_encode("encode")
        terms, term = np.unique(rows["term"].to_numpy().astype(str), return_inverse=True)

        counted = stored(term_counts(docs, terms.tolist()), "term-counts")
        documents, length = counted.where("length > 0").agg(F.count("*"), F.sum("length")).first()
        if not documents:
            continue
        having = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
        frequency = np.zeros(len(terms), np.int64)
        frequency[having["term"]] = having["count"]
        weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * f + 1))) for f in frequency.tolist()])

        index = QueryIndex(item_ids.indices.to_numpy().astype(np.int64), term, rows["n"].to_numpy(), weight)
        best = best_documents(counted, index, documents, length, k)
        ids = docs.sparkSession.createDataFrame(list(enumerate(item_ids.dictionary.to_pylist())), "query long, item_id long")
        found.append(best.join(ids, "query").select("item_id", F.col("rank").cast("int").alias("rank"), F.col("row").alias("doc_id"), "score"))
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, found)
