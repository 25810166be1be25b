"""Hard negatives for contrastive training: close rows with another label.

Each anchor has positives, its nearest rows of the same label.  A positive's
negatives have to score close below it, so the ranges of scores that an
anchor's positives ask for overlap.  Their upper limits cut the scores into
slots that don't.  A row enters one slot only, each slot keeps its best rows,
and the range of a positive is served by its own slot and those below it.

Anchors are compared with all rows, in blocks that are sent to every task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingkit.llm.common import stored
from listingkit.llm.topk import BestRows, merge_best
from listingkit.session import ship_package

#: Vector components in a block of anchors, and scores held at a time.
BLOCK = 1 << 20
CHUNK = 1 << 21
#: Scaled components have to stay below this, so that sums of products fit 64 bits.
LARGEST = 1 << 26
LISTS = "group long, score long, row long, task long"


def usable(label: Column, vector: Column, scale: float) -> Column:
    fits = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < LARGEST))
    return F.coalesce(label.isNotNull() & fits, F.lit(False))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows; doubles are faster, where they are exact."""
    if a.size and b.size and np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2.0 ** 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


class Anchors:
    """Anchors of one vector length, compared with all rows of that length."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors

    def best(self, rows: DataFrame, groups: int, k: int,
             wanted: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> DataFrame:
        """The ``k`` best rows of each group, of what ``wanted`` takes from the scores.

        It gets the scores by row and anchor, whether both have one label and
        whether they are one row, and returns rows, anchors and groups.
        """
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = BestRows(groups, k)
            step = max(1, CHUNK // len(self.ids))
            for batch in batches:
                for start in range(0, len(batch), step):
                    part = batch.slice(start, step)
                    ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
                    scores = products(part["vector"].flatten().to_numpy().reshape(len(part), -1), self.vectors)
                    row, anchor, group = wanted(scores, labels[:, None] == self.labels, ids[:, None] == self.ids)
                    score = scores[row, anchor]
                    enters = score >= best.least[group]
                    if enters.any():
                        best.offer(group[enters], score[enters], ids[row[enters]])
            task = np.full(len(best.row), TaskContext.get().partitionId())
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (best.group, best.score, best.row, task)], ["group", "score", "row", "task"])

        same_length = rows.where(F.size("vector") == self.vectors.shape[1]).select("vec_id", "label", "vector")
        return merge_best(same_length.mapInArrow(work, LISTS), ["group"], k)


def negatives_of(anchors: Anchors, rows: DataFrame, positives: int, negatives: int, least: int) -> DataFrame:
    def same_label(scores, same, itself):
        row, anchor = np.nonzero(same & ~itself)
        return row, anchor, anchor

    near = stored(anchors.best(rows, len(anchors.ids), positives, same_label).withColumnsRenamed(
        {"group": "anchor", "rank": "place", "row": "positive_id", "score": "positive_score"}), "positives")
    #: The score of each positive, best first; what is missing asks for nothing.
    limits = np.full((len(anchors.ids), positives), np.iinfo(np.int64).min)
    known = near.select("anchor", "place", "positive_score").toPandas()
    limits[known["anchor"], known["place"] - 1] = known["positive_score"]

    def in_slots(scores, same, itself):
        # A row's slot is the last positive that scores at least as high.
        slot = sum((limits[:, i] >= scores).astype(np.int8) for i in range(positives)) - 1
        row, anchor = np.nonzero((slot >= 0) & ~same)
        slot, score = slot[row, anchor], scores[row, anchor]
        close = 100 * score >= least * limits[anchor, slot]
        return row[close], anchor[close], anchor[close] * positives + slot[close]

    slots = anchors.best(rows, len(anchors.ids) * positives, negatives, in_slots)
    served = slots.select(F.expr(f"group div {positives}").alias("anchor"), F.explode(F.sequence(F.lit(1), (F.col("group") % positives + 1).cast("int"))).alias("place"),
                          F.col("row").alias("negative_id"), F.col("score").alias("negative_score"))
    close = served.join(near, ["anchor", "place"]).where(100 * F.col("negative_score") >= least * F.col("positive_score"))
    order = Window.partitionBy("anchor", "place").orderBy(F.col("negative_score").desc(), "negative_id")
    ids = rows.sparkSession.createDataFrame(list(enumerate(anchors.ids.tolist())), "anchor long, anchor_id long")
    return close.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).join(ids, "anchor").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, scale: float = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label, embedding`` with whole-number labels, and
    ``anchor`` tells which rows are anchors.  Components are multiplied by
    ``scale`` and rounded down, and a score is the inner product of two rows.
    An anchor's positives are its ``positives`` best rows of the same label.
    For each, the ``negatives`` best rows of other labels are returned that
    score no higher than the positive and at least ``least`` percent of it.
    Equal scores go by ascending vec_id.

    Rows take no part if their vec_id, label or vector is NULL, or a component
    is NULL, not finite or too large to be scored exactly.  Only vectors of
    equal length are compared.  Rows repeated under one vec_id are compared
    with others one by one, never with each other, and make one anchor.
    """
    ship_package(vectors.sparkSession)
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = stored(vectors.where(F.col("vec_id").isNotNull() & usable(F.col("label"), F.col("embedding"), scale)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), scaled.alias("vector"),
        F.coalesce(anchor, F.lit(False)).alias("anchor")), "scaled-vectors")
    asked = stored(rows.where(F.col("anchor") & (F.size("vector") > 0)).groupBy("vec_id").agg(
        F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*", F.size("row.vector").alias("size")), "anchors")
    found = []
    for size, count in asked.groupBy("size").count().orderBy("size").collect():
        blocks = math.ceil(count * size / BLOCK)
        for block in range(blocks):
            part = asked.where((F.col("size") == size) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).toArrow()
            if len(part):
                vectors_there = part["vector"].combine_chunks().flatten().to_numpy().reshape(len(part), size)
                block_anchors = Anchors(part["vec_id"].to_numpy(), part["label"].to_numpy(), vectors_there)
                found.append(negatives_of(block_anchors, rows, positives, negatives, least))
    if not found:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.union, found)
