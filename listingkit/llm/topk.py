"""Bounded lists of the best rows of each group."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The lists of this many groups of tasks are merged apart before all of them are.
MERGERS = 64


def best_places(group: np.ndarray, score: np.ndarray, row: np.ndarray, k: int) -> np.ndarray:
    """The places of each group's ``k`` highest scores, equal ones by ascending row."""
    order = np.lexsort((row, -score, group))
    ordered = group[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(order) else order
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[rank < k]


class BestRows:
    """The ``k`` best rows of each of ``groups`` groups, of all rows offered so far."""

    def __init__(self, groups: int, k: int) -> None:
        self.k = k
        #: The score that a new row needs to enter its group's list.
        self.least = np.full(groups, np.iinfo(np.int64).min)
        self.group = self.score = self.row = np.empty(0, np.int64)

    def offer(self, group: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        group, score, row = (np.concatenate(pair) for pair in ((self.group, group), (self.score, score), (self.row, row)))
        best = best_places(group, score, row, self.k)
        self.group, self.score, self.row = group[best], score[best], row[best]
        full = np.flatnonzero(np.bincount(self.group, minlength=len(self.least)) == self.k)
        lowest = np.full(len(self.least), np.iinfo(np.int64).max)
        np.minimum.at(lowest, self.group, self.score)
        self.least[full] = lowest[full]


def merge_best(lists: DataFrame, group: list[str], k: int) -> DataFrame:
    """The lists of all tasks merged to the ``k`` best rows of each group, with their ``rank``.

    ``lists`` has the columns ``group``, ``score``, ``row`` and ``task``, the
    number of the task that made the list.
    """
    order = [F.col("score").desc(), "row"]
    some = Window.partitionBy(*group, F.col("task") % MERGERS).orderBy(*order)
    best = lists.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= k)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(
        F.col("rank") <= k).select(*group, "rank", "row", "score")
