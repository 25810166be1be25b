"""Connected components of link tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingkit.llm.common import stored


def star_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links with the same components as links ``a``-``b``, one per node at most.

    Each node that is not the smallest of its component is linked to that one.
    """
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = place[:len(a)], place[len(a):]
    root = np.arange(len(nodes))
    while len(x):
        rx, ry = root[x], root[y]
        np.minimum.at(root, np.maximum(rx, ry), np.minimum(rx, ry))
        while (root[root] != root).any():
            root = root[root]
        apart = root[x] != root[y]
        x, y = x[apart], y[apart]
    linked = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[linked], nodes[root[linked]]


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for each linked node but the smallest of its component.

    ``links`` has two long columns.  Large-star and small-star steps take
    turns until every node hangs on the smallest one it can reach: first each
    node's larger neighbours move to its smallest neighbour, then its smaller
    ones do.  No step makes more links than there were, so a component of any
    size or shape costs no more than its links, and the number of rounds
    grows with the logarithm of its diameter.
    """
    a, b = links.columns
    low, high = F.least(F.col(a), F.col(b)), F.greatest(F.col(a), F.col(b))
    pairs = stored(links.select(high.alias("node"), low.alias("root")).where("node != root").distinct(), "links")
    before = None
    while True:
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == before or not now[0]:
            return pairs
        before = now
        around = pairs.select(F.col("node").alias("at"), F.col("root").alias("to")).union(pairs.select("root", "node"))
        smallest = around.groupBy("at").agg(F.least(F.min("to"), F.col("at")).alias("low"))
        pairs = around.join(smallest, "at").where("to > at").select(F.col("to").alias("node"), F.col("low").alias("root")).distinct()
        smallest = pairs.groupBy("node").agg(F.min("root").alias("low"))
        moved = pairs.join(smallest, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        pairs = stored(moved.union(smallest).distinct(), "links")
