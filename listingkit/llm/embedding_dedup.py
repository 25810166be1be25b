"""Near-duplicate vectors by NN-descent.

A graph holds the nearest neighbours found so far of every vector.  In each
round, the neighbours of a vector are compared with each other, since the
neighbours of neighbours are likely neighbours too.  A sample compared with
all vectors tells how many links the graph still misses.  Links are the pairs
whose cosine reaches a threshold.

A vector whose whole list consists of links may have more of them than its
list holds.  Its list is enlarged to the whole group that links reach, which
is compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingkit.llm.common import stored
from listingkit.llm.graph import components, star_forest
from listingkit.llm.simhash import whole_groups
from listingkit.session import ship_package

NEIGHBOURS = 8
#: The first graph comes from this many random orders of the vectors.
ORDERS = 4
PLANES = 48
#: Vectors compared with each other at a time.
BLOCK = 256
#: The audit compares at least this many vectors with all others, and more of
#: them until they have so many links, and asks for this recall.
AUDITED = 512
AUDITED_LINKS = 400
MOST_AUDITED = 1 << 15
LEAST_RECALL = 0.98
MOST_ROUNDS = 8

FOUND = "node long, other long, cosine double"


def usable(label: Column, vector: Column) -> Column:
    """False where a vector can't link: no label, or no direction."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(label.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: pa.Array) -> np.ndarray:
    """Rows of equal length, scaled to length 1 in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def compare(node: np.ndarray, rows: np.ndarray, worst: np.ndarray, least: float) -> list[tuple[np.ndarray, ...]]:
    """Better neighbours among the rows, and a forest of their links.

    ``worst`` is the cosine that a row's new neighbours have to exceed.  The
    forest comes with NaN for cosines: its pairs are connected by links but
    need not be links themselves.
    """
    cosine = rows @ rows.T
    cosine[node[:, None] == node[None]] = -2
    a, b = np.nonzero(np.triu(cosine >= least))
    a, b = star_forest(node[a], node[b])
    k = min(NEIGHBOURS, len(node) - 1)
    if k < 1:
        return []
    best = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
    near = np.take_along_axis(cosine, best, axis=1)
    i, j = np.nonzero(near > np.maximum(worst, -1)[:, None])
    return [(node[i], node[best[i, j]], near[i, j]), (a, b, np.full(len(a), np.nan))]


def _batches(found: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["node", "other", "cosine"])


def first_neighbours(nodes: DataFrame, least: float, turn: int = 0) -> DataFrame:
    """Compare the vectors that are close together in random orders, others at each turn.

    An order sorts vectors by the sides of random planes on which they lie.
    It is cut into blocks of rows, whatever the sizes of labels or groups.
    """

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.array(batch["size"])
            for length in np.unique(size):
                part = batch.filter(pa.array(size == length))
                rows = unit(part["vector"])
                for order in range(turn * ORDERS, (turn + 1) * ORDERS):
                    planes = np.random.default_rng([order, length]).standard_normal((length, PLANES))
                    side = (rows @ planes > 0) @ (1 << np.arange(PLANES, dtype=np.int64)[::-1])
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), order)), part["space"], pa.array(side), part["node"], part["vector"]],
                                                     ["order", "space", "side", "node", "vector"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for start in range(0, len(batch), BLOCK):
                block = batch.slice(start, BLOCK)
                space, order = np.array(block["space"]), np.array(block["order"])
                cuts = np.flatnonzero((np.diff(space, prepend=space[0]) != 0) | (np.diff(order, prepend=order[0]) != 0))
                for a, b in zip(np.append(0, cuts), np.append(cuts, len(block))):
                    if b > a:
                        part = block.slice(a, b - a)
                        found += compare(np.array(part["node"]), unit(part["vector"]), np.full(b - a, -1.0), least)
            yield from _batches(found)

    ordered = nodes.select("space", "size", "node", "vector").mapInArrow(sides, "order long, space long, side long, node long, vector array<float>")
    keys = ["order", "space", "side", "node"]
    return ordered.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(blocks, FOUND)


def compare_neighbours(graph: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """Compare the neighbours of each vector, in both directions, with each other."""
    pairs = graph.select("node", F.explode("near.other").alias("other"))
    around = pairs.select(F.col("node").alias("at"), F.col("other").alias("node")).union(pairs.select("other", "node")).distinct()
    worst = F.when(F.size("near") < NEIGHBOURS, -1.0).otherwise(F.element_at("near", -1)["cosine"])
    members = nodes.join(graph.select("node", worst.alias("worst")), "node")
    rows = around.join(members, "node").select("at", "node", "worst", "vector")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for at, node, worst, vector in whole_groups(batches):
            found = []
            cuts = np.flatnonzero(np.diff(at, prepend=at[0]))
            for a, b in zip(np.append(0, cuts), np.append(cuts, len(at))):
                for start in range(a, b, BLOCK):
                    part = slice(start, min(b, start + BLOCK))
                    found += compare(node[part], unit(pa.array(vector[part])), worst[part], least)
            yield from _batches(found)

    return rows.repartition("at").sortWithinPartitions("at").mapInArrow(work, FOUND)


def nearest(found: DataFrame) -> DataFrame:
    """``node, near``: the best neighbours of each node, nearest first."""
    best = F.sort_array(F.collect_set(F.struct("cosine", "other")), asc=False)
    return found.where(~F.isnan("cosine")).groupBy("node").agg(F.slice(best, 1, NEIGHBOURS).alias("near"))


def links_of(graph: DataFrame, least: float) -> DataFrame:
    """``node, other`` for each link in the graph, in both directions."""
    pairs = graph.select("node", F.inline("near")).where(F.col("cosine") >= least).select("node", "other")
    return pairs.union(pairs.select("other", "node")).distinct()


def saturated(graph: DataFrame, least: float) -> DataFrame:
    """The nodes whose lists are full of links."""
    return graph.where((F.size("near") == NEIGHBOURS) & (F.element_at("near", -1)["cosine"] >= least)).select("node")


def recall(graph: DataFrame, nodes: DataFrame, least: float) -> float:
    """The share of a sample's links that the graph holds.

    The sample grows until it has ``AUDITED_LINKS`` links or holds all vectors.
    If ``MOST_AUDITED`` vectors have fewer, the share rests on those.  Saturated
    nodes are left out: their lists are completed later.
    """
    size = AUDITED
    while True:
        asked, known, there = audit(graph, nodes, least, size)
        if there >= AUDITED_LINKS or asked < size or size >= MOST_AUDITED:
            return known / there if there else 1.0
        size = min(MOST_AUDITED, size * 8)


def audit(graph: DataFrame, nodes: DataFrame, least: float, size: int) -> tuple[int, int, int]:
    """How many vectors a sample of ``size`` has, their links in the graph, and all their links.

    The sample is compared with all vectors in blocks, which only return counts.
    """
    sample = nodes.join(saturated(graph, least), "node", "left_anti").orderBy(F.xxhash64("node")).limit(size).select("node", "space", "vector")
    asked = sample.collect()
    if not asked:
        return 0, 0, 0
    ids, spaces = np.array([r.node for r in asked]), np.array([r.space for r in asked])
    rows = {n: unit(pa.array([r.vector for r in asked if len(r.vector) == n])) for n in {len(r.vector) for r in asked}}
    places = {n: np.array([i for i, r in enumerate(asked) if len(r.vector) == n]) for n in rows}

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            size = np.array(batch["size"])
            for n in rows:
                whole = batch.filter(pa.array(size == n))
                for start in range(0, len(whole), BLOCK):
                    part = whole.slice(start, BLOCK)
                    near = unit(part["vector"]) @ rows[n].T >= least
                    near &= (np.array(part["space"])[:, None] == spaces[places[n]]) & (np.array(part["node"])[:, None] != ids[places[n]])
                    total += int(near.sum())
        yield pa.RecordBatch.from_arrays([pa.array([total])], ["n"])

    there = nodes.select("node", "space", "size", "vector").mapInArrow(work, "n long").agg(F.sum("n")).first()[0]
    known = links_of(graph, least).join(F.broadcast(sample.select("node")), "node", "left_semi").count()
    return len(asked), known, there


def complete(members: DataFrame, least: float) -> DataFrame:
    """``node, n_links`` when all members of a group are compared.

    ``members`` has ``root, node, n, space, vector``.  A group is dealt into
    blocks, and each pair of blocks is a task of its own that returns a count
    per vector, so neither groups nor pairs are ever gathered.
    """
    sizes = members.groupBy("root").agg(F.ceil(F.count("*") / (2 * BLOCK)).cast("int").alias("blocks"))
    dealt = members.join(sizes, "root").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    each = dealt.withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    sides = each.select("root", F.col("block").alias("i"), F.col("facing").alias("j"), F.lit(True).alias("counts"), "node", "n", "vector").union(
        each.select("root", "facing", "block", F.lit(False), "node", "n", "vector"))

    def work(group: pd.DataFrame) -> pd.DataFrame:
        left, right = group[group["counts"]], group[~group["counts"]]
        if left.empty or right.empty:
            return pd.DataFrame({"node": [], "n_links": []}).astype("int64")
        near = unit(pa.array(left["vector"])) @ unit(pa.array(right["vector"])).T >= least
        near &= left["node"].to_numpy()[:, None] != right["node"].to_numpy()
        return pd.DataFrame({"node": left["node"], "n_links": near @ right["n"].to_numpy()})

    return sides.groupBy("root", "i", "j").applyInPandas(work, "node long, n_links long").groupBy("node").agg(F.sum("n_links").alias("n_links"))


def near_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id`` for each row of ``vec_id, label, embedding``.

    Vectors of one label and length link if their cosine is ``least`` or
    more.  ``n_links`` counts the other vectors linked directly and
    ``component_id`` is the smallest vec_id that links reach.  Equal vectors
    are linked but compared once.  Vectors without a label or direction (NULL,
    empty, all zero, or with NULL or non-finite components) have no links.
    Raises RuntimeError if too many links stay unfound.
    """
    ship_package(vectors.sparkSession)
    ids = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), usable(F.col("label"), F.col("embedding")).alias("usable"),
        F.struct("label", F.size("embedding"), F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")).alias("equal"),
        F.col("embedding").cast("array<float>").alias("vector"), F.xxhash64("label", F.size("embedding")).alias("space"))
    nodes = stored(ids.where("usable").groupBy("equal").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("n"), F.first("space").alias("space"), F.first("vector").alias("vector"),
    ).where("node is not null").withColumn("size", F.size("vector")), "vectors")

    found = stored(first_neighbours(nodes, least), "neighbours")
    joined = found.where(F.isnan("cosine")).select("node", "other")
    graph = stored(nearest(found), "neighbour-graph")
    for turn in range(MOST_ROUNDS):
        found = compare_neighbours(graph, nodes, least)
        if turn:
            # The last round left too many links out: neighbours alone don't lead to them.
            found = found.union(first_neighbours(nodes, least, turn))
        found = stored(found, "neighbours")
        joined = joined.union(found.where(F.isnan("cosine")).select("node", "other"))
        known = graph.select("node", F.inline("near")).select("node", "other", "cosine")
        graph = stored(nearest(known.union(found)), "neighbour-graph")
        reached = recall(graph, nodes, least)
        if reached >= LEAST_RECALL:
            break
    else:
        raise RuntimeError(f"after {MOST_ROUNDS} rounds only {reached:.1%} of the sampled links are found; {LEAST_RECALL:.0%} are required")

    links = stored(links_of(graph, least), "vector-links")
    roots = components(links.union(joined))
    rooted = stored(nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "vector-groups")
    full = rooted.join(saturated(graph, least), "node", "left_semi").select("root").distinct()
    exact = complete(rooted.join(full, "root", "left_semi"), least)
    listed = links.join(nodes.select(F.col("node").alias("other"), "n"), "other").groupBy("node").agg(F.sum("n").alias("n_listed"))
    counted = rooted.select("node", "root", "n", "equal").join(listed, "node", "left").join(exact, "node", "left").select(
        "equal", F.col("root").alias("component_id"), (F.coalesce("n_links", "n_listed", F.lit(0)) + F.col("n") - 1).alias("n_links"))

    joined_ids = ids.select("vec_id", "usable", "equal").join(counted, "equal", "left")
    return joined_ids.select(
        "vec_id", F.when(F.col("usable"), F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        F.when(F.col("usable"), F.coalesce("component_id", "vec_id")).otherwise(F.col("vec_id")).alias("component_id"))
