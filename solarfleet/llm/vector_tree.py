"""Nearest neighbours by inner product through a tree of k-means centres.

The tree is fitted on a bounded sample of vectors and sent to every task. Each vector of
the table goes down to one leaf. A query walks the tree best bin first: a priority queue
holds the centres seen so far, and the most promising one is opened next. How many leaves
a query opens is not guessed: queries whose true neighbours were found by a full scan
show how many leaves the wanted recall takes, up to all of them. Where these hold too few
vectors for a full answer, the query goes on opening leaves. The first leaves that a query
opens give it a score to beat, so the others return few rows.

Rows take no part when their vector is null, zero, holds a null or non-finite component,
or has another length than most vectors. A query with fewer candidates gets all of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from solarfleet.llm.storage import written

SAMPLE_ROWS = 20_000
"""Vectors that the tree is fitted on, at most."""

CALIBRATION_QUERIES = 128
"""Queries whose true neighbours are found by a full scan, at most."""

BLOCK_ROWS = 4_096
"""Vectors of one leaf that a task compares at once; larger leaves are split."""

QUERY_ROWS = 4_096
"""Queries that a task compares with them; more queries of one leaf are split."""

FIRST_LEAVES = 2
"""Leaves that give a query its score to beat."""

BRANCHES, LEAF_SAMPLE, TARGET_RECALL = 12, 60, 0.96

HIT = "query_id long, vec_id long, score double"


@dataclass
class Tree:
    """``children[n]``: numbers of the nodes below node n, none for a leaf; ``centres`` by node."""

    centres: np.ndarray
    children: list[np.ndarray]

    @property
    def leaves(self) -> int:
        return sum(not len(below) for below in self.children)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector belongs to: down the nearest centre at every node."""
        at = np.zeros(len(vectors), dtype=np.int64)
        open_nodes = [0] if len(self.children[0]) else []
        while open_nodes:
            node = open_nodes.pop()
            here = np.flatnonzero(at == node)
            if len(here):
                below = self.children[node]
                centres = self.centres[below]
                at[here] = below[np.argmin((centres**2).sum(axis=1) - 2 * vectors[here] @ centres.T, axis=1)]
                open_nodes += [n for n in below if len(self.children[n])]
        return at

    def visits(self, query: np.ndarray, count: int, sizes: np.ndarray | None = None, least: int = 0) -> list[int]:
        """The first ``count`` leaves that best-bin-first traversal opens for a query.

        With ``sizes``, the vectors in each node's leaf, it goes on until the leaves hold ``least`` of them.
        """
        nearness = self.centres @ query
        queue, found, held = [(0.0, 0)], [], 0
        while queue and (len(found) < count or held < least):
            _, node = heapq.heappop(queue)
            if not len(self.children[node]):
                found.append(node)
                held += least if sizes is None else int(sizes[node])
            for below in self.children[node]:
                heapq.heappush(queue, (-nearness[below], int(below)))
        return found


def fit_tree(sample: np.ndarray) -> Tree:
    """Split the sample by k-means until a node holds ``LEAF_SAMPLE`` vectors or can't be split."""
    chance = np.random.default_rng(7)
    centres, children, waiting = [sample.mean(axis=0)], [np.zeros(0, dtype=np.int64)], [(0, np.arange(len(sample)))]
    while waiting:
        node, members = waiting.pop()
        rows = sample[members]
        if len(members) <= LEAF_SAMPLE:
            continue
        apart = np.unique(rows, axis=0)
        means = apart[chance.permutation(len(apart))[:BRANCHES]]
        for _ in range(12):
            nearest = np.argmin((means**2).sum(axis=1) - 2 * rows @ means.T, axis=1)
            means = np.stack([rows[nearest == k].mean(axis=0) if (nearest == k).any() else means[k] for k in range(len(means))])
        nearest = np.argmin((means**2).sum(axis=1) - 2 * rows @ means.T, axis=1)
        used = np.unique(nearest)
        if len(used) < 2:
            continue
        children[node] = np.arange(len(centres), len(centres) + len(used))
        for k in used:
            waiting.append((len(centres), members[nearest == k]))
            centres.append(means[k])
            children.append(np.zeros(0, dtype=np.int64))
    return Tree(np.stack(centres), children)


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that take part."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (table.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
            .where(F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0))


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()) if len(column) else np.zeros((0, 0))


def _nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
             least: np.ndarray | float = -np.inf) -> pd.DataFrame:
    """The k nearest rows for each query, ties to smaller ids, the query itself and scores under ``least`` left out.

    Products are added component by component, so equal vectors have equal scores
    wherever they stand.
    """
    scores = np.zeros((len(queries), len(vectors)))
    for part, other in zip(queries.T, np.ascontiguousarray(vectors.T)):
        scores += part[:, None] * other
    scores[query_ids[:, None] == ids] = -np.inf
    order = np.argsort(ids, kind="stable")
    best = order[np.argsort(-scores[:, order], axis=1, kind="stable")[:, :k]]
    found = pd.DataFrame({"query_id": np.repeat(query_ids, best.shape[1]), "vec_id": ids[best].ravel(),
                          "score": np.take_along_axis(scores, best, axis=1).ravel()})
    least = np.repeat(np.broadcast_to(least, len(queries)), best.shape[1])
    return found[(found["score"] > -np.inf) & (found["score"] >= least).to_numpy()]


def _top(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def scan(vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """True neighbours of a bounded set of queries, from a comparison with every vector."""

    def nearest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), BLOCK_ROWS):
                part = frame.iloc[start:start + BLOCK_ROWS]
                yield _nearest(query_ids, queries, part["vec_id"].to_numpy(), _matrix(part["vector"]), k)

    return _top(vectors.select("vec_id", "vector").mapInPandas(nearest, HIT), k)


def leaves_needed(tree: Tree, vectors: DataFrame, k: int, recall: float = TARGET_RECALL) -> int:
    """How many leaves to open so that calibration queries find ``recall`` of their true neighbours."""
    rows = vectors.orderBy(F.xxhash64("vec_id", F.lit(1)), "vec_id").limit(CALIBRATION_QUERIES).toPandas()
    ids, queries = rows["vec_id"].to_numpy(), _matrix(rows["vector"])
    true = scan(vectors, ids, queries, k).select("query_id", "vec_id").join(vectors.select("vec_id", "leaf"), "vec_id").toPandas()
    if true.empty:
        return tree.leaves
    place = {i: {leaf: n for n, leaf in enumerate(tree.visits(q, tree.leaves))} for i, q in zip(ids, queries)}
    opened = np.sort([place[q][leaf] + 1 for q, leaf in zip(true["query_id"], true["leaf"])])
    return int(opened[int(np.ceil(recall * len(opened))) - 1])


def dealt(queries: DataFrame, vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables with ``part`` and ``share``: a leaf's vectors in parts, its queries in shares.

    Each query meets each vector of its leaf in one group of leaf, part and share, and no
    group grows with the table.
    """
    parts = vectors.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts"))
    shares = queries.groupBy("leaf").agg(F.ceil(F.count("*") / QUERY_ROWS).alias("shares"))
    split = F.broadcast(parts.join(shares, "leaf"))  # a row for each leaf; the bounded sample bounds the leaves
    part, share = (F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1)) for n in ("parts", "shares"))
    return (queries.join(split, "leaf").withColumn("share", F.pmod(F.xxhash64("query_id", F.lit(3)), "shares"))
            .select("query_id", "query", "least", "leaf", "share", part.alias("part")),
            vectors.join(split, "leaf").withColumn("part", F.pmod(F.xxhash64("vec_id", F.lit(2)), "parts"))
            .select("vec_id", "vector", "leaf", "part", share.alias("share")))


def nearest_neighbours(table: DataFrame, is_query: str, k: int = 20, recall: float = TARGET_RECALL) -> DataFrame:
    """For each row that ``is_query`` (SQL) picks, its k nearest other rows: query_id, rank, vec_id, score."""
    usable = usable_vectors(table)
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toPandas()
    if sample.empty:
        return usable.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = fit_tree(_matrix(sample["vector"]))

    @F.pandas_udf("long")
    def leaf_of(vectors: pd.Series) -> pd.Series:
        return pd.Series(tree.leaf_of(_matrix(vectors)))

    vectors = written(usable.withColumn("leaf", leaf_of("vector")), "vectors")
    count = leaves_needed(tree, vectors, k, recall)
    sizes = np.zeros(len(tree.children), dtype=np.int64)
    for row in vectors.groupBy("leaf").agg(F.count("*").alias("size")).collect():  # the bounded sample bounds the leaves
        sizes[row["leaf"]] = row["size"]

    @F.pandas_udf("array<long>")
    def visits(queries: pd.Series) -> pd.Series:
        return pd.Series([tree.visits(q, count, sizes, k + 1) for q in _matrix(queries)])

    opened = written(vectors.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), visits("vector").alias("leaves")), "queries")

    def compare(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or there.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, rows = there["vec_id"].to_numpy(), _matrix(there["vector"])
        step = max(1, 4_000_000 // len(rows))
        return pd.concat(_nearest(part["query_id"].to_numpy(), _matrix(part["query"]), ids, rows, k, part["least"].to_numpy())
                         for part in (asked.iloc[n:n + step] for n in range(0, len(asked), step)))

    def hits(queries: DataFrame) -> DataFrame:
        asked, members = dealt(queries, vectors)
        return asked.groupBy("leaf", "part", "share").cogroup(members.groupBy("leaf", "part", "share")).applyInPandas(compare, HIT)

    first = F.explode(F.slice("leaves", 1, FIRST_LEAVES)).alias("leaf")
    found = written(_top(hits(opened.select("query_id", "query", F.lit(float("-inf")).alias("least"), first)), k).drop("rank"), "first_hits")
    beaten = found.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("least"))
    others = opened.join(beaten, "query_id", "left").select(
        "query_id", "query", F.coalesce("least", F.lit(float("-inf"))).alias("least"), F.explode(F.slice("leaves", FIRST_LEAVES + 1, len(tree.children))).alias("leaf"))
    return _top(found.unionByName(hits(others)), k).select("query_id", "rank", "vec_id", "score")
