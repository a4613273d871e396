"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under its leaf. A search walks
the tree best bin first: a priority queue holds the branches not yet taken, and the one with the
nearest centre is taken next, so leaves come up in order of promise. How many leaves a search
visits is not fixed by hand. It is widened until the wanted recall is reached: the exact
neighbours of some calibration queries are found by comparing them with all vectors, and the
visits needed to meet the wanted share of them are used for all searches. A search whose leaves
hold too few vectors by then goes on until they hold enough.

Searches and vectors meet in a join on the leaf. A leaf with very many vectors (thousands of
equal ones, say) is dealt out in slices, and each slice returns only its best.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SAMPLE = 20_000  # vectors that the tree is fitted on
CALIBRATION = 200  # queries whose exact neighbours are found
BRANCHES = 8
LEAF = 100  # sampled vectors in a leaf, at most, unless all are equal
SLICE = 4096  # vectors of a leaf that one task row compares
RECALL = 0.97


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_tree(vectors: np.ndarray, seed: int = 0) -> list[tuple[np.ndarray, list[int]]]:
    """The inner nodes of the tree: centres of the branches, and where each leads.

    A branch leads to node n if it is n >= 0, else to leaf -1 - n.
    """
    rng, nodes, leaves = np.random.default_rng(seed), [], 0
    todo = [(vectors, None, 0)]
    while todo:
        own, parent, branch = todo.pop()
        centres = np.unique(own[rng.permutation(len(own))[:4 * BRANCHES]], axis=0)
        centres = centres[rng.permutation(len(centres))[:BRANCHES]]
        if parent is not None and (len(own) <= LEAF or len(centres) < 2):
            leaves += 1
            nodes[parent][1][branch] = -leaves
            continue
        for _ in range(10):
            nearest = _distances(own, centres).argmin(axis=1)
            centres = np.array([own[nearest == k].mean(axis=0) if (nearest == k).any() else c for k, c in enumerate(centres)])
        nearest = _distances(own, centres).argmin(axis=1)
        used = np.unique(nearest)
        if len(used) == 1 and parent is not None:
            leaves += 1
            nodes[parent][1][branch] = -leaves
            continue
        if parent is not None:
            nodes[parent][1][branch] = len(nodes)
        nodes.append((centres[used], [0] * len(used)))
        if len(used) == 1:  # a sample of equal vectors
            leaves += 1
            nodes[-1][1][0] = -leaves
            continue
        todo += [(own[nearest == k], len(nodes) - 1, i) for i, k in enumerate(used)]
    return nodes


def _distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres**2).sum(axis=1) - 2 * vectors @ centres.T  # without what is the same for all centres


def leaf_of(nodes: list, vectors: np.ndarray) -> np.ndarray:
    """The leaf that each vector is filed under."""
    leaf, todo = np.zeros(len(vectors), np.int64), [(0, np.arange(len(vectors)))]
    while todo:
        node, rows = todo.pop()
        centres, to = nodes[node]
        nearest = _distances(vectors[rows], centres).argmin(axis=1)
        for k, target in enumerate(to):
            own = rows[nearest == k]
            if target < 0:
                leaf[own] = -1 - target
            elif len(own):
                todo.append((target, own))
    return leaf


def leaves_by_promise(
    nodes: list, vector: np.ndarray, visits: int | None = None, sizes: dict[int, int] | None = None, least: int = 0
) -> list[int]:
    """The leaves in the order in which a best-bin-first search visits them.

    All of them, or the first ``visits`` and as many more as it takes to hold ``least`` vectors
    by the ``sizes`` of the leaves.
    """
    queue, found, held = [(0.0, 0, 0)], [], 0
    while queue and (visits is None or len(found) < visits or held < least):
        _, _, node = heapq.heappop(queue)
        if node < 0:
            found.append(-1 - node)
            held += sizes.get(-1 - node, 0) if sizes else 0
            continue
        centres, to = nodes[node]
        for distance, target in zip(((centres - vector) ** 2).sum(axis=1), to):
            heapq.heappush(queue, (distance, len(queue), target))
    return found


def nearest(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and Euclidean distances of the ``k`` vectors nearest to a query, itself left out."""
    distance = np.sqrt(((vectors - query) ** 2).sum(axis=1))
    distance[ids == query_id] = np.inf
    if len(ids) > k:  # all that tie with the last stay in for the sort
        close = np.flatnonzero(distance <= np.partition(distance, k)[k])
        ids, distance = ids[close], distance[close]
    order = np.lexsort((ids, distance))[:k]
    order = order[np.isfinite(distance[order])]
    return ids[order], distance[order]


FOUND = "query_id long, vec_id long, score double"


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def exact_neighbours(vectors: DataFrame, queries: list[tuple[int, list[float]]], k: int) -> DataFrame:
    """The true neighbours of a few ``queries``, by comparing them with all ``vectors`` (vec_id, vector)."""
    shared = vectors.sparkSession.sparkContext.broadcast([(i, np.array(v, float)) for i, v in queries])

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids, own = frame["vec_id"].to_numpy(), np.array(frame["vector"].tolist(), float)
            for query_id, query in shared.value if len(ids) else ():
                near, score = nearest(ids, own, query_id, query, k)
                yield pd.DataFrame({"query_id": query_id, "vec_id": near, "score": score})

    return _best(vectors.mapInPandas(compare, FOUND), k)


def search(vectors: DataFrame, is_query: Column, k: int = 10, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest found for each row of ``vectors`` (vec_id, vector) that ``is_query`` marks.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance. Ties go to the
    smaller vec_id. A query is never its own neighbour. Vectors that are null or all zero, or
    have a null or non-finite component, take no part; all others must have one length. With
    fewer than ``k`` other vectors, all are found. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    vectors = vectors.where(usable(F.col("vector"))).select("vec_id", F.col("vector").cast("array<double>"), is_query.alias("asks"))
    by_hash = vectors.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id")
    sample = by_hash.limit(SAMPLE).collect()
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    nodes = fit_tree(np.array([r["vector"] for r in sample]))
    tree = spark.sparkContext.broadcast(nodes)

    @F.pandas_udf("long")
    def filed(own: pd.Series) -> pd.Series:
        return pd.Series(leaf_of(tree.value, np.array(own.tolist(), float)) if len(own) else [], dtype="int64")

    filed_vectors = vectors.select("vec_id", "vector", "asks", filed("vector").alias("leaf")).checkpoint()

    asked = {r["vec_id"]: r["vector"] for r in sample[:CALIBRATION]}
    true = exact_neighbours(vectors, list(asked.items()), k).select("query_id", "vec_id")
    needed = []
    order = {q: {leaf: i for i, leaf in enumerate(leaves_by_promise(nodes, np.array(v)))} for q, v in asked.items()}
    for row in true.join(filed_vectors, "vec_id").select("query_id", "leaf").collect():
        needed.append(order[row["query_id"]][row["leaf"]] + 1)
    visits = int(np.quantile(needed, recall, method="higher")) if needed else None

    sizes = spark.sparkContext.broadcast({r["leaf"]: r["count"] for r in filed_vectors.groupBy("leaf").count().collect()})

    @F.pandas_udf("array<long>")
    def visited(own: pd.Series) -> pd.Series:
        return pd.Series([leaves_by_promise(tree.value, np.array(v, float), visits, sizes.value, k + 1) for v in own])

    counts = filed_vectors.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / SLICE).alias("slices"))
    counts = F.broadcast(counts)  # a row for each leaf, of which the sample's size allows few
    asking = (
        filed_vectors.where("asks").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.explode(visited("vector")).alias("leaf"))
        .join(counts, "leaf").withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
    )
    held = filed_vectors.join(counts, "leaf").withColumn("slice", F.expr("pmod(xxhash64(vec_id), slices)"))

    def compare(queries: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(own):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, points = own["vec_id"].to_numpy(), np.array(own["vector"].tolist(), float)
        parts = [(q, *nearest(ids, points, q, np.array(v, float), k)) for q, v in zip(queries["query_id"], queries["query"])]
        return pd.DataFrame({
            "query_id": np.repeat([q for q, _, _ in parts], [len(i) for _, i, _ in parts]),
            "vec_id": np.concatenate([i for _, i, _ in parts]), "score": np.concatenate([s for _, _, s in parts])})

    pairs = asking.select("leaf", "slice", "query_id", "query").groupBy("leaf", "slice").cogroup(
        held.select("leaf", "slice", "vec_id", "vector").groupBy("leaf", "slice"))
    return _best(pairs.applyInPandas(compare, FOUND), k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest embeddings of every embedding whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return search(vectors, F.col("vec_id") % 100 == 0)
