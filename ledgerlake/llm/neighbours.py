"""Approximate nearest neighbours by learned partitions.

A neighbour graph of a bounded sample is cut into partitions of equal size, and
a small softmax classifier learns to tell a vector's partition. The classifier
places every row of the table; a query goes to its most probable partitions and
is compared exactly with all of their rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import stored

SAMPLE = 6_000  # rows at most that the partitions are learned from
PARTITIONS = 24
PROBES = 17  # partitions that a query is sent to
GRAPH_NEIGHBOURS = 12
BLOCK_ROWS = 4_096  # rows, and queries, compared at a time; larger partitions are split into such blocks
_ROUNDING = 1e-9  # larger than the rounding of a cosine computed in another order


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision."""
    # The largest component goes out first, so that squares can't overflow or vanish.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def neighbour_graph(vectors: np.ndarray, neighbours: int) -> np.ndarray:
    """Indices of each row's nearest others by cosine."""
    found = []
    for at in range(0, len(vectors), 1024):
        near = vectors[at : at + 1024] @ vectors.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        found.append(np.argpartition(-near, min(neighbours, len(vectors) - 1) - 1, axis=1)[:, :neighbours])
    return np.concatenate(found)


def balanced_partitions(vectors: np.ndarray, graph: np.ndarray, partitions: int, rounds: int = 12) -> np.ndarray:
    """A part for each row such that neighbours share parts and no part is above its equal share by more than a tenth.

    Starts from balanced slices along random directions, then moves rows to the
    part that holds most of their graph neighbours while there is room.
    """
    rng = np.random.default_rng(7)
    parts = np.zeros(len(vectors), np.int64)
    todo = [(np.arange(len(vectors)), 0, partitions)]
    while todo:
        rows, first, n = todo.pop()
        if n == 1 or not len(rows):
            parts[rows] = first
            continue
        centred = vectors[rows] - vectors[rows].mean(0)
        axis = rng.standard_normal(vectors.shape[1])
        for _ in range(10):  # the direction of largest spread
            axis = centred.T @ (centred @ axis)
            axis /= np.linalg.norm(axis) or 1
        order, cut = np.argsort(centred @ axis, kind="stable"), len(rows) * (n // 2) // n
        todo += [(rows[order[:cut]], first, n // 2), (rows[order[cut:]], first + n // 2, n - n // 2)]
    room = int(np.ceil(1.1 * len(vectors) / partitions))
    for _ in range(rounds):
        votes = np.zeros((len(vectors), partitions))
        np.add.at(votes, (np.repeat(np.arange(len(graph)), graph.shape[1]), parts[graph].ravel()), 1)
        np.add.at(votes, (graph.ravel(), np.repeat(parts, graph.shape[1])), 1)
        best = votes.argmax(1)
        gain = votes[np.arange(len(parts)), best] - votes[np.arange(len(parts)), parts]
        sizes = np.bincount(parts, minlength=partitions)
        for i in np.argsort(-gain, kind="stable"):
            if gain[i] <= 0:
                break
            if sizes[best[i]] < room:
                sizes[parts[i]] -= 1
                sizes[best[i]] += 1
                parts[i] = best[i]
    return parts


def fit_router(vectors: np.ndarray, graph: np.ndarray, parts: np.ndarray, partitions: int, steps: int = 300) -> np.ndarray:
    """Weights of a softmax classifier (last row: biases) that predicts where a row's neighbours lie."""
    inputs = np.hstack([vectors, np.ones((len(vectors), 1))])
    wanted = np.zeros((len(vectors), partitions))
    np.add.at(wanted, (np.repeat(np.arange(len(graph)), graph.shape[1]), parts[graph].ravel()), 1 / (2 * graph.shape[1]))
    wanted[np.arange(len(parts)), parts] += 0.5
    weights, first, second = np.zeros((3, inputs.shape[1], partitions))
    for step in range(1, steps + 1):  # Adam
        scores = inputs @ weights
        chances = np.exp(scores - scores.max(1, keepdims=True))
        chances /= chances.sum(1, keepdims=True)
        slope = inputs.T @ (chances - wanted) / len(inputs) + 1e-5 * weights
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        weights -= 0.2 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return weights


def _route(vectors: np.ndarray, weights: np.ndarray, probes: int) -> np.ndarray:
    scores = vectors @ weights[:-1] + weights[-1]
    return np.argsort(-scores, axis=1, kind="stable")[:, :probes]


def _routed(rows: DataFrame, weights: np.ndarray, probes: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            if len(batch):
                parts = _route(unit_rows(np.stack(batch["vector"]).astype(float)), weights, probes)
                yield batch.assign(parts=list(parts.astype(np.int32)))

    return rows.mapInPandas(run, "vec_id long, vector array<double>, parts array<int>").withColumn("part", F.explode("parts")).drop("parts")


def nearest_in_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's k nearest of the rows by exact cosine, ties to the smaller id; a query is not its own neighbour."""
    found = []
    if len(queries) and len(rows):
        rows = rows.sort_values("vec_id")
        ids, vectors = rows["vec_id"].to_numpy(), unit_rows(np.stack(rows["vector"]))
        for at in range(0, len(queries), 256):
            some = queries.iloc[at : at + 256]
            wanted = unit_rows(np.stack(some["vector"]))
            near = wanted @ vectors.T
            near[some["vec_id"].to_numpy()[:, None] == ids[None, :]] = -np.inf
            least = np.partition(near, max(len(ids) - k, 0), axis=1)[:, max(len(ids) - k, 0)] - _ROUNDING
            for i, query in enumerate(some["vec_id"]):
                close = np.flatnonzero((near[i] >= least[i]) & np.isfinite(near[i]))
                # Equal vectors must get equal scores, whatever block they are in.
                exact = (vectors[close] * wanted[i]).sum(axis=1)
                best = np.lexsort((ids[close], -exact))[:k]
                found += [(query, ids[close[j]], exact[j]) for j in best]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def usable_vectors(table: DataFrame) -> DataFrame:
    """vec_id and vector in double precision, without rows whose vector is null, zero or holds null or non-finite components."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        table.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
        .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0))
    )


def nearest_neighbours(table: DataFrame, queries: DataFrame, k: int = 5, partitions: int = PARTITIONS, probes: int = PROBES) -> DataFrame:
    """The k nearest rows of ``table`` to each row of ``queries`` (vec_id, embedding) that its partitions hold.

    Unusable vectors (see ``usable_vectors``) take no part. Rows that repeat a
    vec_id count once for each row as candidates, but a query never finds its own
    id. With fewer than k candidates there are fewer rows; an empty table gives
    none. Columns: query_id, rank, vec_id, score.
    """
    rows = usable_vectors(table)
    sample = np.array([x[0] for x in rows.groupBy("vector").agg(F.min("vec_id").alias("vec_id")).orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").collect()])
    partitions = max(1, min(partitions, len(sample) // 50))
    if partitions > 1:
        vectors = unit_rows(sample)
        graph = neighbour_graph(vectors, GRAPH_NEIGHBOURS)
        weights = fit_router(vectors, graph, balanced_partitions(vectors, graph, partitions), partitions)
    else:
        width = sample.shape[1] if sample.size else 1
        weights = np.zeros((width + 1, 1))
    index = stored(_routed(rows, weights, 1), "vector-index")
    blocks = index.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    index = index.join(blocks, "part").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int")).drop("blocks")
    # A partition gets all queries at most, so blocks of all of them bound those of each partition.
    query_blocks = max(1, -(-queries.count() // BLOCK_ROWS))
    index = index.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    asked = _routed(usable_vectors(queries), weights, min(probes, partitions)).join(blocks, "part")
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    asked = asked.withColumn("query_block", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int"))
    keys = ["part", "block", "query_block"]
    found = asked.groupBy(*keys).cogroup(index.groupBy(*keys)).applyInPandas(
        lambda left, right: nearest_in_block(left, right, k), "query_id long, vec_id long, score double"
    )
    # A query has at most k rows from each block; arrays keep the merge free of a window over them.
    best = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id")))
    return found.groupBy("query_id").agg(F.slice(best, 1, k).alias("best")).select(
        "query_id", F.posexplode("best").alias("rank", "hit")
    ).select("query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.far")).alias("score"))
