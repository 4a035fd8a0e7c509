"""Approximate nearest neighbours by p-stable hashing with several probes per table.

The vectors are dealt out to blocks, each of which hashes its own into buckets. Every query goes
to every block, looks into its own bucket and those that are likeliest to hold neighbours beside
it, and is scored against the vectors there. No bucket ever has to fit in a task as a whole, so a
vector that is very common does no harm.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TABLES = 6
PROJECTIONS = 4
WIDTH = 1.5
PROBES = 24
BLOCK_VECTORS = 5_000
BLOCK_QUERIES = 20_000
QUERIES_TOGETHER = 256

_MOVES = np.array(list(product((-1, 0, 1), repeat=PROJECTIONS)))
# Bucket numbers stay far below this in every direction, as vectors are hashed at length 1.
_PLACE = 1000 ** np.arange(PROJECTIONS)


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null or zero, and all its components finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def probe_keys(inner: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Keys of the ``PROBES`` buckets a query visits in one table, likeliest first.

    ``inner`` is where in its cell a query lies in each direction, 0 to 1. A neighbour is the
    likelier in the next cell the closer that one is; squared distances add up over directions.
    """
    costs = np.stack([inner**2, np.zeros_like(inner), (1 - inner) ** 2], axis=1)
    total = sum(costs[:, _MOVES[:, j] + 1, j] for j in range(PROJECTIONS))
    nearest = np.argsort(total, axis=1, kind="stable")[:, :PROBES]
    return (cells[:, None, :] + _MOVES[nearest]) @ _PLACE


def candidate_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosines of unit queries and unit vectors that meet in a visited bucket; -inf elsewhere."""
    draw = np.random.default_rng(vectors.shape[1])
    scores = np.full((len(queries), len(vectors)), -np.inf)
    for _ in range(TABLES):
        directions = draw.normal(size=(vectors.shape[1], PROJECTIONS))
        shift = draw.uniform(0, 1, PROJECTIONS)
        buckets = np.floor(vectors @ directions / WIDTH + shift) @ _PLACE
        by_bucket = np.argsort(buckets, kind="stable")
        keys, first = np.unique(buckets[by_bucket], return_index=True)
        places = queries @ directions / WIDTH + shift
        visits = probe_keys(places - np.floor(places), np.floor(places))
        found = np.minimum(np.searchsorted(keys, visits), len(keys) - 1)
        asking, slot = np.nonzero(keys[found] == visits)
        visited = found[asking, slot]
        by_visit = np.argsort(visited, kind="stable")
        ends = np.searchsorted(visited[by_visit], np.arange(len(keys) + 1))
        for bucket, rows in enumerate(np.split(by_bucket, first[1:])):
            who = asking[by_visit[ends[bucket] : ends[bucket + 1]]]
            if len(who):
                scores[np.ix_(who, rows)] = queries[who] @ vectors[rows].T
    return scores


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(values), -1)


def _search_block(k: int):
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(vectors):
            q_ids, v_ids = (t["id"].to_numpy() for t in (queries, vectors))
            q, v = _matrix(queries["vector"]), _matrix(vectors["vector"])
            q_norm, v_norm = (np.sqrt((m * m).sum(axis=1)) for m in (q, v))
            q_unit, v_unit = q / q_norm[:, None], v / v_norm[:, None]
            for at in range(0, len(q), QUERIES_TOGETHER):
                chunk = slice(at, at + QUERIES_TOGETHER)
                scores = candidate_scores(q_unit[chunk], v_unit)
                few = np.isfinite(scores).sum(axis=1) <= k
                scores[few] = q_unit[chunk][few] @ v_unit.T  # too few met: compare with the whole block
                scores[q_ids[chunk, None] == v_ids] = -np.inf
                least = np.partition(scores, -min(k, len(v)), axis=1)[:, -min(k, len(v))]
                for i, row in enumerate(scores):
                    near = np.flatnonzero((row >= least[i] - 1e-9) & np.isfinite(row))
                    exact = (q[at + i] * v[near]).sum(axis=1) / (q_norm[at + i] * v_norm[near])
                    best = np.lexsort((v_ids[near], -exact))[:k]
                    found["query_id"] += [q_ids[at + i]] * len(best)
                    found["vec_id"] += v_ids[near][best].tolist()
                    found["score"] += exact[best].tolist()
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(found.values(), kinds)], names=list(found))

    return search


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors found for each query: (query_id, rank, vec_id, score).

    ``vectors`` has a ``vec_id`` and an ``embedding``; ``is_query`` marks the queries among them.
    Nearness is the cosine in double precision; ties go to the smaller id. A query's own id is
    no candidate. Vectors that are null, zero or not finite take no part, and those of different
    lengths never meet. Ids that occur twice are searched as one query each time.
    """
    good = vectors.where(usable(vectors["embedding"])).select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), is_query.alias("asks")
    )
    sizes = good.agg(F.count("*").alias("n"), F.count_if("asks").alias("queries")).first()
    n_blocks, n_asking = 1 + sizes["n"] // BLOCK_VECTORS, 1 + sizes["queries"] // BLOCK_QUERIES

    def in_each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    keys = (F.size("vector").alias("width"), "block", "asking")
    asked = good.where("asks").select("id", "vector", dealt(n_asking).alias("asking"), in_each(n_blocks).alias("block"))
    held = good.select("id", "vector", dealt(n_blocks).alias("block"), in_each(n_asking).alias("asking"))
    by = ("width", "block", "asking")
    pairs = (
        asked.select(*keys, "id", "vector").groupBy(*by).cogroup(held.select(*keys, "id", "vector").groupBy(*by))
    ).applyInArrow(_search_block(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    ranked = pairs.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k)
