"""Clusters of vectors around centroids, with whole numbers throughout, so that every run agrees.

Most vectors stay with their centroid from round to round, and distances known from earlier rounds
can show it: a centroid that a vector was ``d`` away from, and that has since moved by ``s``, is at
least ``d - s`` away. All earlier centroids are kept, so ``s`` is the way straight from where the
centroid was then to where it is now. Only where such bounds leave it open are distances taken anew.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm.components import stored
from auditlake.session import run_folder

SCALE = 1024
LARGEST = 1 << 27  # of a scaled component; 64 squares of twice that still fit in 64 bits
MARGIN = 1e-9  # by which a bound must be clear, relative to the distances, to allow for rounding
BLOCK_ROWS = 4096

_BLOCK = "ids binary, points binary, nearest binary, distances binary, seen binary, sums array<long>"


def usable(vector: Column, dimensions: int) -> Column:
    """Whether a vector has this many components, each of them a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) == dimensions) & finite


def scaled(values: np.ndarray) -> np.ndarray:
    """Components as whole numbers, rounded down; those beyond ``LARGEST`` count as that number."""
    return np.clip(np.floor(values.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def squared_distances(points: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    away = points - centroid
    return np.einsum("ij,ij->i", away, away)


class Bounds:
    """What is known of the distances from some vectors to all centroids: ``distances`` at round ``seen``."""

    def __init__(self, nearest: np.ndarray, distances: np.ndarray, seen: np.ndarray):
        self.nearest, self.distances, self.seen = nearest, distances, seen

    @classmethod
    def unknown(cls, n: int, k: int) -> Bounds:
        return cls(np.zeros(n, np.uint8), np.zeros((n, k)), np.zeros((n, k), np.uint8))

    def update(self, points: np.ndarray, history: np.ndarray) -> None:
        """Finds the nearest of the newest centroids for every point; the smaller number wins ties.

        ``history`` holds the centroids of every round so far (round, centroid, component).
        """
        now, k = len(history) - 1, history.shape[1]
        rows = np.arange(len(points))
        if now == 0:
            open_ = np.ones((len(points), k), bool)
        else:
            moved = np.sqrt(((history[-1] - history).astype(np.float64) ** 2).sum(axis=2))
            shift = moved[self.seen, np.arange(k)]
            margin = MARGIN * (self.distances + shift + 1)
            low = self.distances - shift - margin
            high = (self.distances + shift + margin)[rows, self.nearest]
            doubtful = (low <= high[:, None]).sum(axis=1) > 1  # its own centroid always is
            own = np.zeros((len(points), k), bool)
            own[rows[doubtful], self.nearest[doubtful]] = True
            self._measure(points, history[-1], own, now)
            high = self.distances[rows, self.nearest] * (1 + MARGIN)
            open_ = doubtful[:, None] & ((low <= high[:, None]) | own)
        exact = self._measure(points, history[-1], open_, now)
        some = open_.any(axis=1)
        self.nearest[some] = exact[some].argmin(axis=1)

    def _measure(self, points: np.ndarray, centroids: np.ndarray, wanted: np.ndarray, now: int) -> np.ndarray:
        """Squared distances where ``wanted``, which are also remembered; the largest number elsewhere."""
        exact = np.full(wanted.shape, np.iinfo(np.int64).max)
        for number, centroid in enumerate(centroids):
            rows = np.flatnonzero(wanted[:, number])
            exact[rows, number] = squared_distances(points[rows], centroid)
            self.distances[rows, number] = np.sqrt(exact[rows, number].astype(np.float64))
            self.seen[rows, number] = now
        return exact


def _sums(points: np.ndarray, nearest: np.ndarray, k: int) -> np.ndarray:
    """For each centroid how many points are its own, and the sums of their components."""
    return np.concatenate([[(nearest == c).sum(), *points[nearest == c].sum(axis=0)] for c in range(k)])


def _block_row(ids: np.ndarray, points: np.ndarray, bounds: Bounds, k: int) -> dict:
    return {
        "ids": ids.tobytes(),
        "points": points.astype("<i4").tobytes(),
        "nearest": bounds.nearest.tobytes(),
        "distances": bounds.distances.tobytes(),
        "seen": bounds.seen.tobytes(),
        "sums": _sums(points, bounds.nearest, k),
    }


def _read_block(row: dict, k: int) -> tuple[np.ndarray, np.ndarray, Bounds]:
    ids = np.frombuffer(row["ids"], np.int64)
    kept = (np.frombuffer(row[name], kind).copy() for name, kind in (("nearest", np.uint8), ("distances", float), ("seen", np.uint8)))
    nearest, distances, seen = kept
    points = np.frombuffer(row["points"], "<i4").reshape(len(ids), -1).astype(np.int64)
    return ids, points, Bounds(nearest, distances.reshape(-1, k), seen.reshape(-1, k))


def _blocks(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    kinds = pa.schema([*((name, pa.binary()) for name in ("ids", "points", "nearest", "distances", "seen")), ("sums", pa.list_(pa.int64()))])
    for row in rows:
        yield pa.RecordBatch.from_pylist([row], kinds)


class _Rounds:
    """The table of blocks, written anew each round; the one before is removed once the new one is whole."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folder, self.number = spark, run_folder(spark, "clusters"), 0

    def _path(self, number: int) -> str:
        return f"{self.folder}/round-{number}"

    def keep(self, blocks: DataFrame) -> DataFrame:
        self.number += 1
        blocks.write.parquet(self._path(self.number))
        if self.number > 1:
            self.remove(self.number - 1)
        return self.spark.read.schema(blocks.schema).parquet(self._path(self.number))

    def remove(self, number: int) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._path(number))
        path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest digests; ids that repeat are told apart by their vectors."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    rows = vectors.select(digest.alias("digest"), "embedding").orderBy("digest", "embedding").limit(k).collect()
    return scaled(np.array([row["embedding"] for row in rows], np.float64))


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, dimensions: int = 64, seed: int = 3) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) for every usable vector.

    Vectors are scaled to whole numbers. In each round every vector goes to its nearest centroid, and
    centroids move to the mean of their vectors, rounded down; one without vectors stays. Distances are
    squared. Vectors of another length, or with null or infinite components, take no part, nor do rows
    without an id; rows that repeat an id are vectors of their own. With fewer than ``k`` vectors there
    are as many centroids as vectors. A sum of distances beyond 64 bits is null.
    """
    spark = vectors.sparkSession
    kept = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"), dimensions)).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    history = first_centroids(kept, k, seed)[None]
    k = history.shape[1]
    if not k:
        return spark.createDataFrame([], _RESULT)

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for first in range(0, len(batch), BLOCK_ROWS):
                    part = batch.slice(first, BLOCK_ROWS)
                    points = scaled(part["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(len(part), dimensions))
                    bounds = Bounds.unknown(len(part), k)
                    bounds.update(points, history)
                    yield _block_row(part["vec_id"].to_numpy(), points, bounds, k)

        return _blocks(rows())

    def next_round(history: np.ndarray):
        def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def rows():
                for row in _single_rows(batches):
                    ids, points, bounds = _read_block(row, k)
                    bounds.update(points, history)
                    yield _block_row(ids, points, bounds, k)

            return _blocks(rows())

        return go_on

    tables = _Rounds(spark)
    blocks = tables.keep(kept.mapInArrow(start, _BLOCK))
    for number in range(rounds):
        history = np.concatenate([history, _moved(blocks, history[-1])[None]])
        if number + 1 < rounds:
            blocks = tables.keep(blocks.drop("sums").mapInArrow(next_round(history), _BLOCK))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _single_rows(batches):
            ids, points, bounds = _read_block(row, k)
            bounds.update(points, history)
            away = points - history[-1][bounds.nearest]
            columns = [pa.array(ids), pa.array(bounds.nearest.astype(np.int32)), pa.array((away**2).sum(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    found = stored(blocks.drop("sums").mapInArrow(assign, "vec_id long, cluster int, distance long"), "clustered")
    tables.remove(tables.number)
    digests = [(number, sha256(",".join(map(str, centroid)).encode()).hexdigest()) for number, centroid in enumerate(history[-1].tolist())]
    inertia = found.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    whole = inertia.agg(F.try_sum("cluster_inertia").alias("inertia"))
    facts = spark.createDataFrame(digests, "cluster int, centroid_sha256 string").join(inertia, "cluster").join(whole)
    return found.join(F.broadcast(facts), "cluster").select(*_COLUMNS)  # one row per centroid


_RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
_COLUMNS = [field.split()[0] for field in _RESULT.split(", ")]


def _single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(len(batch)):
            yield batch.slice(at, 1).to_pylist()[0]


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids' next places, from the sums over all blocks: one number for each component."""
    totals = blocks.select(F.posexplode("sums").alias("place", "part")).groupBy("place").agg(F.sum("part").alias("total"))
    sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for row in totals.collect():
        sums.flat[row["place"]] = row["total"]
    counts = np.maximum(sums[:, :1], 1)
    return np.where(sums[:, :1] > 0, sums[:, 1:] // counts, centroids)
