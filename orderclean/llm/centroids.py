"""Clusters of vectors around centroids, with every distance exact.

Vectors are rounded to whole numbers, so that sums and distances have no rounding error and every run
and every way of splitting the rows gives the same clusters.

Most distances are never computed.  Each vector's distances to a few fixed pivots are measured once and
kept as the coordinates of an apex above the simplex that the pivots span.  The straight distance between
two apexes is at most that of their vectors, and with one apex mirrored to the other side of the simplex it
is at least that.  A centroid whose lower bound exceeds another one's upper bound cannot be the nearest; the
centroids that remain are compared by exact whole-number distances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderclean.llm.common import read, written

SCALE = 1024
PIVOTS = 8
# A pivot must stand this far above the simplex of those before it, as a part of the longest edge: flatter ones only add rounding error.
LEAST_HEIGHT = 0.1
# Bounds are widened by this part of the squared lengths they come from, far more than their rounding error.
MARGIN = 1e-6
# With components up to this size, squared distances in 64 dimensions fit 63 bits.
LARGEST = 2**27


@dataclass(frozen=True)
class Simplex:
    """Pivots as whole-number vectors, and their coordinates: row i has i coordinates that are not zero."""

    pivots: np.ndarray
    corners: np.ndarray

    @staticmethod
    def of(vectors: np.ndarray) -> Simplex:
        """The simplex of the first ``PIVOTS`` vectors that stand clear of those before them."""
        chosen: list[int] = []
        corners = np.zeros((0, 0))
        points = vectors.astype(np.float64)
        edge = max((float(np.linalg.norm(p - points[0])) for p in points), default=0.0)
        for i, point in enumerate(points):
            apex = Simplex(vectors[chosen], corners).apexes(vectors[i : i + 1])[0] if chosen else np.zeros(0)
            if not chosen or apex[-1] > LEAST_HEIGHT * edge:
                corners = np.pad(corners, ((0, 1), (0, len(chosen) - corners.shape[1])))
                corners[-1, :] = apex
                chosen.append(i)
            if len(chosen) == PIVOTS:
                break
        return Simplex(vectors[chosen], corners)

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """One apex per vector: its place above the simplex, with its height last, from its distances to the pivots."""
        squared = np.stack([((vectors.astype(np.float64) - p) ** 2).sum(axis=1) for p in self.pivots], axis=1)
        apexes = np.zeros_like(squared)
        for i in range(1, len(self.pivots)):
            corner = self.corners[i]
            known = apexes[:, : i - 1] @ corner[: i - 1]
            apexes[:, i - 1] = (squared[:, 0] - squared[:, i] + corner @ corner - 2 * known) / (2 * corner[i - 1])
        apexes[:, -1] = np.sqrt(np.maximum(squared[:, 0] - (apexes[:, :-1] ** 2).sum(axis=1), 0))
        return apexes


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to each vector's nearest centroid; the smaller number wins a tie."""
    lower = np.stack([((apexes - c) ** 2).sum(axis=1) for c in centroid_apexes], axis=1)
    upper = lower + 4 * np.outer(apexes[:, -1], centroid_apexes[:, -1])
    margin = MARGIN * (1 + (apexes**2).sum(axis=1) + (centroid_apexes**2).sum(axis=1).max())
    possible = lower <= (upper.min(axis=1) + margin)[:, None]
    number = np.zeros(len(vectors), np.int32)
    distance = np.full(len(vectors), np.iinfo(np.int64).max)
    for k, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, k])
        exact = ((vectors[rows].astype(np.int64) - centroid) ** 2).sum(axis=1)
        closer = exact < distance[rows]
        number[rows[closer]], distance[rows[closer]] = k, exact[closer]
    return number, distance


def _packed(matrix: np.ndarray) -> pa.Array:
    """Each row of ``matrix`` as one binary value."""
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * (matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(matrix), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(np.ascontiguousarray(matrix).tobytes())])


def _unpacked(column: pa.Array, kind: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def _whole_numbers(column: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can be used, and their components as floor(``SCALE`` * x)."""
    right = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), dimensions), False).to_numpy(zero_copy_only=False))
    values = column.take(pa.array(right)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    with np.errstate(invalid="ignore", over="ignore"):
        scaled = np.floor(SCALE * values)
        sound = (np.abs(scaled) < LARGEST).all(axis=1)
    return right[sound], scaled[sound].astype(np.int32)


def whole_number_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", dimensions: int = 64) -> DataFrame:
    """(vec_id, packed) of all vectors with exactly ``dimensions`` components that are numbers.

    Left out are null vectors, those of another length, and those with a null, NaN or infinite component or
    one beyond +-2^17, whose distances would not fit a long.
    """
    source = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, numbers = _whole_numbers(batch.column("vector"), dimensions)
            yield pa.record_batch([batch.column("vec_id").take(pa.array(rows)), _packed(numbers)], ["vec_id", "packed"])

    return source.mapInArrow(convert, "vec_id long, packed binary")


def _first_centroids(whole: DataFrame, k: int, seed: int, dimensions: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes; rows without an id come last, equal ids in order of their components."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(order.asc_nulls_last(), "packed").limit(k).collect()
    return np.array([np.frombuffer(r["packed"], np.int32) for r in first], np.int64).reshape(-1, dimensions)


def _with_apexes(whole: DataFrame, simplex: Simplex, dimensions: int) -> DataFrame:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.apexes(_unpacked(batch.column("packed"), np.int32, dimensions))
            yield pa.record_batch([*batch.columns, _packed(apexes)], ["vec_id", "packed", "apex"])

    return whole.mapInArrow(place, "vec_id long, packed binary, apex binary")


def _moved(placed: DataFrame, centroids: np.ndarray, simplex: Simplex) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down; one without vectors stays.

    Tasks add up their own vectors, so Spark sums a few rows per task and the driver gets one per centroid.
    """
    k, dimensions = centroids.shape
    centroid_apexes = simplex.apexes(centroids)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            vectors, apexes = _unpacked(batch.column("packed"), np.int32, dimensions), _unpacked(batch.column("apex"), np.float64, len(simplex.pivots))
            number, _ = nearest(vectors, apexes, centroids, centroid_apexes)
            counts += np.bincount(number, minlength=k)
            for i in np.unique(number):
                sums[i] += vectors[number == i].sum(axis=0, dtype=np.int64)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used.astype(np.int32)), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    parts = placed.mapInArrow(add_up, "cluster int, n long, sums array<long>")
    exact = lambda c: F.sum(c.cast("decimal(38,0)"))
    totals = parts.groupBy("cluster").agg(exact(F.col("n")).alias("n"), F.array(*[exact(F.col("sums")[i]) for i in range(dimensions)]).alias("sums"))
    moved = centroids.copy()
    for row in totals.collect():
        moved[row["cluster"]] = [int(s) // int(row["n"]) for s in row["sums"]]
    return moved


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, vec_id: str = "vec_id", vector: str = "embedding", dimensions: int = 64) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of every usable vector, and the final centroids in units of 1 / ``SCALE``.

    The first centroids are ``k`` vectors drawn by a hash of ``seed`` and id.  Each round gives every vector
    to its nearest centroid and moves the centroids to the means; rounds end early once no centroid moves,
    as all further ones would repeat it.  ``distance`` is squared.  Fewer than ``k`` usable vectors make fewer
    clusters, and none an empty result.  Repeated rows and ids are kept and count each time.  Other columns
    are not returned.
    """
    whole = written(whole_number_vectors(vectors, vec_id, vector, dimensions), "whole-number-vectors")
    centroids = _first_centroids(whole, k, seed, dimensions)
    if not len(centroids):
        return whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    simplex = Simplex.of(centroids)
    placed = written(_with_apexes(whole, simplex, dimensions), "placed-vectors")
    for _ in range(rounds):
        before, centroids = centroids, _moved(placed, centroids, simplex)
        if (before == centroids).all():
            break
    centroid_apexes = simplex.apexes(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, apexes = _unpacked(batch.column("packed"), np.int32, dimensions), _unpacked(batch.column("apex"), np.float64, len(simplex.pivots))
            number, distance = nearest(vectors, apexes, centroids, centroid_apexes)
            yield pa.record_batch([batch.column("vec_id"), pa.array(number), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return placed.mapInArrow(assign, "vec_id long, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster and distance of every embedding, with the summed distances and a digest of its centroid."""
    assigned, centroids = cluster(read(spark, tables_dir, "embeddings"))
    assigned = written(assigned, "clusters")
    digests = [(i, sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    every = sums.agg(F.sum("cluster_inertia").alias("inertia"))
    about = sums.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster").join(every, F.lit(True))
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
