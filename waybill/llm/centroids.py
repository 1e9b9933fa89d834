"""Exact k-means over integer vectors, with most distances ruled out by a projection.

A few pivots span a simplex. A vector's distances to them, worked out once and stored, place it
as the apex over that simplex: the coordinates of its foot, and its height. Of two vectors only
the angle between the heights is unknown, so the apexes' distance with both heights on one side
is never more than the true distance, and with the heights on opposite sides never less. In each
round a centroid whose least distance exceeds another's greatest is out; the rest are compared
exactly, in integers, so the result doesn't depend on rounding or on how rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.text import read_table, stored

DIMENSIONS, SCALE, CLUSTERS, ROUNDS = 64, 1024, 8, 10
# The seed that picks the first centroids, by hashes of it and the vectors' ids.
SEED = 3
# A pivot nearer than this share of its distance to the span of those before it adds nothing but rounding.
FLAT = 1e-2
# Bounds are widened by this share of the squared distances they come from; rounding is far smaller.
SLACK = 1e-6


@dataclass
class Simplex:
    """Pivots and what turns distances to them into apex coordinates."""

    pivots: np.ndarray  # (m, dimensions), integers
    inverse: np.ndarray  # (m - 1, m - 1), of the pivots' own coordinates

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates of the foot, then the height, then the squared distance to the first pivot."""
        to = np.stack([((vectors - p) ** 2).sum(axis=1) for p in self.pivots], 1).astype(float)
        sides = ((self.pivots[1:] - self.pivots[0]) ** 2).sum(axis=1).astype(float)
        foot = (to[:, :1] + sides - to[:, 1:]) / 2 @ self.inverse.T
        height = np.sqrt(np.maximum(to[:, 0] - (foot ** 2).sum(axis=1), 0))
        return np.column_stack([foot, height, to[:, 0]])


def spanned(candidates: np.ndarray) -> Simplex:
    """A simplex of those candidates that are well apart from the span of the earlier ones."""
    chosen, axes = [0], np.zeros((0, candidates.shape[1]))
    for i in range(1, len(candidates)):
        side = (candidates[i] - candidates[0]).astype(float)
        rest = side - axes.T @ (axes @ side)
        rest -= axes.T @ (axes @ rest)
        if np.linalg.norm(rest) > FLAT * np.linalg.norm(side):
            chosen.append(i)
            axes = np.vstack([axes, rest / np.linalg.norm(rest)])
    pivots = candidates[chosen]
    return Simplex(pivots, np.linalg.inv((pivots[1:] - pivots[0]).astype(float) @ axes.T))


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the nearest centroid, the first of equals, and the exact squared distance."""
    others = simplex.apexes(centroids)
    feet = ((apexes[:, None, :-2] - others[None, :, :-2]) ** 2).sum(axis=2)
    slack = SLACK * (apexes[:, None, -1] + others[None, :, -1])
    least = feet + (apexes[:, None, -2] - others[None, :, -2]) ** 2 - slack
    most = feet + (apexes[:, None, -2] + others[None, :, -2]) ** 2 + slack
    left = least <= most.min(axis=1, keepdims=True)
    exact = np.full(left.shape, np.iinfo(np.int64).max)
    for k in range(len(centroids)):
        rows = np.flatnonzero(left[:, k])
        exact[rows, k] = ((vectors[rows] - centroids[k]) ** 2).sum(axis=1)
    found = exact.argmin(axis=1)
    return found, exact[np.arange(len(found)), found]


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """The lists of a column, all of one length, as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def integer_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """The usable vectors as vec_id and `parts`, floor(scale * component).

    Vectors that are null, of another length, or hold null or non-finite components are left out,
    and so are those with parts so large that a squared distance could exceed 64 bits.
    """
    bound = int((2 ** 61 / dimensions) ** 0.5) // 2
    parts = F.transform("embedding", lambda x: x.cast("double") * scale)
    usable = F.forall("parts", lambda x: F.coalesce(F.abs(x) < bound, F.lit(False)) & ~F.isnan(x))
    return (vectors.where(F.size("embedding") == dimensions).select(F.col("vec_id").cast("long").alias("vec_id"), parts.alias("parts"))
            .where(usable).select("vec_id", F.transform("parts", lambda x: F.floor(x).cast("int")).alias("parts")))


def cluster(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED,
            dimensions: int = DIMENSIONS, scale: int = SCALE) -> tuple[DataFrame, list[list[int]]]:
    """Assign each usable vector to one of `clusters` centroids: (vec_id, cluster, distance) and the centroids.

    The first centroids are the vectors whose SHA-256 of "seed:vec_id" comes first. A round gives
    each vector to the nearest centroid, the first of equals, and moves each centroid that has
    vectors to the floor of their mean; a last assignment follows. Fewer vectors than clusters
    make fewer centroids, none an empty result. Repeated rows and null ids count as rows like
    any others; other columns are ignored.
    """
    spark = vectors.sparkSession
    whole = integer_vectors(vectors, dimensions, scale)
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = [r["parts"] for r in whole.orderBy(key, "parts").limit(clusters).collect()]
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), []
    simplex = spanned(np.array(first, np.int64))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                apexes = simplex.apexes(_matrix(batch.column("parts"), np.int64))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(apexes), pa.list_(pa.float64()))], names=["vec_id", "parts", "apex"])

    placed = stored(whole.mapInArrow(place, "vec_id long, parts array<int>, apex array<double>"), "apexes")

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
        for batch in batches:
            if len(batch):
                own = _matrix(batch.column("parts"), np.int64)
                yield batch.column("vec_id"), own, *nearest(own, _matrix(batch.column("apex"), float), centroids, simplex)

    def moved(centroids: np.ndarray) -> np.ndarray:
        def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
            for _, own, found, _ in assigned(batches, centroids):
                counts += np.bincount(found, minlength=len(centroids))
                for k in np.unique(found):
                    sums[k] += own[found == k].sum(axis=0)
            # The count stands behind the sums, as one more component.
            rows = np.column_stack([sums, counts])
            k, at = np.nonzero(rows)
            yield pa.RecordBatch.from_arrays([pa.array(k, pa.int32()), pa.array(at, pa.int32()), pa.array(rows[k, at])], names=["cluster", "at", "value"])

        # One row for each component of each centroid, however many vectors there are.
        sums = (placed.select("vec_id", "parts", "apex").mapInArrow(total, "cluster int, at int, value long")
                .groupBy("cluster", "at").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect())
        value = {(r["cluster"], r["at"]): int(r["value"]) for r in sums}
        return np.array([[value.get((k, at), 0) // value[k, dimensions] for at in range(dimensions)] if (k, dimensions) in value else old
                         for k, old in enumerate(centroids.tolist())], np.int64)

    centroids = np.array(first, np.int64)
    for _ in range(rounds):
        before, centroids = centroids, moved(centroids)
        if (before == centroids).all():  # nor would a further round change anything
            break

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, found, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(found, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return placed.mapInArrow(final, "vec_id long, cluster int, distance long"), centroids.tolist()


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's cluster and squared distance, the summed distances, and its centroid's checksum."""
    found, centroids = cluster(read_table(spark, folder, "embeddings"))
    found = stored(found, "clustered")
    number = F.sum(F.col("distance").cast("decimal(38,0)"))
    sums = {r["cluster"]: int(r["s"]) for r in found.groupBy("cluster").agg(number.alias("s")).collect()}
    about = spark.createDataFrame(
        [(k, sums.get(k, 0), sum(sums.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each centroid.
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
