"""Cluster vectors around centroids, with exact results and few distances.

Components are scaled to integers, so distances and means are exact.  Each vector
is stored once with its cluster and its margin: how much farther its second
nearest centroid was than its nearest.  When centroids move, a cluster's vectors
still lie in the old sphere around its centroid.  For that sphere, geometry in the
plane of its centre and another centroid's move bounds how much nearer that
centroid can have come, mostly by much less than it moved.  Vectors with a larger
margin than this keep their cluster unseen; only the others are compared with all
centroids again.  The table is sorted by cluster and margin, so that Parquet skips
the pages of vectors that are sure.
"""

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrecon.llm.shipping import ship_package
from adrecon.llm.staging import staged

SCALE = 1024
LARGEST = 1 << 26  # beyond this, squared distances may pass 64 bits
# Share of the vectors in doubt from which all margins are measured anew.
MOSTLY_SURE = 0.3
_SLACK = 1e-6  # more than the rounding errors of distances in floating point


def scaled_vectors(vectors: DataFrame, size: int, key: str, vector: str) -> DataFrame:
    """Key and integer components ``floor(SCALE * x)`` of the vectors with
    ``size`` components that are all finite."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    usable = (F.size(vector) == size) & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    kept = vectors.where(usable).select(F.col(key).alias("key"), whole.alias("vector"))
    return kept.where(F.forall("vector", lambda x: F.abs(x) <= LARGEST))


def _matrix(column: pa.ListArray, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    distances = np.empty((len(vectors), len(centroids)), dtype=np.int64)
    for i, centroid in enumerate(centroids):
        apart = vectors - centroid
        distances[:, i] = np.einsum("ij,ij->i", apart, apart)
    return distances


def _assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Key, vector, cluster, squared distance and margin of every vector."""
    size = centroids.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = _squared_distances(_matrix(batch.column("vector"), size), centroids)
            cluster = distances.argmin(axis=1)
            nearest = distances[np.arange(len(distances)), cluster]
            distances[np.arange(len(distances)), cluster] = np.iinfo(np.int64).max
            margin = np.sqrt(distances.min(axis=1, initial=np.iinfo(np.int64).max)) - np.sqrt(nearest)
            added = [pa.array(cluster, pa.int32()), pa.array(nearest, pa.int64()), pa.array(margin, pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "cluster", "distance", "margin"])

    kind = vectors.schema["key"].dataType.simpleString()
    schema = "key {0}, vector array<long>, cluster int, distance long, margin double".format(kind)
    return vectors.select("key", "vector").mapInArrow(assign, schema)


def _sums(vectors: DataFrame, cluster: Column, centroids: int, size: int, weight: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Number and componentwise sum of each cluster's vectors as exact Python
    integers, summed up by component on the cluster."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((centroids, size + 1), dtype=np.int64)
        for batch in batches:
            rows, of = _matrix(batch.column("vector"), size), batch.column("cluster").to_numpy()
            for i in np.unique(of):
                totals[i, :size] += rows[of == i].sum(axis=0)
                totals[i, size] += np.count_nonzero(of == i)
        places = np.indices(totals.shape).reshape(2, -1)
        columns = [pa.array(places[0]), pa.array(places[1]), pa.array(totals.ravel())]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "place", "total"])

    parts = vectors.select("vector", cluster.alias("cluster")).mapInArrow(add_up, "cluster long, place long, total long")
    totals = np.zeros((centroids, size + 1), dtype=object)
    # One row per centroid and component.
    for row in parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        totals[row["cluster"], row["place"]] = weight * int(row["total"])
    return totals[:, size], totals[:, :size]


def _approach(centre: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray) -> float:
    """How much nearer to a point of a sphere a centroid can have come by moving
    from ``old`` to ``new``, at most.

    Seen from the middle of the move, a point in direction t from the move's own
    gains at most ``cos(t)`` times the move's length.  The sphere fills an angle
    around its centre's direction; the part of it nearest to the move's
    direction counts.
    """
    move = new - old
    length = float(np.linalg.norm(move))
    away = centre - (old + new) / 2
    distance = float(np.linalg.norm(away))
    if length == 0 or distance <= radius:
        return length
    direction = math.acos(max(-1.0, min(1.0, float(away @ move) / (distance * length))))
    nearest = max(0.0, direction - math.asin(radius / distance))
    return length * max(0.0, math.cos(nearest))


def doubtful_margins(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For each cluster, the margin up to which its vectors may have come nearer
    to another centroid since ``old``; ``radii`` are those of the old spheres."""
    old, new = old.astype(float), new.astype(float)
    limits = np.linalg.norm(new - old, axis=1)
    for i in range(len(old)):
        others = [_approach(old[i], radii[i], old[j], new[j]) for j in range(len(old)) if j != i]
        limits[i] += max(others, default=0.0)
    return limits * (1 + _SLACK) + _SLACK * (1 + np.abs(old).max(initial=0))


def _measured(vectors: DataFrame, centroids: np.ndarray) -> tuple[DataFrame, np.ndarray, np.ndarray, np.ndarray]:
    """All vectors with their clusters and margins, and each cluster's radius,
    number and sum of vectors."""
    table = staged(_assigned(vectors, centroids).sortWithinPartitions("cluster", "margin"))
    radii = np.zeros(len(centroids))
    for row in table.groupBy("cluster").agg(F.max("distance").alias("largest")).collect():
        radii[row["cluster"]] = math.sqrt(row["largest"]) * (1 + _SLACK)
    return table, radii, *_sums(table, F.col("cluster"), *centroids.shape)


def _moved_centroids(centroids: np.ndarray, numbers: np.ndarray, sums: np.ndarray) -> np.ndarray:
    rows = [[total // number for total in row] if number else old for old, number, row in zip(centroids.tolist(), numbers, sums)]
    return np.array(rows, dtype=np.int64)


def fit_centroids(vectors: DataFrame, centroids: np.ndarray, rounds: int) -> np.ndarray:
    """Move ``centroids`` to the mean of their vectors, rounded down, ``rounds``
    times.  ``vectors`` has key and vector, as ``scaled_vectors`` returns them.

    Every vector belongs to its nearest centroid, of equally near ones to the
    first; a centroid without vectors stays.
    """
    at_measure = None
    for _ in range(rounds):
        doubtful = None
        if at_measure is not None:
            limits = doubtful_margins(at_measure, centroids, radii)
            doubtful = F.lit(False)
            for i, limit in enumerate(limits.tolist()):
                doubtful = doubtful | ((F.col("cluster") == i) & (F.col("margin") <= limit))
            if table.where(doubtful).count() > MOSTLY_SURE * sum(numbers):
                doubtful = None
        if doubtful is None:
            at_measure = centroids
            table, radii, numbers, sums = _measured(vectors, centroids)
            new_numbers, new_sums = numbers, sums
        else:
            before = table.where(doubtful)
            left = _sums(before, F.col("cluster"), *centroids.shape, weight=-1)
            joined = _sums(_assigned(before, centroids), F.col("cluster"), *centroids.shape)
            new_numbers, new_sums = numbers + left[0] + joined[0], sums + left[1] + joined[1]
        moved = _moved_centroids(centroids, new_numbers, new_sums)
        if np.array_equal(moved, centroids):
            break
        centroids = moved
    return centroids


def cluster_vectors(
    vectors: DataFrame,
    clusters: int,
    rounds: int,
    size: int,
    seed: int = 0,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """One row per usable vector: key, cluster, distance (squared), the sums
    of these over its cluster and over all, and its centroid's digest.

    The first centroids are the vectors whose digests of seed and key are the
    smallest.  Vectors that are null or of another size, and those with null,
    non-finite or huge components, are left out.  Repeated rows count
    again; with fewer vectors than ``clusters`` each starts one.
    """
    ship_package(vectors.sparkSession)
    usable = staged(scaled_vectors(vectors, size, key, vector))
    draw = F.sha2(F.concat(F.lit("{0}:".format(seed)), F.col("key").cast("string")), 256)
    first = usable.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], dtype=np.int64).reshape(-1, size)
    if len(centroids):
        centroids = fit_centroids(usable, centroids, rounds)
    digests = [(i, hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()) for i, row in enumerate(centroids.tolist())]
    found = staged(_assigned(usable, centroids).select("key", "cluster", "distance"))
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = found.agg(F.sum("distance")).first()[0]
    named = vectors.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string")
    # One row per cluster.
    described = F.broadcast(inertia.join(named, "cluster"))
    return found.join(described, "cluster").select(
        F.col("key").alias(key),
        "cluster",
        "distance",
        "cluster_inertia",
        F.lit(total).cast("long").alias("inertia"),
        "centroid_sha256",
    )
