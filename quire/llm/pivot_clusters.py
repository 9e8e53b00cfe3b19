"""Centroid clustering of embedding vectors in exact integers, with a stored table of pivot distances.

Each vector's distances to a few fixed pivot vectors are computed and stored
once.  In every round the pivots also get their distances to the moved
centroids.  By the triangle inequality, the two distances to one pivot can't
differ by more than the vector lies from the centroid, so most centroids drop out
without being compared; only the others get an exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import fresh_location

#: Integers below this keep every squared distance within 64 bits.
LIMIT = 1 << 27
_RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"


def scaled_vectors(vectors: DataFrame, width: int, scale: int, column: str) -> DataFrame:
    """`(vec_id, components)`: each usable vector's `floor(scale * x)` as little-endian 32-bit integers."""

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = pc.equal(pc.list_value_length(batch.column(column)), width).fill_null(False)
            batch = batch.filter(fits)
            values = batch.column(column).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, width)
            with np.errstate(over="ignore", invalid="ignore"):
                values = np.floor(values * scale)
                usable = (np.abs(values) < LIMIT).all(axis=1)
            rows = values[usable].astype("<i4")
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": batch.column("vec_id").filter(pa.array(usable)),
                    "components": pa.array([row.tobytes() for row in rows], pa.binary()),
                }
            )

    return vectors.select(F.col("vec_id").cast("long"), column).mapInArrow(scaled, "vec_id long, components binary")


def _matrix(column: pa.Array, kind: str, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(-1, width)


def distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row to one point."""
    gaps = vectors - point
    return np.einsum("ij,ij->i", gaps, gaps)


def choose_pivots(points: np.ndarray, count: int) -> np.ndarray:
    """Up to `count` different points, each the farthest from those chosen before it."""
    chosen = points[:1]
    while 0 < len(chosen) < count:
        nearest = np.min([distances(points, pivot) for pivot in chosen], axis=0)
        if not nearest.max():
            break
        chosen = np.vstack([chosen, points[nearest.argmax()]])
    return chosen


def nearest_centroids(
    vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """`(cluster, squared distance)` of each vector; of equally near centroids, the first."""
    from_pivots = np.sqrt([distances(pivots, centroid) for centroid in centroids])
    slack = 1e-9 * (1 + to_pivots.max(initial=0))
    bounds = np.stack([np.abs(to_pivots - row).max(axis=1) for row in from_pivots], axis=1)
    bounds = np.maximum(bounds - slack, 0) ** 2
    cluster = bounds.argmin(axis=1)
    gaps = vectors - centroids[cluster]
    best = np.einsum("ij,ij->i", gaps, gaps)
    first = cluster.copy()
    for number, centroid in enumerate(centroids):
        left = np.flatnonzero((bounds[:, number] <= best) & (first != number))
        exact = distances(vectors[left], centroid)
        closer = (exact < best[left]) | ((exact == best[left]) & (number < cluster[left]))
        cluster[left[closer]], best[left[closer]] = number, exact[closer]
    return cluster, best


def cluster_vectors(
    vectors: DataFrame,
    k: int = 16,
    rounds: int = 3,
    seed: int = 1,
    width: int = 64,
    scale: int = 64,
    n_pivots: int = 8,
    column: str = "embedding",
) -> DataFrame:
    """`(vec_id, cluster, distance, cluster_inertia, inertia, centroid)` of each usable vector.

    Vectors take part if they have exactly `width` components, none null or
    non-finite; each component x counts as the integer `floor(scale * x)`.
    Vectors with integers of 2**27 or more are left out, as squared distances
    could then pass 64 bits.  The first centroids are the `k` vectors whose
    `<seed>:<vec_id>` has the smallest SHA-256; rows without an id come last and rows with
    one id go by their components.  With fewer vectors there are fewer
    centroids.  Each round moves every centroid to the floor of its vectors'
    mean; one without vectors stays.  `distance` is squared, `cluster_inertia` its
    sum over the cluster and `inertia` over all.  Repeated rows count each for
    itself, and a table without usable vectors gives no rows.
    """
    spark = vectors.sparkSession
    path = fresh_location(spark, "clusters")
    usable = scaled_vectors(vectors, width, scale, column)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = usable.orderBy(draw.asc_nulls_last(), "components").limit(k).toArrow().column("components")
    centroids = _matrix(starts, "<i4", width).astype(np.int64)
    if not len(centroids):
        return spark.createDataFrame([], _RESULT)
    pivots = choose_pivots(centroids, n_pivots)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("components"), "<i4", width).astype(np.int64)
            found = np.sqrt(np.stack([distances(rows, pivot) for pivot in pivots], axis=1))
            yield batch.append_column("to_pivots", pa.array([row.tobytes() for row in found], pa.binary()))

    schema = "vec_id long, components binary, to_pivots binary"
    usable.mapInArrow(measure, schema).write.parquet(f"{path}/pivots")
    table = spark.read.schema(schema).parquet(f"{path}/pivots")

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = _matrix(batch.column("components"), "<i4", width).astype(np.int64)
        to_pivots = _matrix(batch.column("to_pivots"), "<f8", len(pivots))
        return rows, *nearest_centroids(rows, to_pivots, centroids, pivots)

    def moved(centroids: np.ndarray) -> np.ndarray:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
            for batch in batches:
                rows, cluster, _ = assigned(batch, centroids)
                counts += np.bincount(cluster, minlength=len(centroids))
                for number in np.unique(cluster):
                    sums[number] += rows[cluster == number].sum(axis=0)
            yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(sums)), "n": counts, "sums": list(sums)})

        parts = table.mapInArrow(add_up, "cluster long, n long, sums array<long>")
        totals = (
            parts.where(F.col("n") > 0)
            .select("cluster", "n", F.posexplode("sums").alias("place", "part"))
            .groupBy("cluster", "place")
            .agg(F.sum("part").alias("total"), F.sum("n").alias("n"))
        )
        centroids = centroids.copy()
        for row in totals.collect():
            centroids[row.cluster, row.place] = row.total // row.n
        return centroids

    for _ in range(rounds):
        centroids = moved(centroids)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assigned(batch, centroids)
            yield pa.RecordBatch.from_pydict(
                {"vec_id": batch.column("vec_id"), "cluster": cluster.astype(np.int32), "distance": distance}
            )

    schema = "vec_id long, cluster int, distance long"
    table.mapInArrow(settle, schema).write.parquet(f"{path}/assigned")
    found = spark.read.schema(schema).parquet(f"{path}/assigned")
    inertias = {row.cluster: row.inertia for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(c, inertia, sum(inertias.values()), centroids[c].tolist()) for c, inertia in inertias.items()]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    # One row for each of the k clusters.
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
