"""Centroid clustering (k-means) of vectors kept as dictionaries of subvectors.

The vectors, exact whole numbers, are stored in groups of rows. In each group,
neighbouring dimensions form a block as long as the block has few distinct
subvectors; the rows hold only their codes. Nothing is lost by this. In every
round a group works out the distance of each distinct subvector to each
centroid once, and a row's distance is the sum of these by its codes. The new
centroids, too, are summed from how often a cluster uses each code. All sums
are whole numbers, so the result doesn't depend on how the rows are spread.

A vector is kept if it has the length asked for and holds neither NULL nor
non-finite components; others are left out. Every row is a vector of its own,
also a repeated one. With fewer vectors than centroids each vector starts one.
Components must lie within 2**27 / scale of zero, so that a squared distance
fits into a long; a larger one ends the job with an error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkit.llm import storage
from barkit.llm.vectors import embeddings, matrix, whole_vectors

SCALE = 1024
DIMENSIONS = 64
CENTROIDS = 8
ROUNDS = 10
SEED = 3
LIMIT = 2**27
GROUP = "vec_ids array<long>, widths array<int>, subvectors array<binary>, codes array<binary>"

Blocks = list[tuple[np.ndarray, np.ndarray]]


def blocks_of(x: np.ndarray) -> Blocks:
    """(distinct subvectors, code of each row) for consecutive blocks of
    dimensions. A block grows as long as its dictionary holds fewer numbers
    than there are rows."""
    blocks: Blocks = []
    first, codes = 0, np.zeros(len(x), np.int64)
    _, rows = np.unique(codes, return_index=True)
    for end in range(1, x.shape[1] + 1):
        values, own = np.unique(x[:, end - 1], return_inverse=True)
        _, wider_rows, wider = np.unique(codes * len(values) + own, return_index=True, return_inverse=True)
        if end - first > 1 and len(wider_rows) * (end - first) > len(x):
            blocks.append((x[rows, first : end - 1], codes))
            first = end - 1
            _, wider_rows, wider = np.unique(own, return_index=True, return_inverse=True)
        rows, codes = wider_rows, wider
    return [*blocks, (x[rows, first:], codes)]


def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of vectors as one row of dictionaries and codes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        x = matrix(batch.column("x"))
        if np.abs(x).max() >= LIMIT:
            raise ValueError(f"a component exceeds {LIMIT} after scaling: its distances may not fit into a long")
        blocks = blocks_of(x)
        yield pa.RecordBatch.from_arrays(
            [
                pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), batch.column("vec_id")),
                pa.array([[d.shape[1] for d, _ in blocks]], pa.list_(pa.int32())),
                pa.array([[d.astype("<i4").tobytes() for d, _ in blocks]]),
                pa.array([[c.astype("<i4").tobytes() for _, c in blocks]]),
            ],
            ["vec_ids", "widths", "subvectors", "codes"],
        )


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Blocks]]:
    """The ids and blocks of each stored group."""
    for batch in batches:
        for i in range(batch.num_rows):
            widths, subvectors, codes = (batch.column(c)[i].as_py() for c in ("widths", "subvectors", "codes"))
            yield batch.column("vec_ids")[i].values, [
                (np.frombuffer(d, "<i4").astype(np.int64).reshape(-1, w), np.frombuffer(c, "<i4")) for w, d, c in zip(widths, subvectors, codes)
            ]


def nearest(blocks: Blocks, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid, the first of equally near ones, and the
    squared distance to it."""
    total, first = np.zeros((len(blocks[0][1]), len(centroids)), np.int64), 0
    for subvectors, codes in blocks:
        part = centroids[:, first : first + subvectors.shape[1]]
        total += np.stack([((subvectors - c) ** 2).sum(axis=1) for c in part], axis=1)[codes]
        first += subvectors.shape[1]
    return total.argmin(axis=1), total.min(axis=1)


def first_centroids(kept: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes under the seed."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([r.x for r in kept.orderBy(key, "x").limit(count).select("x").collect()], np.int64)


def moved(encoded: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid as the mean, rounded down, of the vectors nearest to it;
    one without vectors stays. Each task sends one sum per centroid and
    dimension."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, totals = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for _, blocks in groups(batches):
            cluster, first = nearest(blocks, centroids)[0], 0
            rows += np.bincount(cluster, minlength=len(centroids))
            for subvectors, codes in blocks:
                used = np.bincount(cluster * len(subvectors) + codes, minlength=len(centroids) * len(subvectors))
                totals[:, first : first + subvectors.shape[1]] += used.reshape(len(centroids), -1) @ subvectors
                first += subvectors.shape[1]
        cluster, dimension = np.divmod(np.arange(totals.size), totals.shape[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster), pa.array(dimension), pa.array(rows[cluster]), pa.array(totals.ravel())], ["cluster", "dimension", "n", "total"]
        )

    parts = encoded.mapInArrow(sums, "cluster long, dimension long, n long, total long")
    exact = F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    after = centroids.copy()
    for r in parts.groupBy("cluster", "dimension").agg(F.sum("n").alias("n"), exact).where("n > 0").collect():
        after[r.cluster, r.dimension] = int(r.total) // r.n
    return after


def assigned(encoded: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(vec_id, cluster, distance) of every vector."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, blocks in groups(batches):
            cluster, distance = nearest(blocks, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return encoded.mapInArrow(assign, "vec_id long, cluster int, distance long")


def cluster_vectors(
    vectors: DataFrame, dimensions: int = DIMENSIONS, count: int = CENTROIDS, rounds: int = ROUNDS, scale: int = SCALE, seed: int = SEED
) -> DataFrame:
    """Each kept vector's cluster and squared distance, with the summed
    distances of its cluster and of all, and a hash of its centroid."""
    kept = whole_vectors(vectors, scale).where(F.size("x") == dimensions)
    encoded = storage.stored(kept.mapInArrow(encode, GROUP), "encoded-vectors")
    centroids = first_centroids(kept, count, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(encoded, centroids)
    found = storage.stored(assigned(encoded, centroids), "clusters")
    inertia = {r.cluster: int(r.total) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = [(i, inertia.get(i, 0), sum(inertia.values()), h) for i, h in enumerate(hashes)]
    table = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding."""
    return cluster_vectors(embeddings(spark, tables_dir))
