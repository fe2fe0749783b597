"""Centroid clustering of vectors that are stored as codes into dictionaries of subvectors.

Components become whole steps, so all sums are exact. Vectors are packed some thousand at a time: each
block of neighbouring dimensions gets a dictionary of its distinct subvectors, and a vector keeps one
code per block. A round computes the distance from every dictionary entry to every centroid once; a
vector's distance is the sum of its codes' distances, and a centroid's new place comes from how often
its vectors use each entry. Spark adds up the packs' sums; only the centroids reach the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.llm import tokens
from anemo.llm.store import written

DIMENSIONS = 64
CLUSTERS = 40
ROUNDS = 5
#: Whole steps that a component of 1 has.
STEPS = 256
#: Neighbouring dimensions that share a dictionary.
BLOCK = 2
#: Components are held to this many steps, so that every squared distance fits a long.
FURTHEST = 1 << 27

PACK_SCHEMA = "ids array<bigint>, codes binary, entries binary, sizes array<int>"
SUMS_SCHEMA = "cluster int, n bigint, sums array<bigint>"


def whole_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", dimensions: int = DIMENSIONS) -> DataFrame:
    """(id, vector) of the vectors with ``dimensions`` finite components, in whole steps."""
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    steps = F.transform("vector", lambda x: F.greatest(F.lit(-FURTHEST), F.least(F.lit(FURTHEST), F.floor(x * STEPS))).cast("int"))
    found = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    return found.where((F.size("vector") == dimensions) & usable).select("id", steps.alias("vector"))


def _pack(batches):
    """One row for each batch of vectors."""
    for batch in batches:
        if not batch.num_rows:
            continue
        vectors = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
        codes, entries = [], []
        for at in range(0, vectors.shape[1], BLOCK):
            found, code = np.unique(vectors[:, at : at + BLOCK], axis=0, return_inverse=True)
            codes.append(code.reshape(-1).astype(np.int32))
            entries.append(found)
        columns = [
            tokens.list_array(batch.column(0), np.array([0, batch.num_rows]), pa.int64()),
            pa.array([np.stack(codes).tobytes()], pa.binary()),
            pa.array([b"".join(e.astype(np.int32).tobytes() for e in entries)], pa.binary()),
            pa.array([[len(e) for e in entries]], pa.list_(pa.int32())),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["ids", "codes", "entries", "sizes"])


def _blocks(codes: bytes, entries: bytes, sizes: list[int], dimensions: int):
    """(first dimension, codes, dictionary) of each block of a pack."""
    codes, entries, used = np.frombuffer(codes, np.int32).reshape(len(sizes), -1), np.frombuffer(entries, np.int32), 0
    for k, size in enumerate(sizes):
        width = min(BLOCK, dimensions - k * BLOCK)
        yield k * BLOCK, codes[k], entries[used : used + size * width].reshape(size, width).astype(np.int64)
        used += size * width


def nearest(blocks, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (the first of equals) and its squared distance."""
    total = 0
    for at, codes, entries in blocks:
        apart = entries[:, None, :] - centroids[None, :, at : at + entries.shape[1]]
        total = total + (apart * apart).sum(axis=2)[codes]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(cluster)), cluster]


def _rows(batch, dimensions: int):
    for ids, codes, entries, sizes in zip(*batch.columns):
        yield ids.values, list(_blocks(codes.as_py(), entries.as_py(), sizes.as_py(), dimensions))


def _cluster_sums(centroids: np.ndarray):
    """For each pack, the number of vectors of each centroid and the sums of their components."""
    n, dimensions = centroids.shape

    def cluster_sums(batches):
        for batch in batches:
            for _, blocks in _rows(batch, dimensions):
                cluster, _ = nearest(blocks, centroids)
                uses = [np.bincount(cluster * len(entries) + codes, minlength=n * len(entries)).reshape(n, -1) @ entries for _, codes, entries in blocks]
                sums, counts = np.concatenate(uses, axis=1), np.bincount(cluster, minlength=n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(n, dtype=np.int32)), pa.array(counts), pa.array(sums.tolist(), pa.list_(pa.int64()))], names=["cluster", "n", "sums"]
                )

    return cluster_sums


def _assign(centroids: np.ndarray):
    def assign(batches):
        for batch in batches:
            for ids, blocks in _rows(batch, centroids.shape[1]):
                cluster, distance = nearest(blocks, centroids)
                yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"])

    return assign


def _moved(packs: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the floor of the mean of its vectors; those without any stay."""
    sums = packs.mapInArrow(_cluster_sums(centroids), SUMS_SCHEMA).where("n > 0")
    totals = sums.groupBy("cluster").agg(F.sum("n").alias("n"), *(F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(centroids.shape[1])))
    moved = centroids.copy()
    for row in totals.collect():  # one row for each centroid
        moved[row["cluster"]] = [s // row["n"] for s in row[2:]]
    return moved


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    seed: int = 2,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    dimensions: int = DIMENSIONS,
) -> tuple[DataFrame, DataFrame]:
    """(id, cluster, distance) of each usable vector after ``rounds`` rounds, and (cluster, centroid).

    Vectors of another length, or with a null, infinite or NaN component, are left out. The first
    centroids are the vectors with the smallest SHA-256 of ``seed:id``; with fewer vectors than
    ``clusters`` there are fewer centroids. Vectors without an id are clustered but never start a
    centroid (without any id there is no result). Repeated rows count as often as they occur.
    Distances are squared and in whole steps, 1/256 of a unit; ties go to the smaller cluster number.
    """
    whole = whole_vectors(vectors, id_column, vector_column, dimensions)
    spark, digest = whole.sparkSession, F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256)
    packs = written(whole.mapInArrow(_pack, PACK_SCHEMA), "vector-packs")
    first = whole.where("id is not null").orderBy(digest, "vector").limit(clusters).collect()
    schema, place_schema = "id bigint, cluster int, distance bigint", "cluster int, centroid array<bigint>"
    if not first:
        return spark.createDataFrame([], schema), spark.createDataFrame([], place_schema)
    centroids = np.array([row["vector"] for row in first], np.int64)
    for _ in range(rounds):
        before, centroids = centroids, _moved(packs, centroids)
        if (before == centroids).all():
            break
    return packs.mapInArrow(_assign(centroids), schema), spark.createDataFrame(list(enumerate(centroids.tolist())), place_schema)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector of ``embeddings`` with its cluster, and how closely the clusters fit."""
    members, places = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    members = written(members, "vector-clusters")
    fits = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = fits.agg(F.sum("cluster_inertia").alias("inertia"))
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256")
    # One row for each centroid, so the sides that are broadcast have a fixed size.
    fits = fits.join(F.broadcast(places), "cluster").crossJoin(F.broadcast(total)).select("cluster", "cluster_inertia", "inertia", digest)
    return members.join(F.broadcast(fits), "cluster").select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
