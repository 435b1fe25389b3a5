"""Exact k-means over integer vectors whose dimensions are divided among tasks.

Every vector is stored as column blocks of ``width`` dimensions. In each round
a block's task compares it with its own slice of the centroids; the exact
partial distances are added per vector and the nearest centroid is taken. The
choice goes back to the blocks, where every block sums its own dimensions per
cluster and so moves its own slice. No task needs a whole vector or a whole
centroid, and only the centroids, of fixed size, pass through Spark's driver.

All arithmetic is in integers, so results don't depend on the number of tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.runtime import new_run_dir

#: Largest component whose squared distances still add up within 64 bits over thousands of dimensions.
LARGEST = 1 << 24


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int = 1024) -> DataFrame:
    """``vec_id``, ``values`` (floor(scale * x) of every component), ``version`` and ``times``.

    Kept are rows with an id and exactly ``dimensions`` components, none null or
    non-finite. Repeated rows become one with their number in ``times``;
    different vectors of one id stay apart by ``version``.
    """
    fits = (F.size("embedding") == dimensions) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    small = F.forall("values", lambda x: F.abs(x) <= LARGEST)
    rows = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(fits, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("values"))
    checked = F.when(small, F.col("values")).otherwise(F.raise_error(F.concat(
        F.lit(f"component beyond {LARGEST} after scaling in vector "), F.col("vec_id").cast("string"))))
    return rows.select("vec_id", checked.alias("values")).groupBy("vec_id", "values").agg(F.count(F.lit(1)).alias("times")).withColumn(
        "version", F.xxhash64("values"))


def column_blocks(vectors: DataFrame, width: int) -> DataFrame:
    """Each vector once per block of ``width`` dimensions; a short last block is filled with zeros."""
    padded = F.concat("values", F.array_repeat(F.lit(0).cast("long"), width - 1))
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size("values") - 1) / width).cast("int")),
                         lambda b: F.struct(b.alias("block"), F.slice(padded, b * width + 1, width).alias("part")))
    return vectors.select("vec_id", "version", "times", F.inline(blocks))


def nearest(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``version``, ``cluster`` and squared ``distance``; ties go to the smaller number.

    ``centroids`` has shape (blocks, clusters, width).
    """
    clusters = centroids.shape[1]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = batch.column(2).to_numpy()
            parts = batch.column(3).flatten().to_numpy().reshape(len(block), -1)
            distances = np.zeros((clusters, len(block)), np.int64)
            for b in np.unique(block):
                at = np.flatnonzero(block == b)
                for c in range(clusters):
                    distances[c, at] = np.square(parts[at] - centroids[b, c]).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, distances)], ["vec_id", "version", *names])

    names = [f"d{c}" for c in range(clusters)]
    schema = ", ".join(["vec_id long", "version long", *[f"{n} long" for n in names]])
    whole = blocks.select("vec_id", "version", "block", "part").mapInArrow(partial, schema).groupBy("vec_id", "version").agg(
        *[F.sum(n).alias(n) for n in names])
    best = F.array_min(F.array(*[F.struct(F.col(n).alias("distance"), F.lit(c).alias("cluster")) for c, n in enumerate(names)]))
    return whole.select("vec_id", "version", best.alias("best")).select("vec_id", "version", "best.cluster", "best.distance")


def moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: componentwise floor of their vectors' mean; empty clusters stay."""
    width = centroids.shape[2]
    sums = blocks.join(nearest(blocks, centroids), ["vec_id", "version"]).groupBy("block", "cluster").agg(
        F.sum("times").alias("n"), *[F.sum((F.col("part")[i] * F.col("times")).cast("decimal(38,0)")).alias(f"s{i}") for i in range(width)])
    after = centroids.copy()
    for row in sums.collect():  # one row per block and cluster
        after[row.block, row.cluster] = [int(row[f"s{i}"]) // row.n for i in range(width)]
    return after


def k_means(spark: SparkSession, vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, width: int = 16,
            seed: int = 3) -> DataFrame:
    """``vec_id``, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` of every kept vector.

    The first centroids are the vectors with the smallest SHA-256 of
    ``seed:vec_id``. After ``rounds`` moves every vector is assigned once more.
    See ``whole_vectors`` for which rows are kept; other columns are ignored
    and a repeated row is returned as often as it occurs. With fewer vectors
    than ``clusters`` each starts its own cluster; without any the result is
    empty. ``clusters`` times ``dimensions`` must fit Spark's driver.
    """
    folder = new_run_dir(spark, "k-means")
    rows = whole_vectors(vectors, dimensions)
    rows.write.parquet(f"{folder}/vectors")
    rows = spark.read.parquet(f"{folder}/vectors")
    column_blocks(rows, width).write.partitionBy("block").parquet(f"{folder}/blocks")
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = rows.orderBy(key, "values").limit(clusters).select("values").collect()
    if not first:
        return rows.select("vec_id", *[F.lit(None).cast(t).alias(n) for n, t in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"), ("centroid_sha256", "string"))])
    blocks = spark.read.schema("vec_id long, version long, times long, part array<long>, block int").parquet(f"{folder}/blocks")
    whole = np.zeros((len(first), -(-dimensions // width) * width), np.int64)
    whole[:, :dimensions] = [r["values"] for r in first]
    centroids = whole.reshape(len(first), -1, width).swapaxes(0, 1).copy()
    for _ in range(rounds):
        centroids = moved(blocks, centroids)
    nearest(blocks, centroids).write.parquet(f"{folder}/nearest")
    assigned = spark.read.parquet(f"{folder}/nearest").join(rows.select("vec_id", "version", "times"), ["vec_id", "version"])
    sizes = assigned.groupBy("cluster").agg(F.sum(F.col("distance") * F.col("times")).alias("inertia")).collect()
    flat = centroids.swapaxes(0, 1).reshape(len(first), -1)[:, :dimensions]
    marks = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in flat.tolist()]
    facts = spark.createDataFrame([(r.cluster, r.inertia, sum(s.inertia for s in sizes), marks[r.cluster]) for r in sizes],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
