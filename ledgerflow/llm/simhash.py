"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint has one bit per bit of its shingles' 64-bit hashes,
set when more than half of the hashes set it. Two documents are linked when
their fingerprints differ in at most ``radius`` bits.

Candidates come from a *covering* family of bit masks. Every bit position gets
a non-zero code of ``radius + 1`` bits, and mask ``v`` keeps the positions
whose code has an odd overlap with ``v``. For any ``radius`` positions there is
a ``v`` with an even overlap with all of their codes, so every pair within the
radius agrees on all bits of at least one mask: no pair is missed.

Buckets hold distinct fingerprints only, so exact copies cost one entry. Within
a bucket only a spanning set of links leaves the task, never all pairs. A
bucket above ``bucket_limit`` fingerprints is divided by a second, independent
family; what remains free then is about a quarter of the bits.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.graph import connected_components
from ledgerflow.runtime import new_run_dir

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a UTF-8 text; 0 for a text without words."""
    words = (text or b"").lower().split()  # bytes methods know ASCII letters and white space only
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n = len(words) - width + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    ones = np.zeros(64, np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        part = np.fromiter(hashes, "<u8", min(SHINGLES_AT_ONCE, n - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (the 64 bits as a signed long) of every row of ``docs``."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(marks.view(np.int64))], ["doc_id", "text_hash", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary"))
    return rows.mapInArrow(of_batches, "doc_id long, text_hash long, fingerprint long")


def covering_masks(radius: int, seed: int, bits: int = 64) -> list[int]:
    """Masks such that any ``radius`` bit positions lie outside at least one of them."""
    codes = [i % ((1 << radius + 1) - 1) + 1 for i in range(bits)]
    random.Random(seed).shuffle(codes)
    return [sum(1 << i for i, c in enumerate(codes) if (c & v).bit_count() % 2) for v in range(1, 1 << radius + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _in_buckets(nodes: DataFrame, masks: list[int], table: str, bucket: str, keep: list[str]) -> DataFrame:
    """``nodes`` once per mask, with the mask's number and the fingerprint's bits under it."""
    options = F.array(*[F.struct(F.lit(i).alias(table), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias(bucket))
                        for i, m in enumerate(masks)])
    return nodes.select(*keep, "node", "fingerprint", F.inline(options))


def spanning_links(nodes: np.ndarray, marks: np.ndarray, radius: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect exactly the fingerprints reachable from each other within ``radius`` bits a step."""
    found, left = [], np.arange(len(marks))
    reached: list[int] = []
    while len(left):
        if reached:
            at = reached.pop()
        else:
            at, left = left[0], left[1:]
        near = np.bitwise_count(marks[left] ^ marks[at]) <= radius
        if near.any():
            found.append((np.repeat(nodes[at], near.sum()), nodes[left[near]]))
            reached += left[near].tolist()
            left = left[~near]
    return found


def _links(buckets: DataFrame, keys: list[str], radius: int) -> DataFrame:
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column(0):
                nodes = members.values.field("node").to_numpy()
                marks = members.values.field("fingerprint").to_numpy().view(np.uint64)
                for a, b in spanning_links(nodes, marks, radius):
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    grouped = buckets.groupBy(*keys).agg(F.collect_list(F.struct("node", "fingerprint")).alias("members"))
    return grouped.where(F.size("members") > 1).select("members").mapInArrow(of_batches, "a long, b long")


def near_links(nodes: DataFrame, radius: int = 3, bucket_limit: int = 16_384) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct fingerprints of ``nodes`` within ``radius`` bits.

    ``nodes`` has a unique ``node`` and ``fingerprint`` per row.
    """
    first, second = covering_masks(radius, seed=1), covering_masks(radius, seed=2)
    rows = _in_buckets(nodes, first, "table", "bucket", [])
    shared = rows.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    rows = rows.join(shared, ["table", "bucket"])
    divided = _in_buckets(rows.where(F.col("members") > bucket_limit), second, "table_2", "bucket_2", ["table", "bucket"])
    return _links(rows.where(F.col("members") <= bucket_limit), ["table", "bucket"], radius).unionByName(
        _links(divided, ["table", "bucket", "table_2", "bucket_2"], radius))


def _grouped(spark: SparkSession, docs: DataFrame, shingle_words: int, radius: int, bucket_limit: int) -> DataFrame:
    """The ``fingerprints`` of ``docs`` with ``group``, the smallest fingerprint reachable over links, and ``component_id``, the group's smallest id."""
    folder = new_run_dir(spark, "simhash")
    fingerprints(docs, shingle_words).write.parquet(f"{folder}/fingerprints")
    marks = spark.read.parquet(f"{folder}/fingerprints")
    marks.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("least")).withColumn(
        "node", F.col("fingerprint")).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    near_links(nodes, radius, bucket_limit).write.parquet(f"{folder}/links")
    smallest = connected_components(spark, spark.read.parquet(f"{folder}/links"))
    named = nodes.join(smallest, "node", "left").select("fingerprint", "least", F.coalesce("component", "node").alias("group"))
    ids = named.groupBy("group").agg(F.min("least").alias("component_id"))
    return marks.join(named.join(ids, "group").drop("least"), "fingerprint", "left")


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, radius: int = 3,
                          bucket_limit: int = 16_384) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, itself
    included. Null, empty and blank texts have fingerprint zero and are linked
    like any other. Repeated rows are returned as often as they occur. A row
    without a ``doc_id`` takes the component of its fingerprint, or null when
    no row with an id has that fingerprint. Other columns are ignored.
    """
    return _grouped(spark, docs, shingle_words, radius, bucket_limit).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest ``doc_id``.

    Of texts with one ``doc_id`` in a group, that with the smallest hash stays.
    Repeated rows are reduced to one; rows without a ``doc_id`` stay when no
    document with an id belongs to their group.
    """
    groups = _grouped(spark, docs, shingle_words, radius, 16_384)
    rows = groups.where("doc_id is not null").groupBy("group", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("times"))
    folder = new_run_dir(spark, "simhash-kept")
    rows.groupBy("group").agg(F.min(F.struct("doc_id", "text_hash", "times")).alias("kept")).select(
        F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_hash").alias("kept_hash"), "kept.times").write.parquet(f"{folder}/ids")
    kept = spark.read.parquet(f"{folder}/ids")
    same = (F.col("doc_id") == F.col("kept_id")) & (F.xxhash64("text") == F.col("kept_hash"))
    chosen = docs.join(kept.where("times = 1"), same, "left_semi")
    if not kept.where("times > 1").isEmpty():
        chosen = chosen.unionByName(docs.join(kept.where("times > 1"), same, "left_semi").dropDuplicates(["doc_id", "text"]))
    nameless = groups.where("doc_id is null and component_id is null")
    return chosen if nameless.isEmpty() else chosen.unionByName(docs.where("doc_id is null").dropDuplicates(["text"]))
