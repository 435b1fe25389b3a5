"""Groups of texts whose sets of word shingles have a high Jaccard similarity, found with parity sketches.

A sketch has many words of 64 bits. Every shingle's hash is XORed into one
word, so each bit holds a parity, and two sketches differ in at most as many
words as the sets differ in shingles. Sets that are similar enough differ in a
quarter of the smaller one's shingles at most. So by the pigeonhole principle
they agree on a word among any (quarter plus one) of their words that both
choose by the same order. Rare words come first in that order, which keeps
passages that many documents share out of the join. Sketches have one length
for each band of set sizes; a set near the upper end joins the next band too.

Sets that agree on a word form a bucket. Each set is compared with the bucket's
first and last one; what is linked by then needs no more comparing. Buckets
that still hold sets of different groups are compared in full, in blocks of
bounded size. Every comparison first uses a short sketch with one parity bit a
shingle, whose Hamming distance is a lower bound too; only sets that pass are
fetched and compared exactly. Only links that join two groups leave a task.

Shingles and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.graph import connected_components
from ledgerflow.runtime import new_run_dir

HASH_SEED = 42
LEAST_WORDS = 32
#: Counters for how common sketch words are; their number is fixed, so they always fit a task.
CELLS = 1 << 16
SETS_AT_ONCE = 4096
LINKS = "a long, b long"


def shingle_hashes(text: bytes | None, shingle_words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; a text with fewer words is one shingle."""
    words = (text or b"").lower().split()  # bytes methods know ASCII letters and white space only
    if not words:
        return np.zeros(0, np.uint64)
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(words) - width + 1))


def parity_bits(hashes: np.ndarray) -> np.ndarray:
    """The set's size, then a bitmap of at least two bits a shingle, each the parity of the hashes that fall on it."""
    bits = 1 << max(6, (2 * len(hashes) - 1).bit_length())
    odd = np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) % 2
    return np.concatenate([np.array([len(hashes)], np.uint64), np.packbits(odd.astype(bool), bitorder="little").view(np.uint64)])


def may_be_similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the bitmaps differ in no more bits than similar sets of these sizes may differ in shingles."""
    short, long = sorted((a[1:], b[1:]), key=len)
    folded = np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0)
    return int(np.bitwise_count(folded ^ short).sum()) * (100 + percent) <= int(a[0] + b[0]) * (100 - percent)


def are_similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets of hashes have at least this Jaccard similarity."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    return similar(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b), percent)


def similar(shared: np.ndarray | int, a: np.ndarray | int, b: int, percent: int) -> np.ndarray | bool:
    return 100 * shared >= percent * (a + b - shared)


def _signed(mark: int) -> int:
    return mark if mark < 1 << 63 else mark - (1 << 64)


def outlines(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``node`` (the set's hash, null without words) and ``bits`` of every row of ``docs``."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_hashes(text.as_py(), shingle_words) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_signed(xxhash.xxh3_64_intdigest(s.tobytes())) if len(s) else None for s in sets], pa.int64()),
                 pa.array([parity_bits(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                ["doc_id", "text_key", "n_shingles", "node", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), F.col("text").cast("binary")).mapInArrow(
        _in_slices(of_batches), "doc_id long, text_key long, n_shingles long, node long, bits binary")


def _in_slices(work: Callable, rows: int = 256) -> Callable:
    """``work`` on slices of the batches, so that a task holds the sets of few texts at once."""
    return lambda batches: work(batch.slice(start, rows) for batch in batches for start in range(0, len(batch), rows))


def _sets(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[tuple[int, np.ndarray]]:
    """``node`` and hashes of each set of a task whose batches hold texts, copies once."""
    seen: set[int] = set()
    for batch in batches:
        for text in batch.column(0):
            hashes = shingle_hashes(text.as_py(), shingle_words)
            node = _signed(xxhash.xxh3_64_intdigest(hashes.tobytes()))
            if len(hashes) and node not in seen:
                seen.add(node)
                yield node, hashes


def sets_of(docs: DataFrame, outline: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """``node`` and ``payload`` (all hashes) of the given ``nodes``, from one text of each."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, hashes in _sets(batches, shingle_words):
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([hashes.tobytes()], pa.binary())], ["node", "payload"])

    keys = outline.join(nodes.distinct(), "node", "left_semi").groupBy("node").agg(F.min("text_key").alias("text_key"))
    texts = docs.select("text", F.xxhash64("text").alias("text_key")).join(keys.select("text_key"), "text_key", "left_semi")
    return texts.select(F.col("text").cast("binary")).mapInArrow(of_batches, "node long, payload binary").groupBy("node").agg(
        F.first("payload").alias("payload"))


def sketches(hashes: np.ndarray) -> Iterator[np.ndarray]:
    """The set's sketch in its own band, and in the next one if a larger partner may lie there.

    Every word comes mixed with its place and band, ready to be joined on.
    """
    band = len(hashes).bit_length()
    for b in (band, band + 1) if len(hashes) * 5 // 4 >> band else (band,):
        words = np.zeros(max(LEAST_WORDS, 1 << b - 1), np.uint64)
        place = (hashes >> np.uint64(32)) * np.uint64(len(words)) >> np.uint64(32)  # ascends, as the hashes do
        starts = np.flatnonzero(np.diff(place, prepend=np.uint64(len(words))))
        words[place[starts]] = np.bitwise_xor.reduceat(hashes, starts)
        mixed = words ^ (np.arange(len(words), dtype=np.uint64) + np.uint64(b << 32)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
        yield mixed ^ mixed >> np.uint64(32)


def _cell(words: np.ndarray) -> np.ndarray:
    return (words % np.uint64(CELLS)).astype(np.int64)


def word_counts(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """How often sketch words fall into each of the ``CELLS`` counters, over all sets."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, waiting, held = np.zeros(CELLS, np.int64), [], 0
        for _, hashes in _sets(batches, shingle_words):
            for words in sketches(hashes):
                waiting.append(_cell(words))
                held += len(words)
            if held > 1 << 20:
                counts += np.bincount(np.concatenate(waiting), minlength=CELLS)
                waiting, held = [], 0
        if waiting:
            counts += np.bincount(np.concatenate(waiting), minlength=CELLS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["cell", "n"])

    total = texts.mapInArrow(of_batches, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(CELLS, np.int64)
    counts[total["cell"].to_numpy()] = total["n"].to_numpy()
    return counts


def bucket_rows(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``bucket`` and ``node`` of every set and every sketch word that it chooses and shares with another set."""
    texts = docs.select(F.col("text").cast("binary"))
    common = word_counts(texts, shingle_words)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, chosen, held = [], [], 0

        def out() -> pa.RecordBatch:
            nodes = np.repeat(np.array(marks, np.int64), [len(c) for c in chosen])
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(chosen).view(np.int64)), pa.array(nodes)], ["bucket", "node"])

        for mark, hashes in _sets(batches, shingle_words):
            for words in sketches(hashes):
                rare = np.lexsort((words, common[_cell(words)]))[:len(hashes) // 4 + 1]
                marks.append(mark)
                chosen.append(words[rare])
                held += len(rare)
            if held > 1 << 16:
                yield out()
                marks, chosen, held = [], [], 0
        if held:
            yield out()

    same = Window.partitionBy("bucket").orderBy("node")
    rows = texts.mapInArrow(of_batches, "bucket long, node long").withColumns(
        {"first": F.first("node").over(same), "next": F.lead("node").over(same)})
    last_copy = F.col("next").isNull() | (F.col("next") != F.col("node"))
    return rows.where(last_copy & ((F.col("first") != F.col("node")) | F.col("next").isNotNull())).select("bucket", "node")


def star_links(pairs: DataFrame, payloads: DataFrame, passes: Callable[[np.ndarray, np.ndarray], bool]) -> DataFrame:
    """The ``pairs`` (``node``, ``centre``) whose payloads pass the comparison.

    A centre's payload is held while its partners stream by. A centre with many
    partners is sent to several tasks.
    """
    centres = pairs.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / SETS_AT_ONCE).cast("int").alias("shares"))
    share = F.pmod(F.xxhash64("node"), "shares").cast("int").alias("share")
    partners = pairs.join(centres, "centre").select("centre", share, "node")
    own = centres.select("centre", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), F.col("centre").alias("node"))
    rows = partners.unionByName(own).join(payloads, "node").repartition("centre", "share").sortWithinPartitions(
        "centre", "share", F.col("node") != F.col("centre")).select("centre", "node", "payload")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.uint64)
        for batch in batches:
            found = []
            for centre, node, payload in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                values = np.frombuffer(payload.as_buffer(), np.uint64)
                if node == centre:
                    held = values.copy()
                elif passes(held, values):
                    found.append((node, centre))
            a, b = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["node", "centre"])

    return rows.mapInArrow(of_batches, "node long, centre long")


def near_in_block(block: pa.Table, percent: int) -> pa.Table:
    """The rows of sets that, by their bits, may be similar to one of another group in the block."""
    group = block["component"].to_numpy()
    bits = [np.frombuffer(p.as_buffer(), np.uint64) for p in block["payload"]]
    sizes, least = np.array([b[0] for b in bits], np.int64), min(map(len, bits)) - 1
    short = np.stack([np.bitwise_xor.reduce(b[1:].reshape(-1, least), axis=0) for b in bits])
    near = np.zeros(len(bits), bool)
    for i in range(len(bits)):
        apart = np.bitwise_count(short[i:] ^ short[i]).sum(axis=1, dtype=np.int64)
        passes = (apart * (100 + percent) <= (sizes[i:] + sizes[i]) * (100 - percent)) & (group[i:] != group[i])
        near[i:] |= passes
        near[i] |= passes.any()
    return block.drop_columns(["payload"]).filter(pa.array(near))


def links_in_block(block: pa.Table, percent: int) -> pa.Table:
    """Links between sets of different groups; none between sets that earlier links already join."""
    nodes, group = block["node"].to_pylist(), block["component"].to_numpy().copy()
    sets = [np.frombuffer(h.as_buffer(), np.uint64) for h in block["payload"]]
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    distinct, at = np.unique(np.concatenate(sets), return_inverse=True)
    found = []
    for i in range(len(nodes) - 1):
        if (group[i + 1:] == group[i]).all():
            continue
        marked = np.zeros(len(distinct), bool)
        marked[at[ends[i] - sizes[i]:ends[i]]] = True
        shared = np.add.reduceat(marked[at[ends[i]:]], ends[i:-1] - ends[i], dtype=np.int64)
        for j in np.flatnonzero(similar(shared, sizes[i + 1:], sizes[i], percent)) + i + 1:
            if group[j] != group[i]:
                found.append((nodes[i], nodes[j]))
                group[group == group[j]] = group[i]
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def open_buckets(buckets: DataFrame, groups: DataFrame, least: int) -> DataFrame:
    """Rows of buckets with at least ``least`` sets, not all of one group, with ``component`` and the bucket's ``size``."""
    rows = buckets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
    return rows.join(mixed.where((F.col("low") != F.col("high")) & (F.col("size") >= least)).select("bucket", "size"), "bucket")


def blocks_of(rows: DataFrame, block_sets: int) -> DataFrame:
    """Open buckets as pairs of blocks, such that any two sets meet in one; of buckets with the same sets only one stays."""
    def digest(seed: int) -> Column:
        return F.sum(F.xxhash64(F.lit(seed), "node").cast("decimal(38,0)"))
    marks = rows.groupBy("bucket", "size").agg(digest(1).alias("d1"), digest(2).alias("d2"))
    rows = rows.join(marks.groupBy("size", "d1", "d2").agg(F.min("bucket").alias("bucket")).select("bucket"), "bucket", "left_semi")
    blocks = F.ceil(F.col("size") / block_sets).cast("int")
    own, other = F.pmod(F.xxhash64("node"), blocks).cast("int"), F.explode(F.sequence(F.lit(0), blocks - 1))
    return rows.select("bucket", "node", "component", own.alias("own"), other.alias("other")).select(
        "bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "component")


def similar_groups(spark: SparkSession, docs: DataFrame, shingle_words: int = 5, percent: int = 80, block_sets: int = 256) -> DataFrame:
    """``doc_id``, ``n_shingles`` (distinct) and ``component_id`` of every row of ``docs``.

    Two documents are linked when their distinct shingles have a Jaccard
    similarity of at least ``percent`` (80 or more) in a hundred;
    ``component_id`` is the smallest ``doc_id`` reachable over links, itself
    included. A text with fewer words than a shingle is one shingle; a null or
    blank text has none and is linked with nothing. Repeated rows are returned
    as often as they occur. A row without ``doc_id`` takes the component of the
    rows it is linked with, or null if none has an id. Other columns are ignored.
    """
    if percent < 80:
        raise ValueError("sketches are long enough for similarities of 80 percent or more only")
    folder = new_run_dir(spark, "jaccard")

    def stored(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    outline = stored("outlines", outlines(docs, shingle_words))
    named = outline.where("node is not null")
    buckets = stored("buckets", bucket_rows(docs, shingle_words))
    bits = stored("bits", named.join(buckets.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.first("bits").alias("payload")))
    links = spark.createDataFrame([], LINKS)
    groups = spark.createDataFrame([], "node long, component long")
    for number, chosen in enumerate((F.min, F.max)):
        rows = open_buckets(buckets, groups, 2 + number)
        centres = rows.groupBy("bucket").agg(chosen(F.struct("node", "component")).alias("at"))
        apart = rows.join(centres, "bucket").where(F.col("component") != F.col("at.component"))
        pairs = stored(f"pairs-{number}", apart.select("node", F.col("at.node").alias("centre")).distinct())
        near = stored(f"near-{number}", star_links(pairs, bits, lambda a, b: may_be_similar(a, b, percent)))
        sets = sets_of(docs, named, near.select("node").unionByName(near.select(F.col("centre").alias("node"))), shingle_words)
        found = stored(f"links-{number}", star_links(near, sets, lambda a, b: are_similar(a, b, percent)))
        links = links.unionByName(found.toDF("a", "b"))
        groups = connected_components(spark, links)
    blocks = blocks_of(open_buckets(buckets, groups, 4), block_sets)  # each bucket's first and last set met all others before
    kept = "bucket long, low int, high int, node long, component long"
    near = stored("near-rest", blocks.join(bits, "node").select(*blocks.columns, "payload").groupBy("bucket", "low", "high").applyInArrow(
        lambda block: near_in_block(block, percent), kept))
    if not near.isEmpty():
        found = near.join(sets_of(docs, named, near.select("node"), shingle_words), "node").groupBy("bucket", "low", "high").applyInArrow(
            lambda block: links_in_block(block, percent), LINKS)
        groups = connected_components(spark, links.unionByName(stored("links-rest", found)))
    least = named.groupBy("node").agg(F.min("doc_id").alias("least")).join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    ids = least.groupBy("component").agg(F.min("least").alias("component_id"))
    found = named.select("doc_id", "n_shingles", "node").join(least.join(ids, "component").select("node", "component_id"), "node")
    alone = outline.where("node is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.select("doc_id", "n_shingles", "component_id").unionByName(alone)
