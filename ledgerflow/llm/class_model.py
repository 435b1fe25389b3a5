"""A class-based bigram language model over all words of a corpus.

Exchange clustering assigns every word to a class by the words before and after
it, so that the classes predict each other best. A text's probability is the
product of class transitions and word emissions.

The few hundred most frequent words are clustered first, one after the other.
From there, sweeps move the ``head_words`` most frequent ones, with all rarer
words as one more: each word's neighbours are counted by class, and the word
goes to the class that most raises the likelihood. The moves of a sweep are made
at once; a sweep that lowers the likelihood is undone. Then every rarer word goes
to its best class in the same way, and the frequent ones are swept again, now
that all their neighbours have classes of their own.

Texts are kept in chunks. Tasks hold the frequent words, whose number and length
are bounded; all others are joined with the chunks that use them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.runtime import new_run_dir

END = b"\n"  # no word holds white space
ADD = 0.1
CHUNK_TOKENS = 1 << 18
BLOCK_WORDS = 1000
LEAST_GAIN = 0.001
#: Longer words are never sent to all tasks, however frequent they are.
LONGEST_HEAD_WORD = 100


def tokens(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text with ASCII letters in lower case, and the end."""
    return [*(text or b"").lower().split(), END]


def packed(values: np.ndarray) -> bytes:
    """Integers compressed byte by byte: first the lowest of all, last the highest, most of which are zero."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), 1)


def unpacked(blob: pa.BinaryScalar, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(blob.as_py()), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


class Places(dict):
    """Words to their places, in the order of their first use."""

    def __missing__(self, word: bytes) -> int:
        self[word] = place = len(self)
        return place


class Chunk:
    """Texts whose words are kept once each, with the place of every token's word."""

    def __init__(self, learned: bool) -> None:
        self.learned, self.places = learned, Places()
        self.parts: list[np.ndarray] = []
        self.doc_ids: list[int | None] = []
        self.held = 0

    def add(self, doc_id: int | None, text: bytes | None) -> None:
        words = tokens(text)
        self.parts.append(np.fromiter(map(self.places.__getitem__, words), np.int32, len(words)))
        self.doc_ids.append(doc_id)
        self.held += len(words)

    def row(self, schema: pa.Schema) -> pa.RecordBatch:
        places = np.concatenate(self.parts)
        return pa.RecordBatch.from_pylist([{
            "chunk": uuid.uuid4().int >> 65, "learned": self.learned, "words": list(self.places), "n": np.bincount(places),
            "doc_ids": self.doc_ids, "sizes": list(map(len, self.parts)), "places": packed(places)}], schema)


def write_chunks(spark: SparkSession, docs: DataFrame, learned: Column, folder: str) -> DataFrame:
    """The texts of ``docs`` in chunks, written to ``folder``; those to be ``learned`` from have chunks of their own.

    A chunk has its distinct ``words`` and their counts ``n``, the ``doc_ids``
    and token numbers (``sizes``) of its texts, and the place in ``words`` of every token.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_chunks = {flag: Chunk(flag) for flag in (True, False)}
        for batch in batches:
            for doc_id, text, flag in zip(*batch.columns, strict=True):
                chunk = open_chunks[flag.as_py()]
                chunk.add(doc_id.as_py(), text.as_py())
                if chunk.held >= CHUNK_TOKENS:
                    yield chunk.row(schema)
                    open_chunks[chunk.learned] = Chunk(chunk.learned)
        for chunk in open_chunks.values():
            if chunk.held:
                yield chunk.row(schema)

    schema = pa.schema([("chunk", pa.int64()), ("learned", pa.bool_()), ("words", pa.list_(pa.binary())), ("n", pa.list_(pa.int64())),
                        ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("places", pa.binary())])
    docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), F.coalesce(learned, F.lit(False))).mapInArrow(
        of_batches, "chunk long, learned boolean, words array<binary>, n array<long>, doc_ids array<long>, sizes array<int>, places binary").write.option("compression", "zstd").parquet(folder)
    return spark.read.parquet(folder)


def most_frequent(chunks: DataFrame, limit: int) -> tuple[list[bytes], np.ndarray]:
    """At most ``limit`` words that the chunks learned from use most, and their counts."""
    each = chunks.where("learned").select(F.inline(F.arrays_zip(F.col("words").alias("word"), F.col("n").alias("n"))))
    short = each.where(F.octet_length("word") <= LONGEST_HEAD_WORD).groupBy("word").agg(F.sum("n").alias("n"))
    rows = short.orderBy(F.desc("n"), "word").limit(limit).collect()
    return [bytes(r.word) for r in rows], np.array([r.n for r in rows], np.int64)


def write_ids(spark: SparkSession, chunks: DataFrame, head: list[bytes], folder: str) -> DataFrame:
    """The chunks with the id of every token's word, written to ``folder``.

    The words of ``head`` have their places there as ids; the chunk's other
    words are listed in ``rare`` and have the ids that follow.
    """
    shared = spark.sparkContext.broadcast(head)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {word: i for i, word in enumerate(shared.value)}
        for batch in batches:
            for i in range(batch.num_rows):
                words, places = batch.column(4)[i].as_py(), unpacked(batch.column(5)[i], np.int32)
                ids = np.fromiter((known.get(w, -1) for w in words), np.int32, len(words))
                others = np.flatnonzero(ids < 0)
                ids[others] = len(known) + np.arange(len(others))
                rare = pa.array([[words[o] for o in others]], pa.list_(pa.binary()))
                yield pa.RecordBatch.from_arrays([*(c.slice(i, 1) for c in batch.columns[:4]), rare, pa.array([packed(ids[places])], pa.binary())],
                                                 ["chunk", "learned", "doc_ids", "sizes", "rare", "ids"])

    chunks.select("chunk", "learned", "doc_ids", "sizes", "words", "places").mapInArrow(
        of_batches, "chunk long, learned boolean, doc_ids array<long>, sizes array<int>, rare array<binary>, ids binary").write.option("compression", "zstd").parquet(folder)
    return spark.read.parquet(folder)


def after_an_end(ids: pa.BinaryScalar) -> np.ndarray:
    """The word ids of a chunk, after an end."""
    found = unpacked(ids, np.int32)
    return np.concatenate([found[-1:], found])  # every text ends with an end


def classes_of(ids: np.ndarray, found: pa.ListScalar, member: np.ndarray) -> np.ndarray:
    """The class of every token: that of ``member`` for frequent words, that of ``found`` for others, else the last of ``member``."""
    rest = len(member) - 1
    group = np.concatenate([member[:-1], np.full(max(int(ids.max()) + 1 - rest, 0), member[-1])])
    if found.is_valid:
        group[rest + found.values.field("place").to_numpy()] = found.values.field("class").to_numpy()
    return group[ids]


def count_pairs(texts: DataFrame, first: int) -> np.ndarray:
    """How often each of the ``first`` most frequent words, and all others as one more, follows each other."""
    size = first + 1

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            for found in batch.column(0):
                ids = np.minimum(after_an_end(found), first).astype(np.int64)
                total += np.bincount(ids[:-1] * size + ids[1:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "n"])

    pairs = np.zeros(size * size)
    counted = texts.select("ids").mapInArrow(of_batches, "pair long, n long").groupBy("pair").agg(F.sum("n"))
    for pair, n in counted.collect():  # at most size * size
        pairs[pair] = n
    return pairs.reshape(size, size)


def information(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def likelihood(between: np.ndarray) -> float:
    """The part of the corpus's log likelihood that depends on the classes."""
    return float(information(between).sum() - information(between.sum(axis=0)).sum() - information(between.sum(axis=1)).sum())


def first_classes(pairs: np.ndarray, classes: int, starts: int = 4) -> np.ndarray:
    """The most likely classes that exchanging symbols finds from several first divisions."""
    def value(member: np.ndarray) -> float:
        own = np.eye(classes)[member]
        return likelihood(own.T @ pairs @ own)
    orders = [np.argsort(-pairs.sum(axis=0), kind="stable"), *(np.random.default_rng(i).permutation(len(pairs)) for i in range(1, starts))]
    return max((exchange_classes(pairs, classes, order) for order in orders), key=value)


def exchange_classes(pairs: np.ndarray, classes: int, order: np.ndarray, sweeps: int = 8) -> np.ndarray:
    """The class of each symbol after moving symbols to the class that most raises the corpus's likelihood.

    At first the symbols are dealt to the classes in their ``order``.
    """
    size = len(pairs)
    member = np.empty(size, np.int64)
    member[order] = np.arange(size) % classes
    every = np.arange(classes)
    for _ in range(sweeps):
        moved = 0
        for w in range(size):
            own = np.eye(classes)[member]
            out, into, self_pair = pairs[w] @ own, pairs[:, w] @ own, pairs[w, w]
            a = member[w]
            out[a] -= self_pair
            into[a] -= self_pair
            between = own.T @ pairs @ own if w == 0 else between
            rest = between.copy()
            rest[a] -= out
            rest[:, a] -= into
            rest[a, a] -= self_pair
            # Gain of adding w to each class b: its row and column change, and its diagonal cell takes both.
            rows = (information(rest + out) - information(rest)).sum(axis=1) - (information(rest[every, every] + out) - information(rest[every, every]))
            columns = (information(rest + into[:, None]) - information(rest)).sum(axis=0) - (information(rest[every, every] + into) - information(rest[every, every]))
            corner = information(rest[every, every] + out + into + self_pair) - information(rest[every, every])
            uses, follows = rest.sum(axis=1), rest.sum(axis=0)
            n, m = out.sum() + self_pair, into.sum() + self_pair
            # Other classes' totals also hold their pairs with w, wherever it goes.
            uses, follows = uses + into, follows + out
            gain = rows + columns + corner - (information(uses + n) - information(uses)) - (information(follows + m) - information(follows))
            b = int(np.argmax(gain))
            if gain[b] <= gain[a] + 1e-9:
                b = a
            rest[b] += out
            rest[:, b] += into
            rest[b, b] += self_pair
            between, member[w], moved = rest, b, moved + (b != a)
        if not moved:
            break
    return member


def best_classes(counts: np.ndarray, member: np.ndarray, between: np.ndarray) -> np.ndarray:
    """The class of each word that most raises the likelihood while all other words stay.

    A row of ``counts`` has how often each class follows the word, how often
    each comes before it, and how often the word follows itself. ``member`` has
    the words' present classes and ``between`` the pairs of classes.
    """
    size, every = len(between), np.arange(len(member))
    out, into, self_pair = counts[:, :size].astype(float), counts[:, size:2 * size].astype(float), counts[:, 2 * size].astype(float)
    out[every, member] -= self_pair
    into[every, member] -= self_pair

    def cells(pairs: np.ndarray, own: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Gains from the cells off the diagonal that the word's pairs with other classes go to."""
        w, d = np.nonzero(own)
        x, each, a = own[w, d], np.arange(len(w)), member[w]
        rest = pairs.T[d]
        rest[each, a] -= x
        same = d == a
        rest[same] -= other[w[same]]
        rest[each[same], d[same]] -= self_pair[w[same]]
        gain = information(rest + x[:, None]) - information(rest)
        gain[each, d] = 0
        total = np.zeros(own.shape)
        if len(w):
            starts = np.flatnonzero(np.diff(w, prepend=-1))
            total[w[starts]] = np.add.reduceat(gain, starts)
        return total

    def change(totals: np.ndarray, n: np.ndarray) -> np.ndarray:
        rest = np.repeat(totals[None], len(member), axis=0)
        rest[every, member] -= n
        return information(rest + n[:, None]) - information(rest)

    corner = np.repeat(np.diag(between)[None], len(member), axis=0)
    corner[every, member] -= out[every, member] + into[every, member] + self_pair
    gain = cells(between, out, into) + cells(between.T, into, out) + information(corner + out + into + self_pair[:, None]) - information(corner)
    gain -= change(between.sum(axis=1), out.sum(axis=1) + self_pair) + change(between.sum(axis=0), into.sum(axis=1) + self_pair)
    best = gain.argmax(axis=1)
    return np.where(gain[every, best] > gain[every, member] + 1e-9, best, member)


def count_neighbours(spark: SparkSession, texts: DataFrame, member: np.ndarray, size: int, folder: str) -> DataFrame:
    """How often each class comes after and before every frequent word, written to ``folder`` in blocks of words.

    ``counts`` has a row for each word of the block, as ``best_classes`` takes
    it. Block -1 has the pairs of classes instead.
    """
    width, rest = 2 * size + 1, len(member) - 1
    cells_of_block = max(BLOCK_WORDS * width, size * size)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, pairs = np.zeros(len(member) * width, np.int64), np.zeros(size * size, np.int64)
        for batch in batches:
            for ids_found, found in zip(*batch.columns, strict=True):
                ids = after_an_end(ids_found)
                classes, at = classes_of(ids, found, member), np.minimum(ids, rest).astype(np.int64) * width
                cells = np.concatenate([at[:-1] + classes[1:], at[1:] + size + classes[:-1], at[1:][at[1:] == at[:-1]] + 2 * size])
                total += np.bincount(cells, minlength=len(total))
                pairs += np.bincount(classes[:-1] * size + classes[1:], minlength=len(pairs))
        blocks = [(-1, pairs), *((b, total[s:s + BLOCK_WORDS * width]) for b, s in enumerate(range(0, len(total), BLOCK_WORDS * width)))]
        for block, part in blocks:
            cells = np.flatnonzero(part)
            if len(cells):
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([packed(np.diff(cells, prepend=0))], pa.binary()),
                                                  pa.array([packed(part[cells])], pa.binary())], ["block", "cells", "n"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([block]), pa.array([total.tobytes()], pa.binary())], ["block", "counts"])
        block, total = None, np.zeros(cells_of_block, np.int64)
        for batch in batches:
            for b, cells, n in zip(*batch.columns, strict=True):
                if block not in (None, b.as_py()):
                    yield row()
                    total[:] = 0
                block = b.as_py()
                total[np.cumsum(unpacked(cells, np.int64))] += unpacked(n, np.int64)
        if block is not None:
            yield row()

    counted = texts.select("ids", "found").mapInArrow(count, "block long, cells binary, n binary").repartition("block").sortWithinPartitions("block")
    counted.mapInArrow(add, "block long, counts binary").write.option("compression", "zstd").parquet(folder)
    return spark.read.parquet(folder)


def move_words(counted: DataFrame, member: np.ndarray, between: np.ndarray) -> np.ndarray:
    """The best class of every frequent word, given the present classes of all; one byte each."""
    width = 2 * len(between) + 1

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, counts in zip(*batch.columns, strict=True):
                own = member[block.as_py() * BLOCK_WORDS:(block.as_py() + 1) * BLOCK_WORDS]
                best = best_classes(np.frombuffer(counts.as_py(), np.int64)[:len(own) * width].reshape(-1, width), own, between)
                yield pa.RecordBatch.from_arrays([pa.array([block.as_py()]), pa.array([best.astype(np.uint8).tobytes()], pa.binary())], ["block", "best"])

    moved = member.copy()
    for block, best in counted.where("block >= 0").mapInArrow(choose, "block long, best binary").collect():
        moved[block * BLOCK_WORDS:(block + 1) * BLOCK_WORDS] = np.frombuffer(best, np.uint8)
    moved[-1] = member[-1]  # rarer words leave their first class one by one, not together
    return moved


def sweep(spark: SparkSession, texts: DataFrame, member: np.ndarray, classes: int, folder: str, sweeps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """``member`` after moving frequent words while that raises the likelihood, and the pairs of classes.

    The last of ``member`` stands for all words that have no class of their own yet.
    """
    best = None
    for number in range(sweeps + 1):
        counted = count_neighbours(spark, texts, member, classes, f"{folder}/{number}")
        pairs = counted.where("block = -1").first()
        between = np.frombuffer(pairs["counts"], np.int64)[:classes * classes].reshape(classes, classes).astype(float) if pairs else np.zeros((classes, classes))
        gain = likelihood(between) - likelihood(best[1]) if best else np.inf
        if gain > 0:
            best = member, between
        if gain <= LEAST_GAIN * between.sum() or number == sweeps:
            break
        member = move_words(counted, member, between)
    return best


def place_rare_words(spark: SparkSession, texts: DataFrame, member: np.ndarray, between: np.ndarray, folder: str) -> DataFrame:
    """``word``, ``n`` (its count) and ``class`` of every word outside the frequent ones, written to ``folder``."""
    size, rest = len(between), len(member) - 1
    width = 2 * size + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found, words in zip(*batch.columns, strict=True):
                ids = after_an_end(found)
                classes, at = member[np.minimum(ids, rest)], (ids.astype(np.int64) - rest) * width
                cells = np.concatenate([at[:-1] + classes[1:], at[1:] + size + classes[:-1], at[1:][ids[1:] == ids[:-1]] + 2 * size])
                cells, n = np.unique(cells[cells >= 0], return_counts=True)
                starts = np.flatnonzero(np.diff(cells // width, prepend=-1))  # a row for each word
                ends = pa.array(np.append(starts, len(cells)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([words.values.take(pa.array(cells[starts] // width)), pa.ListArray.from_arrays(ends, pa.array((cells % width).astype(np.int32))),
                                                  pa.ListArray.from_arrays(ends, pa.array(n))], ["word", "cells", "n"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def placed(words: pa.Array, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
            for start in range(0, len(words), BLOCK_WORDS):
                part = counts[start:start + BLOCK_WORDS]
                best = best_classes(part, np.full(len(part), member[rest]), between)
                yield pa.RecordBatch.from_arrays([words.slice(start, BLOCK_WORDS), pa.array(part[:, size:2 * size].sum(axis=1)), pa.array(best.astype(np.int32))],
                                                 ["word", "n", "class"])
        last, last_counts = pa.array([], pa.binary()), np.zeros((0, width), np.int64)  # more rows of this word may follow
        for batch in batches:
            if not batch.num_rows:
                continue
            coded = pa.concat_arrays([last, batch.column(0)]).dictionary_encode()  # rows are sorted by word
            row, cells, n = coded.indices.to_numpy()[len(last):], batch.column(1), batch.column(2)
            counts = np.zeros((len(coded.dictionary), width), np.int64)
            counts[:len(last)] = last_counts
            np.add.at(counts, (np.repeat(row, np.diff(cells.offsets.to_numpy())), cells.flatten().to_numpy()), n.flatten().to_numpy())
            yield from placed(coded.dictionary[:-1], counts[:-1])
            last, last_counts = coded.dictionary[-1:], counts[-1:]
        yield from placed(last, last_counts)

    counted = texts.select("ids", "rare").mapInArrow(count, "word binary, cells array<int>, n array<long>")
    counted.repartition("word").sortWithinPartitions("word").mapInArrow(choose, "word binary, n long, class int").write.parquet(folder)
    return spark.read.parquet(folder)


def language_scores(spark: SparkSession, docs: DataFrame, learned: Column, classes: int = 24, clustered_words: int = 400,
                    head_words: int = 100_000) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every row of ``docs``.

    ``score`` is the log10 probability of the text under a class model of all
    texts for which ``learned`` is true; ``base_score`` that of its words alone,
    by their counts plus 0.1. A null text is empty and consists of its end.
    Unknown words share one more place in the vocabulary. Repeated rows are
    scored each; without texts to learn from all words are unknown. Other columns are ignored.
    """
    folder = new_run_dir(spark, "class-model")
    chunks = write_chunks(spark, docs, learned, f"{folder}/chunks")
    head, head_n = most_frequent(chunks, head_words)
    texts = write_ids(spark, chunks, head, f"{folder}/ids")
    unplaced = texts.where("learned").withColumn("found", F.lit(None).cast("array<struct<place: int, n: bigint, class: int>>"))
    first = min(clustered_words, len(head))
    start = first_classes(count_pairs(unplaced, first), classes)[np.minimum(np.arange(len(head) + 1), first)]
    member, between = sweep(spark, unplaced, start, classes, f"{folder}/sweeps")
    rare = place_rare_words(spark, unplaced, member, between, f"{folder}/rare")
    uses = texts.select("chunk", F.posexplode("rare").alias("place", "word")).join(rare, "word")
    found = uses.groupBy("chunk").agg(F.collect_list(F.struct("place", "n", "class")).alias("found"))
    texts.drop("rare").join(found, "chunk", "left").write.option("compression", "zstd").parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    member, between = sweep(spark, placed.where("learned"), member, classes, f"{folder}/last-sweeps")

    tokens_of = np.bincount(member[:-1], head_n, classes)
    words_of = np.bincount(member[:-1], minlength=classes).astype(float)
    for c, n, count in rare.groupBy("class").agg(F.sum("n"), F.count(F.lit(1))).collect():
        tokens_of[c] += n
        words_of[c] += count
    total, distinct = int(tokens_of.sum()), int(words_of.sum())
    unknown = int(words_of.argmax())  # the class of words that no text learned from has: the one with the most words
    words_of[unknown] += 1
    member = np.append(member[:-1], unknown)
    end = int(member[head.index(END)]) if END in head else unknown
    share = (between.sum(axis=0) + 1) / (between.sum() + classes)
    log_step = np.log10((between + 5 * share) / (between.sum(axis=1, keepdims=True) + 5))  # P(class | class before)
    log_mass = np.log10(tokens_of + ADD * np.maximum(words_of, 1))
    scale = np.log10(total + ADD * (distinct + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, sizes, ids_found, found in zip(*batch.columns, strict=True):
                ids = unpacked(ids_found, np.int32)
                count = np.concatenate([head_n, np.zeros(max(int(ids.max()) + 1 - len(head_n), 0), np.int64)])
                if found.is_valid:
                    count[len(head_n) + found.values.field("place").to_numpy()] = found.values.field("n").to_numpy()
                state = classes_of(ids, found, member)
                n = sizes.values.to_numpy()
                starts = np.cumsum(n) - n
                before = np.roll(state, 1)
                before[starts] = end
                emitted = np.log10(count + ADD)[ids]
                yield pa.RecordBatch.from_arrays([
                    doc_ids.values, pa.array(n.astype(np.int64)), pa.array(np.add.reduceat((count > 0)[ids].astype(np.int64), starts)),
                    pa.array(np.add.reduceat(emitted - scale, starts)),
                    pa.array(np.add.reduceat(emitted + log_step[before, state] - log_mass[state], starts))], names)

    names = ["doc_id", "n_tokens", "n_known", "base_score", "score"]
    scored = placed.select("doc_ids", "sizes", "ids", "found").mapInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
