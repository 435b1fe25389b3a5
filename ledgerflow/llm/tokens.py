"""Token ids of a corpus in ORC files: sorted by document, pruned by metadata, read stripe by stripe.

ORC stores the ids as run-length encoded integers. The writer sorts documents
by id across files, so that file, stripe and row-index statistics rule out all
but a few row groups for a range of ids, and adds Bloom filters on the id for
single look-ups. Spark splits the files at stripes, so one large file is read
by many tasks.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

ORC_OPTIONS = {"compression": "zstd", "orc.stripe.size": str(32 << 20), "orc.row.index.stride": "1000", "orc.create.index": "true",
               "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01"}
STORED = "doc_id long, part int, place long, tokens array<int>"
#: Pieces in each of the two generations that a Python worker remembers, to bound its memory.
PIECES_HELD = 200_000
#: Pieces encoded as one text.
PIECES_JOINED = 100
#: Signs that are tokens apart from a word before them.
SIGNS = string.punctuation.encode()


class Encoder:
    """Encodes texts with a lower-casing tokenizer that drops white space, each distinct piece between blanks once.

    Such a tokenizer ends a token where letters and signs meet, so the signs
    after a word are encoded apart from it: fewer pieces are distinct. Each
    digit is a token of its own, so a zero between pieces tells them apart when
    many are encoded at once, which costs less than one by one.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores; more threads only cost memory
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.end = np.uint32(end_id).tobytes()
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}  # what is used again moves back to ``known``
        self.zero = self.tokenizer.encode("0", add_special_tokens=False).ids[0]

    def ids(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece, none of which holds a zero, as little-endian unsigned 32-bit integers."""
        joined = [b"0".join(pieces[i:i + PIECES_JOINED]).decode() for i in range(0, len(pieces), PIECES_JOINED)]
        found = []
        for e in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False):
            ids = np.array(e.ids, "<u4")
            ends, plain = [*(4 * np.flatnonzero(ids == self.zero)).tolist(), 4 * len(ids)], ids.tobytes()
            found += [plain[a:b] for a, b in zip([0, *(end + 4 for end in ends)], ends)]
        return found

    def learn(self, pieces: set[bytes]) -> None:
        """Fill ``known`` for ``pieces``."""
        if len(self.known) > PIECES_HELD:
            self.known, self.older = {}, self.known
        missing = pieces.difference(self.known)
        signed, new = [], set()
        for piece in missing:
            if piece in self.older:
                self.known[piece] = self.older[piece]
                continue
            word = piece.rstrip(SIGNS)
            if len(word) < len(piece) and word[-1:].isalpha() and b"<|" not in piece:
                signed.append((piece, word, piece[len(word):]))
                new.update(signed[-1][1:])
            else:
                new.add(piece)
        new = new.difference(self.known)
        plain = [p for p in new if b"0" not in p and b"<|" not in p]
        self.known.update(zip(plain, self.ids(plain), strict=True))
        for piece in new.difference(plain):
            self.known[piece] = np.array(self.tokenizer.encode(piece.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        self.known.update((piece, self.known[word] + self.known[signs]) for piece, word, signs in signed)

    def encode(self, text: bytes | None) -> bytes:
        """The ids of a text in UTF-8 and the end id, as little-endian unsigned 32-bit integers."""
        plain = text or b""
        if b"<|" not in plain:  # special tokens are told apart by case
            plain = plain.lower()
        pieces = plain.split()
        self.learn(set(pieces))
        return b"".join(map(self.known.__getitem__, pieces)) + self.end


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str, end_id: int) -> Encoder:
    """The encoder of this Python worker, which remembers pieces from one task to the next."""
    return Encoder(tokenizer_json, end_id)


def encoded(spark: SparkSession, rows: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``rows`` (``doc_id``, ``text``) as stored: their part, their place in it, and their ids.

    A null text is empty and gives the end id alone.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        settings = spark.sparkContext.broadcast(f.read())

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, placed = encoder(settings.value, end_id).encode, 0
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                part = batch.slice(start, 100)
                ids = [np.frombuffer(encode(t), "<u4").view("<i4") for t in part.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                places = pa.array(np.arange(placed, placed + len(ids)))
                placed += len(ids)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), places, tokens], ["doc_id", "part", "place", "tokens"])

    return rows.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), F.spark_partition_id().alias("part")).mapInArrow(of_batches, STORED)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> None:
    """Write the token ids of ``docs`` to ``folder`` in ascending order of ``doc_id``, rows without one first.

    Rows that share an id are spread over tasks by their place in the input, so
    a document repeated without bound doesn't gather in one file.
    """
    told_apart = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    ordered = told_apart.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")
    encoded(spark, ordered, tokenizer_path, end_id).write.options(**ORC_OPTIONS).orc(folder)


def read_tokens(spark: SparkSession, folder: str, first_id: int | None = None, last_id: int | None = None) -> DataFrame:
    """The stored rows, optionally of a range of ids, for which stripes outside it are skipped."""
    rows = spark.read.schema(STORED).orc(folder)
    if first_id is not None:
        rows = rows.where(F.col("doc_id") >= first_id)
    return rows if last_id is None else rows.where(F.col("doc_id") <= last_id)


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """For every stored document: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it. Sums within a file and
    over whole files are kept apart, so no task sees more than one file's rows.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column(3)
            ends, ids = tokens.offsets.to_numpy(), tokens.values.to_numpy().astype("<i4", copy=False)
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(np.diff(ends).astype(np.int64)), pa.array(crc, pa.int64())],
                                             ["doc_id", "part", "place", "n_tokens", "ids_crc32"])

    rows = read_tokens(spark, folder).mapInArrow(digests, "doc_id long, part int, place long, n_tokens long, ids_crc32 long")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))  # a row per file
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(before.orderBy("part")), F.lit(0)).alias("offset"))
    within = F.coalesce(F.sum("n_tokens").over(before.partitionBy("part").orderBy("place")), F.lit(0))
    return rows.withColumn("within", within).join(offsets, "part").select(
        "doc_id", (F.col("offset") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
