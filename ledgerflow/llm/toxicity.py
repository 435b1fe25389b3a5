"""Toxicity scores of whole documents from a recurrent network over overlapping windows.

The network (``gru``) is trained on the session's driver from a bounded sample
of labelled documents and sent to the tasks; its size is fixed. Every document
is then scored in all of its overlapping windows, and the highest window
decides, so a short insult in a long document counts as much as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerflow.llm import gru

#: Words of a window, and how far the next one starts from it.
WINDOW, STEP = 64, 48
WINDOWS_AT_ONCE = 1024
#: A task forgets its words' inputs beyond this many, to bound its memory.
WORDS_HELD = 100_000
ROWS_AT_ONCE = 500
#: ASCII characters that are no letters or digits end a word.
BREAKS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text, as UTF-8."""
    return (text or "").lower().encode().translate(BREAKS).split()


def window_starts(words: int) -> range:
    """Starts of overlapping windows that cover ``words`` words; one, also for an empty text."""
    return range(0, max(1, words - WINDOW + STEP), STEP)


def training_sample(docs: DataFrame, labels: DataFrame, rows_per_class: int, windows_per_row: int) -> list:
    """Up to ``rows_per_class`` labelled documents of each class, chosen by a hash of their id, with evenly spaced windows."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64(F.lit("toxicity"), "doc_id")
    chosen = None
    for kind in (0, 1):
        part = known.where(F.col("toxic") == kind).orderBy(order, "doc_id").limit(rows_per_class)
        chosen = part if chosen is None else chosen.unionByName(part)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column(1).to_pylist():
                words = words_of(text)
                starts = np.array(window_starts(len(words)))
                starts = starts[np.unique(np.linspace(0, len(starts) - 1, min(windows_per_row, len(starts))).astype(int))]
                out.append([b" ".join(words[s:s + WINDOW]) for s in starts])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.list_(pa.binary()))], ["toxic", "windows"])

    picked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("toxic").cast("int"), "text")
    return picked.mapInArrow(windows, "toxic int, windows array<binary>").collect()


def train(docs: DataFrame, labels: DataFrame, rows_per_class: int = 2500, windows_per_row: int = 3) -> gru.Network | None:
    """A network trained on a bounded sample of the labelled ``docs``; None when a class has no example."""
    rows = sorted(training_sample(docs, labels, rows_per_class, windows_per_row), key=lambda r: (r["toxic"], r["windows"]))
    label = np.array([r["toxic"] for r in rows])
    if len(np.unique(label)) < 2:
        return None
    owner = np.repeat(np.arange(len(rows)), [len(r["windows"]) for r in rows])
    windows = [bytes(w).split() for r in rows for w in r["windows"]]
    full = np.array([bool(w) for w in windows])
    return gru.fit([w for w in windows if w], owner[full], label)


class Scorer:
    """Scores texts with a network, keeping what it computed for words it has seen."""

    def __init__(self, net: gru.Network) -> None:
        self.net = net
        self.forget()

    def forget(self) -> None:
        self.number = gru.Numbers()
        self.taken = np.zeros((2, 1, gru.GATES), np.float32)  # the last row is for padding

    def best_windows(self, grids: list[np.ndarray]) -> np.ndarray:
        """Logits of all windows in ``grids``."""
        new = list(islice(self.number, self.taken.shape[1] - 1, None))
        if new:
            self.taken = np.concatenate([self.taken[:, :-1], self.net.inputs(new)[0]], axis=1)
        grid = np.concatenate(grids)
        return np.concatenate([self.net.run(self.taken, grid[s:s + WINDOWS_AT_ONCE])[0] for s in range(0, len(grid), WINDOWS_AT_ONCE)])

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The highest window score (0 to 1) of each text."""
        best = np.full(len(texts), -np.inf, np.float32)
        grids: list[np.ndarray] = []
        owners: list[np.ndarray] = []
        held = 0
        for i, text in enumerate(texts):
            words = words_of(text)
            starts = np.array(window_starts(len(words)))
            padded = np.full(len(words) + WINDOW, gru.PAD)
            padded[:len(words)] = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
            grids.append(padded[starts[:, None] + np.arange(WINDOW)])
            owners.append(np.full(len(starts), i))
            held += len(starts)
            if held >= 2 * WINDOWS_AT_ONCE or i == len(texts) - 1:
                np.maximum.at(best, np.concatenate(owners), self.best_windows(grids))
                grids, owners, held = [], [], 0
                if len(self.number) > WORDS_HELD:
                    self.forget()
        return gru.sigmoid(best)


def toxicity_scores(spark: SparkSession, docs: DataFrame, net: gru.Network | None) -> DataFrame:
    """``docs`` with ``score`` (double, 0 to 1): how likely the text is toxic.

    Null and empty texts get the score of an empty window. Without a network
    every row scores 0. Repeated rows score alike; other columns pass through,
    and a column named ``score`` is replaced.
    """
    kept = docs.drop("score")
    if net is None:
        return kept.withColumn("score", F.lit(0.0))
    shared = spark.sparkContext.broadcast(net)
    names = [*kept.columns, "score"]
    at = kept.columns.index("text")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                score = scorer.score(part.column(at).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score.astype(float))], names)

    schema = StructType([*kept.schema.fields, StructField("score", DoubleType())])
    return kept.mapInArrow(of_batches, schema)
