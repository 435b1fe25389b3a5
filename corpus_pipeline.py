"""Prepare a corpus for training: filter, deduplicate, decontaminate, mix and encode.

Every stage takes ``(spark, docs, folder)`` and works on all documents that the
stage before it kept. ``run`` writes each stage's result to the shared folder
and reads it again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import decontamination, jobs, mixing, simhash, toxicity
from ledgerflow.runtime import new_run_dir


def beside_others(docs: DataFrame, used: list[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The columns of ``docs`` after ``work``, which sees those in ``used``; all others are packed into one, so no name clashes with one that it adds."""
    others = [c for c in docs.columns if c not in used]
    if not others:
        return work(docs).select(docs.columns)
    done = work(docs.select(*used, F.struct(*others).alias("others")))
    return done.select(*[F.col("others").getField(c).alias(c) if c in others else c for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity network scores below one half; it learns from the labelled ones among ``docs``."""
    net = toxicity.train(docs, jobs.table(spark, folder, "labels"))
    return beside_others(docs, ["doc_id", "text"], lambda d: toxicity.toxicity_scores(spark, d, net).where(F.col("score") < 0.5))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(spark, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.benchmark_leaks(spark, docs, jobs.table(spark, folder, "benchmark"))
    return beside_others(docs, ["doc_id", "text"], lambda d: decontamination.drop_leaks(d, leaks))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that each source weighs the square root of its size."""
    return beside_others(docs, ["doc_id", "text", "source"], mixing.mix_sources)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in ORC files; returns where each document's ids lie, how many they are, and their checksum."""
    return jobs.store_tokens(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs, target = jobs.table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
