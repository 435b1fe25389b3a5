"""Corpus jobs: each applies one operator to the tables of a folder, ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import class_model, clustering, decontamination, hosts, jaccard, mixing, personal_data, simhash, tokens, topk, toxicity, warc
from ledgerflow.runtime import new_run_dir

END_ID = 2
TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(folds: int) -> Column:
    """The hold-out fold of a document: fold 0 is never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, verbatim or with exchanged numbers, names and units."""
    return decontamination.benchmark_leaks(spark, table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("text_hash")


def balance_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus resampled so that each source weighs the square root of its size."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token ids in ORC files and read back each document's place, length and checksum."""
    return store_tokens(spark, table(spark, folder, "documents"))


def store_tokens(spark: SparkSession, docs: DataFrame) -> DataFrame:
    target = f"{new_run_dir(spark, 'tokens')}/orc"
    tokens.write_tokens(spark, docs, target, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID)
    return tokens.token_index(spark, target)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from a network trained without the held-out fifth."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    net = toxicity.train(docs, table(spark, folder, "labels").where(fold(5) != 0))
    scored = toxicity.toxicity_scores(spark, docs, net)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(spark, table(spark, folder, "documents"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors by inner product of every hundredth vector."""
    target = f"{new_run_dir(spark, 'vectors')}/terms"
    topk.integer_vectors(table(spark, folder, "embeddings")).write.parquet(target)
    vectors = spark.read.parquet(target)
    return topk.top_k(vectors, vectors.where("vec_id % 100 = 0"))


def group_similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return jaccard.similar_groups(spark, table(spark, folder, "documents"))


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector after ten rounds of exact k-means with eight centroids."""
    return clustering.k_means(spark, table(spark, folder, "embeddings"))


#: Host and path rules of the page filter, before any reputation.
URL_RULES = [hosts.Rule("block", "net", "/"), hosts.Rule("allow", "example.net", "/en/"), hosts.Rule("block", "example.com", "/de/"),
             hosts.Rule("allow", "org", "/fr/")]


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's url: by rule, else by its host's reputation for pages of symbol junk."""
    pages = table(spark, folder, "pages").select("page_id", "url", hosts.looks_bad(F.col("html")).alias("bad"))
    return hosts.judge_urls(pages, URL_RULES)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, and list the records read back."""
    target = f"{new_run_dir(spark, 'warc')}/archives"
    warc.write_archives(table(spark, folder, "pages"), target)
    return warc.page_records(warc.read_archives(spark, target))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a class model trained without the held-out tenth."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scores = class_model.language_scores(spark, docs, fold(10) != 0)
    return scores.withColumn("held_out", fold(10) == 0)


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    found = personal_data.personal_data(table(spark, folder, "documents"))
    fixed = list(personal_data.PATTERNS)
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in fixed],
                        F.sha2(personal_data.listed(fixed).cast("binary"), 256).alias("base_sha256"),
                        personal_data.listed([*fixed, personal_data.OTHER]).alias("spans"))
