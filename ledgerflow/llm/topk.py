"""Exact search for the highest inner products, term by term.

Vectors become sparse integer rows. A task gets one block of candidates and one
of queries. It inverts the candidates into postings (per term: rows and
weights), adds each query term's weighted postings to a dense score array, and
selects the query's best by partition. The blocks' winners are then merged.
Every query meets every candidate; only winners are shuffled back.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id long, vec_id long, score long"


def integer_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``terms``: floor(scale * x) of every component.

    Vectors that are null or hold a null or non-finite component, and rows
    without an id, take no part. An id with several vectors keeps the smallest.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    terms = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(terms).alias("terms"))


class Postings:
    """Rows and weights of each term over a block of sparse rows."""

    def __init__(self, ids: np.ndarray, vectors: list[np.ndarray]) -> None:
        order = np.argsort(ids)
        self.ids = ids[order]
        rows = np.repeat(np.arange(len(ids)), [len(vectors[i]) for i in order])
        weights = np.concatenate([vectors[i] for i in order]) if len(ids) else np.zeros(0, np.int64)
        terms = np.concatenate([np.arange(len(vectors[i])) for i in order]) if len(ids) else np.zeros(0, np.int64)
        by_term = np.lexsort((rows, terms))
        by_term = by_term[weights[by_term] != 0]
        self.rows, self.weights = rows[by_term], weights[by_term]
        self.ends = np.searchsorted(terms[by_term], np.arange((terms.max() if len(terms) else 0) + 2))

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` highest rows but the query's own; ties go to smaller ids."""
        scores = np.zeros(len(self.ids), np.int64)
        for term in np.flatnonzero(query[:len(self.ends) - 1]):
            at = slice(self.ends[term], self.ends[term + 1])
            scores[self.rows[at]] += query[term] * self.weights[at]
        others = np.flatnonzero(self.ids != query_id)
        scores = scores[others]
        if len(others) > k:
            least = np.partition(scores, -k)[-k]
            above = np.flatnonzero(scores > least)
            chosen = np.concatenate([above, np.flatnonzero(scores == least)[:k - len(above)]])
            others, scores = others[chosen], scores[chosen]
        return self.ids[others], scores


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, candidates_at_once: int = 8192, queries_at_once: int = 2048) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` highest inner products of each query.

    Both tables have ``vec_id`` and ``terms`` (integers; missing ones at the end
    count as 0), one row an id. A query's own id is no candidate; ties go to
    the smaller id. An empty table on either side gives an empty result.
    """
    blocks = -(-vectors.count() // candidates_at_once) or 1
    query_blocks = -(-queries.count() // queries_at_once) or 1

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    sides = vectors.select(F.lit(False).alias("asks"), "vec_id", "terms", block(blocks).alias("b"), every(query_blocks).alias("q")).unionByName(
        queries.select(F.lit(True).alias("asks"), "vec_id", "terms", every(blocks).alias("b"), block(query_blocks).alias("q")))

    def search(group: pa.Table) -> pa.Table:
        asks, ids = group["asks"].to_numpy(), group["vec_id"].to_numpy()
        terms = group["terms"].combine_chunks()
        ends, values = terms.offsets.to_numpy(), terms.values.to_numpy()
        rows = [values[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        postings = Postings(ids[~asks], [rows[i] for i in np.flatnonzero(~asks)])
        found = [(ids[i], *postings.best(ids[i], rows[i], k)) for i in np.flatnonzero(asks)]
        empty = [np.zeros(0, np.int64)]
        return pa.table({"query_id": np.concatenate(empty + [np.full(len(v), q) for q, v, _ in found]),
                         "vec_id": np.concatenate(empty + [v for _, v, _ in found]), "score": np.concatenate(empty + [s for _, _, s in found])})

    winners = sides.groupBy("b", "q").applyInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return winners.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
