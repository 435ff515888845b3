"""Rank all documents for each of many short queries, by the terms they share."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ripplekit.llm.shared import stored
from ripplekit.llm.wordhash import slices, words
from ripplekit.session import table

#: Characters of queries that are searched together; more queries take several searches.
BLOCK_CHARS = 20_000_000

#: Documents of similar vector length that are tested together.
BUCKET = 1024

#: A query's heaviest terms, which are looked up in a bucket before documents are scored in full.
FOCUS = 8

_SCALE = 1_000_000_000
_SLACK = 1 + 1e-9
_GROUPS = 64

#: All bytes that are neither ASCII letters and digits nor part of other characters separate terms.
_SEPARATED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of a text column, A-Z taken as a-z, and where each row's terms begin."""
    column = pa.compute.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, text = column.buffers()
    text = pa.py_buffer((text.to_pybytes() if text else b"").translate(_SEPARATED))
    return words(pa.Array.from_buffers(pa.large_binary(), len(column), [None, offsets, text], offset=column.offset))


def _vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Length of each document in terms, and which terms of the ascending ``vocabulary`` it holds how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in slices(batch.column("text")):
                hashes, bounds = _terms(batch.column("text").slice(first, end - first))
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[place] == hashes
                row = np.repeat(np.arange(end - first), np.diff(bounds))[known]
                entries, times = np.unique(row * len(vocabulary) + place[known], return_counts=True)
                starts = pa.array(np.searchsorted(entries, np.arange(end - first + 1) * len(vocabulary)), pa.int32())
                listed = lambda values: pa.ListArray.from_arrays(starts, pa.array(values, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first), pa.array(np.diff(bounds), pa.int64()), listed(entries % len(vocabulary)), listed(times)],
                    names=["doc_id", "n", "terms", "times"],
                )

    return docs.mapInArrow(run, "doc_id long, n long, terms array<int>, times array<int>")


class _Query:
    """A query's terms from heavy to light, with weights, and its best documents so far."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray):
        order = np.argsort(-weights, kind="stable")
        self.terms, self.weights = terms[order], weights[order]
        self.length = math.sqrt(float(np.sum(self.weights.astype(float) ** 2)))
        self.light_length = math.sqrt(float(np.sum(self.weights[FOCUS:].astype(float) ** 2)))
        self.least = 1
        self.scores, self.docs = np.empty(0, np.int64), np.empty(0, np.int64)

    def offer(self, scores: np.ndarray, docs: np.ndarray, k: int) -> None:
        scores, docs = np.concatenate([self.scores, scores]), np.concatenate([self.docs, docs])
        best = np.lexsort((docs, -scores))[:k]
        self.scores, self.docs = scores[best], docs[best]
        if len(best) == k:
            self.least = max(1, int(self.scores[-1]))


class _Bucket:
    """Documents of similar vector length, with their entries also sorted by term."""

    def __init__(self, rows: np.ndarray, starts: np.ndarray, terms: np.ndarray, impacts: np.ndarray, lengths: np.ndarray):
        self.lengths, self.counts = lengths[rows], np.diff(starts)[rows]
        self.ends = np.cumsum(self.counts)
        taken = np.repeat(starts[rows] - self.ends + self.counts, self.counts) + np.arange(self.ends[-1])
        self.terms, self.impacts = terms[taken], impacts[taken]
        by_term = np.argsort(self.terms, kind="stable")
        self.rows, self.listed = np.repeat(np.arange(len(rows)), self.counts)[by_term], self.impacts[by_term].astype(float)
        self.lists = np.searchsorted(self.terms[by_term], np.arange(self.terms.max() + 2))

    def possible(self, query: _Query) -> np.ndarray:
        """Documents whose score may reach the query's least: heavy terms count as they are, the others by the bound on what is left of both vectors."""
        known, left = np.zeros(len(self.lengths)), self.lengths**2
        for term, weight in zip(query.terms[:FOCUS], query.weights[:FOCUS], strict=True):
            if term + 1 < len(self.lists):
                own = slice(self.lists[term], self.lists[term + 1])
                known[self.rows[own]] += weight * self.listed[own]
                left[self.rows[own]] -= self.listed[own] ** 2
        return np.flatnonzero((known + query.light_length * np.sqrt(np.maximum(left, 0)) + 1) * _SLACK >= query.least)

    def scores(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores, in integers."""
        counts = self.counts[rows]
        ends = np.cumsum(counts)
        taken = np.repeat(self.ends[rows] - ends, counts) + np.arange(ends[-1])
        sums = np.concatenate([[0], np.cumsum(weights[self.terms[taken]] * self.impacts[taken])])
        return sums[ends] - sums[ends - counts]


def _search(queries: Sequence[tuple[np.ndarray, np.ndarray]], size: int, documents: int, total: int, k: int):
    """Find the ``k`` best documents of a partition for every query.

    Long vectors come first. Once a bucket's longest vector times the query's
    length cannot reach the least score that still counts, neither can any later one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weights = [_Query(*q) for q in queries], np.zeros(size, np.int64)
        for batch in batches:
            held = pa.compute.list_value_length(batch.column("terms")).to_numpy(zero_copy_only=False).astype(np.int64)
            starts = np.concatenate([[0], np.cumsum(held)])
            terms, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
            ids, n = batch.column("doc_id").to_numpy(), batch.column("n").to_numpy()
            norm = 100 - 25 + 25 * n * documents // total
            impacts = _SCALE * times // (1000 * times + 12 * np.repeat(norm, held))
            lengths = np.sqrt(np.bincount(np.repeat(np.arange(len(n)), held), impacts.astype(float) ** 2, len(n)))
            order = np.argsort(-lengths, kind="stable")[: np.count_nonzero(held)]
            waiting = asked
            for first in range(0, len(order), BUCKET):
                rows = order[first : first + BUCKET]
                waiting = [q for q in waiting if (q.length * lengths[rows[0]] + 1) * _SLACK >= q.least]
                if not waiting:
                    break
                bucket = _Bucket(rows, starts, terms, impacts, lengths)
                for query in waiting:
                    near = bucket.possible(query)
                    if len(near):
                        weights[query.terms] = query.weights
                        scores = bucket.scores(near, weights)
                        weights[query.terms] = 0
                        good = scores >= query.least
                        query.offer(scores[good], ids[rows[near[good]]], k)
        found = [pa.array(np.repeat(np.arange(len(asked)), [len(q.docs) for q in asked]), pa.int64())]
        found += [pa.array(np.concatenate([getattr(q, name) for q in asked]), pa.int64()) for name in ("docs", "scores")]
        yield pa.RecordBatch.from_arrays(found, names=["query", "doc_id", "score"])

    return run


def _best(docs: DataFrame, items: Sequence[Row], k: int) -> DataFrame | None:
    """The best documents for queries that fit in memory."""
    spark, texts = docs.sparkSession, {}
    for item in items:
        texts.setdefault(item[0], []).append(item[1])
    hashes, bounds = _terms(pa.array([" ".join(t or "" for t in own) for own in texts.values()], pa.large_string()))
    vocabulary = np.unique(hashes)
    if not len(vocabulary):
        return None
    vectors = stored(_vectors(docs, vocabulary), "term-vectors")
    documents, total = vectors.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    held = np.zeros(len(vocabulary), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[row.term] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in held], np.int64)
    queries = []
    for start, end in zip(bounds, bounds[1:], strict=False):
        repeats = Counter(np.searchsorted(vocabulary, hashes[start:end]).tolist())
        terms = np.array(sorted(repeats), np.int64)
        queries.append((terms, weight[terms] * np.array([repeats[t] for t in terms.tolist()], np.int64)))
    found = vectors.where("n > 0 AND doc_id IS NOT NULL").mapInArrow(_search(queries, len(vocabulary), documents, total or 1, k), "query long, doc_id long, score long")
    names = spark.createDataFrame(list(enumerate(texts)), "query long, item_id long")
    rank = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id"))
    some = found.withColumn("group", F.pmod("doc_id", F.lit(_GROUPS))).withColumn("rank", rank("query", "group")).where(F.col("rank") <= k)
    return some.withColumn("rank", rank("query")).where(F.col("rank") <= k).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Rank all documents for each item by BM25-like scores in exact integers.

    Terms are runs of ASCII letters and digits and of all other characters
    beyond ASCII; A-Z count as a-z. A term weighs more the fewer documents hold
    it; its repeats in a document count less and less, and less in long
    documents. Returns the ``k`` best documents of each item with a score above
    0: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; of equal scores,
    the smaller ``doc_id`` goes first. Rows of one ``item_id`` are one item;
    null or empty texts on either side match nothing, a repeated document row
    counts as a further document, one without id counts but is never returned,
    and other columns are ignored.

    Documents become vectors of term impacts, which each task sorts by length
    into buckets. A bound on the lengths discards whole buckets, one on the
    heaviest terms most documents of the others, and what is left is scored
    exactly. Terms are compared by 64-bit hashes.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    items = items.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).cast("string").alias("text"))
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    parts = (_best(docs, items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect(), k) for block in range(blocks))
    found = [part for part in parts if part is not None]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each ``benchmark`` item best."""
    return ranked_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
