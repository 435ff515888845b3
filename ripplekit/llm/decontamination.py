"""Find documents that contain benchmark items, also with their passages reordered."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplekit.llm.shared import MembershipFilter, plain_text, stored
from ripplekit.llm.wordhash import shingles, slices, words
from ripplekit.session import table

#: Words that a tile has at least.
MIN_MATCH = 5

#: Share of an item's words that must lie in tiles.
COVERAGE = 0.5

#: Words that must lie in tiles at least; items with fewer must occur whole. Short
#: questions often share their opening words and differ in the one that counts.
LEAST_WORDS = 12

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class _Runs:
    """Karp-Rabin hashes of all runs of a given length in a word sequence, marked words excepted."""

    def __init__(self, words: np.ndarray):
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(_ODD, len(words)), dtype=np.uint64)])
        self.scale = _powers(_ODD_INVERSE, len(words) + 1)
        self.marked = np.zeros(len(words), bool)

    def of(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the unmarked runs begin, and their hashes."""
        marks = np.concatenate([[0], np.cumsum(self.marked)])
        starts = np.flatnonzero(marks[length:] == marks[:-length]) if length < len(marks) else np.empty(0, np.int64)
        return starts, (self.sums[starts + length] - self.sums[starts]) * self.scale[starts]


def tiles(item: np.ndarray, text: np.ndarray, min_match: int = MIN_MATCH) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two word sequences: (start in item, start in text, length) of each tile.

    Marks the longest common run of unmarked words, again and again, until none
    has ``min_match`` words (the whole item, if it has fewer). No word is in
    two tiles, and tiles may come in any order.
    """
    low = min(min_match, len(item))
    if not low or len(text) < low:
        return []
    a, b, found = _Runs(item), _Runs(text), []
    high = min(len(item), len(text))
    while True:
        shortest, longest = low - 1, high
        while shortest < longest:
            length = (shortest + longest + 1) // 2
            if np.isin(a.of(length)[1], b.of(length)[1]).any():
                shortest = length
            else:
                longest = length - 1
        if shortest < low:
            return found
        high = shortest
        (a_starts, a_hashes), (b_starts, b_hashes) = a.of(high), b.of(high)
        places: dict[int, list[int]] = {}
        common = np.isin(b_hashes, a_hashes)
        for start, value in zip(b_starts[common].tolist(), b_hashes[common].tolist(), strict=True):
            places.setdefault(value, []).append(start)
        for start, value in zip(a_starts.tolist(), a_hashes.tolist(), strict=True):
            if a.marked[start : start + high].any():
                continue
            for other in places.get(value, ()):
                if not b.marked[other : other + high].any():
                    a.marked[start : start + high] = b.marked[other : other + high] = True
                    found.append((start, other, high))
                    break


def _text(rows: DataFrame, id_col: str, text_col: str, name: str) -> DataFrame:
    return rows.select(F.col(id_col).cast("long").alias(name), plain_text(F.col(text_col)).alias("text"))


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    coverage: float = COVERAGE,
    least_words: int = LEAST_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Pairs of documents and benchmark items whose words they contain.

    Runs of ``min_match`` words that both share are the seeds: a filter of
    fixed size, built from the items, picks the documents that may have any,
    and a join finds the items. A pair with enough seeds to reach ``coverage``
    is tiled. Case and punctuation do not count.

    Returns ``doc_id``, ``item_id``, ``coverage`` (share of the item's words in
    tiles) and ``tiles`` (their number) for pairs at or above ``coverage`` with
    ``least_words`` words in tiles; other documents have no row. Items of fewer
    than ``least_words`` words must occur whole, in any order of their tiles. Null and empty texts match nothing. Repeated rows give
    repeated pairs; other columns are ignored.
    """
    items = _text(benchmark, item_id_col, item_text_col, "item_id").withColumn("item", F.monotonically_increasing_id())

    def item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, bounds = words(batch.column("text"))
            for k, item in enumerate(batch.column("item").to_pylist()):
                own = hashes[bounds[k] : bounds[k + 1]]
                # A short item's seed is its whole text, of which a document's seeds of that length are asked for.
                seeds, count = np.unique(shingles(own, min_match), return_counts=True)
                n = len(seeds)
                yield pa.RecordBatch.from_arrays([pa.array([item] * n, pa.int64()), pa.array(seeds.view(np.int64)), pa.array(count), pa.array([len(own)] * n, pa.int64())], names=["item", "seed", "times", "n_words"])

    items = stored(items, "items")
    seeds = stored(items.mapInArrow(item_seeds, "item long, seed long, times long, n_words long"), "item-seeds")
    lengths = sorted({min_match} | {r.n_words for r in seeds.where(F.col("n_words") < min_match).select("n_words").distinct().collect()})
    possible = MembershipFilter(seeds.select("seed"))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in slices(batch.column("text")):
                part = batch.slice(first, end - first)
                hashes, bounds = words(part.column("text"))
                rows, found = [], []
                for k in range(part.num_rows):
                    own = hashes[bounds[k] : bounds[k + 1]]
                    every = np.concatenate([shingles(own, n) for n in lengths if n <= len(own)] or [own[:0]])
                    every = np.unique(every[possible(every)])
                    if len(every):
                        rows.append(k)
                        found.append(every.view(np.int64))
                if rows:
                    picked = part.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays([picked.column("row"), picked.column("doc_id"), picked.column("text"), pa.array(found, pa.list_(pa.int64()))], names=["row", "doc_id", "text", "seeds"])

    rows = _text(docs, id_col, text_col, "doc_id").select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    hits = stored(rows.mapInArrow(candidates, "row long, doc_id long, text string, seeds array<long>"), "candidates")
    matched = hits.select("row", F.explode("seeds").alias("seed")).join(seeds, "seed")
    enough = F.sum("times") * min_match >= F.greatest(F.first("n_words") * F.lit(coverage), F.least(F.first("n_words"), F.lit(least_words)))
    pairs = matched.groupBy("row", "item").agg(enough.alias("enough")).where("enough").select("row", "item")
    texts = pairs.join(hits.select("row", "doc_id", "text"), "row").join(items.select("item", "item_id", F.col("text").alias("item_text")), "item")

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in slices(batch.column("text")):
                part = batch.slice(first, end - first)
                (doc, at), (item, item_at) = words(part.column("text")), words(part.column("item_text"))
                covered, count, kept = [], [], []
                for k in range(part.num_rows):
                    own = item[item_at[k] : item_at[k + 1]]
                    found = tiles(own, doc[at[k] : at[k + 1]], min_match)
                    tiled = sum(t[2] for t in found)
                    if tiled >= max(coverage * len(own), min(len(own), least_words)):
                        kept.append(k)
                        covered.append(tiled / len(own))
                        count.append(len(found))
                ids = part.select(["doc_id", "item_id"]).take(pa.array(kept, pa.int64()))
                yield pa.RecordBatch.from_arrays([*ids.columns, pa.array(covered, pa.float64()), pa.array(count, pa.int64())], names=["doc_id", "item_id", "coverage", "tiles"])

    return texts.select("doc_id", "item_id", "text", "item_text").mapInArrow(tile, "doc_id long, item_id long, coverage double, tiles long")


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs of ``documents`` and ``benchmark`` items that they contain."""
    return contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
