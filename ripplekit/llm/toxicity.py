"""Score documents for toxicity with class-conditional Kneser-Ney word models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplekit.llm.shared import MembershipFilter, keep_possible, plain_text, stored
from ripplekit.llm.wordhash import slices, words
from ripplekit.session import table

#: Taken off every count and given to the words that both classes share.
DISCOUNT = 0.75

#: Power to which a word's likelihood ratio counts, so that well-attested words outweigh those seen once.
EMPHASIS = 1.5

#: Parts of the labelled documents, each scored without itself to fit the curve from evidence to probability.
FOLDS = 4

#: The most frequent words, whose ratios every task holds; the others are joined, none of them being in a large share of the texts.
_USUAL = 1 << 16


def _word_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of labelled texts, each with the word before it, whose last three bits are class and fold instead."""
    for batch in batches:
        for first, end in slices(batch.column("text")):
            part = batch.slice(first, end - first)
            word, bounds = words(part.column("text"))
            if not len(word):
                continue
            before = np.concatenate([np.zeros(1, np.uint64), word[:-1]])
            before[bounds[:-1][bounds[:-1] < bounds[1:]]] = 0
            group = np.repeat(part.column("fold").to_numpy() * 2 + part.column("toxic").to_numpy(), np.diff(bounds)).astype(np.uint64)
            # 45 bits tell the words before one word apart, and the bytes left empty take no room in the shuffle.
            before = (before >> np.uint64(19) << np.uint64(3)) | group
            order = np.lexsort((before, word))
            word, before = word[order], before[order]
            new = np.append(True, (np.diff(word) != 0) | (np.diff(before) != 0))
            yield pa.RecordBatch.from_arrays([pa.array(word[new].view(np.int64)), pa.array(before[new].view(np.int64))], names=["word", "before"])


def _likelihood_ratios(counts: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """How much likelier each word is in toxic text, by the models that leave out one fold each.

    ``counts`` has for each ``word`` how many different words it follows in
    ordinary and toxic text of every fold (``n0``, ``n1``, ...). Kneser-Ney: what
    discounting frees in a class goes to the words in proportion to their
    counts in both classes together, so that rare words tell little. Returns
    ``word``, ``n`` and ``ratio0``, ``ratio1``, ... less what a word never seen has, and the latter.
    """
    seen = lambda k, toxic: sum(F.col(f"n{2 * j + toxic}") for j in range(FOLDS) if j != k)
    kept = lambda k, toxic: F.greatest(seen(k, toxic) - DISCOUNT, F.lit(0.0))
    both = [(k, toxic) for k in range(FOLDS) for toxic in (0, 1)]
    totals = counts.agg(F.count("*"), *[F.sum(seen(*of)) for of in both], *[F.sum(kept(*of)) for of in both]).first()
    size = {of: max(totals[1 + i] or 0, 1) for i, of in enumerate(both)}
    free = {of: 1 - (totals[1 + len(both) + i] or 0) / size[of] for i, of in enumerate(both)}
    unseen = np.array([(free[k, 1] / free[k, 0]) ** EMPHASIS for k in range(FOLDS)])
    ratios = []
    for k in range(FOLDS):
        shared = (seen(k, 0) + seen(k, 1) + 1e-3) / (size[k, 0] + size[k, 1] + 1e-3 * totals[0])
        ordinary, toxic = (kept(k, c) / size[k, c] + free[k, c] * shared for c in (0, 1))
        ratios.append((F.pow(toxic / ordinary, F.lit(EMPHASIS)) - float(unseen[k])).cast("float").alias(f"ratio{k}"))
    return counts.select("word", sum(F.col(f"n{k}") for k in range(2 * FOLDS)).alias("n"), *ratios), unseen


def _usual_words(usual: pa.Table, unseen: np.ndarray, possible: MembershipFilter):
    """Sum what the usual words of each text tell, and list its other words that the models may know."""
    word = np.append(usual.column("word").to_numpy().view(np.uint64), np.uint64(2**64 - 1))
    order = np.argsort(word)
    word, ratios = word[order], np.stack([np.append(usual.column(f"ratio{k}").to_numpy(), 0)[order] for k in range(FOLDS)])
    mean = ratios.mean(axis=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in slices(batch.column("text")):
                part = batch.slice(first, end - first)
                hashes, bounds = words(part.column("text"))
                n, fold = np.diff(bounds), part.column("fold").to_numpy()
                row, at = np.repeat(np.arange(len(n)), n), np.searchsorted(word, hashes)
                known = word[at] == hashes
                add = lambda told: np.bincount(row[known], told[known], minlength=len(n))
                crossed, told = add(ratios[fold[row], at]) + n * unseen[fold], add(mean[at]) + n * unseen.mean()
                rest = ~known & possible(hashes)
                ends = np.append(0, np.cumsum(np.bincount(row[rest], minlength=len(n)))).astype(np.int32)
                others = pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[rest].view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("row"), part.column("doc_id"), part.column("fold"), pa.array(n), pa.array(crossed), pa.array(told), others], names=["row", "doc_id", "fold", "n", "crossed", "told", "others"])

    return run


def _evidence(graded: DataFrame) -> Column:
    """How far the words of a text tell more than those of ordinary texts do, in standard deviations for its length."""
    ordinary = graded.where("toxic = 0 AND n > 0")
    usual = ordinary.agg((F.sum("told") / F.sum("n")).alias("mean"), F.avg(F.col("told") * F.col("told") / F.col("n")).alias("square"), F.avg("told").alias("told"), F.avg("n").alias("n")).first()
    mean = 1.0 if usual.mean is None else usual.mean
    variance = 0.0 if usual.mean is None else usual.square - 2 * mean * usual.told + mean**2 * usual.n
    scale = max(variance, 1e-6) ** 0.5
    return F.when(F.col("n") > 0, (F.col("told") - mean * F.col("n")) / F.sqrt("n") / scale).otherwise(0.0)


def _calibrate(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A rising curve from evidence to the share of toxic documents, as knots, from (evidence, toxic, count).

    Neighbouring stretches are pooled until their shares rise (isotonic
    regression); each counts one document in ten toxic beforehand.
    """
    pools: list[tuple[float, float, float, float]] = []  # from, to, toxic, all
    for x in np.unique(bins[:, 0]):
        at = bins[bins[:, 0] == x]
        pools.append((x, x, (at[:, 1] * at[:, 2]).sum(), at[:, 2].sum()))
        while len(pools) > 1 and pools[-2][2] * pools[-1][3] >= pools[-1][2] * pools[-2][3]:
            last = pools.pop()
            pools[-1] = (pools[-1][0], last[1], pools[-1][2] + last[2], pools[-1][3] + last[3])
    pools = pools or [(0.0, 0.0, 0.0, 0.0)]
    shares = np.repeat([(toxic + 0.1) / (n + 1) for _, _, toxic, n in pools], 2)
    return np.array([x for pool in pools for x in pool[:2]]), np.maximum.accumulate(shares)


def _scores(knots: np.ndarray, shares: np.ndarray):
    """Read the score for each document's evidence off the curve."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence = batch.column("evidence").to_numpy()
            # A slight general rise keeps the order of documents within a level stretch.
            score = 0.98 * np.interp(evidence, knots, shares) + 0.02 / (1 + np.exp(-evidence))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], names=["doc_id", "score"])

    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Probability that each document is toxic, learnt from the labelled ones.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); other or null labels, and
    labels without a document, are ignored. Two
    word models, of toxic and of ordinary text, rest on how many different
    words a word follows (Kneser-Ney continuation counts) and share their
    back-off. All words of a document count: the sum of their likelihood
    ratios is compared with what ordinary text of as many words has, in
    standard deviations, so that length does not make a text look toxic. A few
    toxic words in a long text still show, which a mean of logarithms would
    level out. A rising curve turns this evidence into a probability. The labelled documents are dealt
    into folds: the curve is fitted to each one's evidence by the model that
    did not see its fold, and all models together judge the documents. The counts are
    a table with one row per word, so the vocabulary may grow with the input.

    Returns one row per input row: ``doc_id`` and ``score`` (0 to 1). Null and
    empty texts have no evidence and get the score that goes with that. Without
    usable labels all scores are about 0.1. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    known = labels.where("toxic IN (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    labelled = keep_possible(rows, F.col("doc_id"), known.select("doc_id")).join(known, "doc_id")
    plain = labelled.select(plain_text(F.col("text")).alias("text"), "toxic")
    # By text, so that copies do not vouch for each other.
    fold = F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int").alias("fold")
    pairs = plain.select("text", "toxic", fold).mapInArrow(_word_pairs, "word long, before long").distinct()
    group = F.col("before").bitwiseAND(F.lit(7))
    counts = stored(pairs.groupBy("word").agg(*[F.count_if(group == k).alias(f"n{k}") for k in range(2 * FOLDS)]), "word-counts")
    ratios, unseen = _likelihood_ratios(counts)

    usual = ratios.orderBy(F.desc("n")).limit(_USUAL).toArrow()
    texts = rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", plain_text(F.col("text")).alias("text")).select("row", "doc_id", "text", fold)
    columns = "row long, doc_id long, fold int, n long, crossed double, told double, others array<long>"
    told = stored(texts.mapInArrow(_usual_words(usual, unseen, MembershipFilter(counts.select("word"))), columns), "usual-words")
    rest = told.select("row", "fold", F.explode("others").alias("word")).join(ratios.drop("n"), "word")
    names = [F.col(f"ratio{k}") for k in range(FOLDS)]
    rest = rest.groupBy("row").agg(F.sum(F.element_at(F.array(*names), F.col("fold") + 1)).alias("more_crossed"), F.sum(sum(names) / FOLDS).alias("more"))
    more = lambda name, by: (F.col(name) + F.coalesce(by, F.lit(0.0))).alias(name)
    told = stored(told.drop("others").join(rest, "row", "left").select("doc_id", "n", more("crossed", "more_crossed"), more("told", "more")), "told")

    seen = stored(told.join(known, "doc_id").select("toxic", "n", F.col("crossed").alias("told")), "labelled")
    evidence = _evidence(seen)
    bins = seen.groupBy(F.round(F.greatest(F.least(evidence, F.lit(20.0)), F.lit(-20.0)), 2).alias("x"), "toxic").count().collect()
    curve = _calibrate(np.array([[r.x, r.toxic, r["count"]] for r in bins], float).reshape(-1, 3))

    return told.select("doc_id", evidence.alias("evidence")).mapInArrow(_scores(*curve), "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training, to measure the scores."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def toxic_documents(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of all ``documents``, learnt from the ``labels`` that are not held out."""
    labels = table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
