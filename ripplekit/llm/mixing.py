"""Mix document sources to target weights along a training curriculum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripplekit.session import table

WORD = r"[^\x20\x09-\x0D]+"

#: Relative intensity of a source at evenly spaced moments of training, in turn
#: for the sources in code-point order: heavy sources fade out, light ones fade in.
CURRICULUM = ((1.5, 1.0, 0.5), (1.0, 1.0, 1.0), (0.5, 1.0, 1.5))

#: Slices of the hash range in which the documents of a source are ordered.
SLICES = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Target words of each source from the words it has (``source``, ``source_size``).

    Sources in code-point order, null last, take ``weights`` in turn and share
    the total by weight. No target passes ``max_repeats`` times its source's
    size; the excess is shared again by weight until none does. Sources are
    visited by the size at which they saturate: each is capped if the level
    left for it and all later ones reaches its cap.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy((F.col("cap") / F.col("weight")).asc(), F.col("turn").asc())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything)
    ranked = sizes.withColumn("turn", ((F.row_number().over(named) - 1) % len(weights)).cast("int"))
    ranked = ranked.withColumns({"weight": F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("turn") + 1), "cap": F.col("source_size") * F.lit(float(max_repeats))})
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    capped = ranked.withColumn("capped", F.col("cap") <= F.col("weight") * level)
    rest = lambda value: F.coalesce(F.sum(value).over(everything), F.lit(0.0))
    level = (total - rest(F.when(F.col("capped"), F.col("cap")))) / rest(F.when(~F.col("capped"), F.col("weight")))
    return capped.select("source", "source_size", "turn", F.when(F.col("capped"), F.col("cap")).otherwise(F.col("weight") * level).alias("target"))


def _moment(share: Column, turn: Column, curriculum: Sequence[Sequence[float]]) -> Column:
    """The time (0 to 1) by which a source with this schedule has given ``share`` of its words.

    A schedule is linear between its knots, so the words given are its
    integral, quadratic between knots, and solved for the time there.
    """
    found = F.lit(1.0)
    for number, knots in enumerate(curriculum):
        step = 1.0 / (len(knots) - 1)
        areas = [(a + b) / 2 * step for a, b in zip(knots, knots[1:], strict=False)]
        asked, done, cases = share * F.lit(sum(areas)), 0.0, None
        for k, area in enumerate(areas):
            rate, slope, left = F.lit(float(knots[k])), F.lit((knots[k + 1] - knots[k]) / step), asked - F.lit(done)
            root = F.sqrt(F.greatest(rate * rate + F.lit(2.0) * slope * left, F.lit(0.0)))
            time = F.lit(k * step) + F.least(F.greatest(F.lit(2.0) * left / (rate + root), F.lit(0.0)), F.lit(step))
            done += area
            upto = asked <= F.lit(done) if k < len(areas) - 1 else F.lit(True)
            cases = F.when(upto, time) if cases is None else cases.when(upto, time)
        found = F.when(turn % len(curriculum) == number, cases).otherwise(found)
    return found


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: int = 3,
    curriculum: Sequence[Sequence[float]] = CURRICULUM,
    seed: int = 0,
) -> DataFrame:
    """Decide how often and when in training each document is used.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (words), and may have
    more columns. Each source's documents form a line in pseudo-random order,
    repeated up to ``max_repeats`` times and cut where the source's target is
    reached. The source's schedule is integrated and the demand inverted at the
    middle of each document to give its training position, from 0 to 1.

    Returns one row per input row: ``doc`` (a struct of all its columns),
    ``source_size``, ``target``, ``taken`` (words, repeats counted) and
    ``uses`` (``position`` and ``words`` of each use, by position); only the
    document at the cut gives fewer words than it has. A null or negative size
    counts as 0; such documents are used as their place in line allows, and
    give no words. Null sources form one source. Equal seeds give equal results, rows
    that are the same in id and size being interchangeable.
    """
    size = F.greatest(F.coalesce(F.col("size").cast("long"), F.lit(0)), F.lit(0))
    spot = F.xxhash64(F.lit(seed), F.col("doc_id"))
    lined = docs.select(F.struct("*").alias("doc"), F.col("source").alias("source"), size.alias("size"), spot.alias("spot"), F.pmod(spot, F.lit(SLICES)).alias("slice"))
    sums = lined.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("source", "slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("slice_start"))
    sizes = lined.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_repeats)
    plan = sums.alias("a").join(targets.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source"))).select("a.*", "source_size", "target", "turn")
    inside = Window.partitionBy("source", "slice").orderBy("spot", F.col("doc.doc_id"), "size").rowsBetween(Window.unboundedPreceding, -1)
    lined = lined.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    same = F.col("l.source").eqNullSafe(F.col("p.source")) & (F.col("l.slice") == F.col("p.slice"))
    placed = lined.alias("l").join(plan.alias("p"), same).select("l.doc", "l.size", "p.source_size", "p.target", "p.turn", (F.col("l.start") + F.col("slice_start")).alias("start"))
    turns = F.sequence(F.lit(0), F.lit(max_repeats - 1))
    uses = F.transform(turns, lambda turn: F.struct((F.col("start") + turn * F.col("source_size")).alias("start")))
    uses = F.filter(uses, lambda use: use["start"] < F.col("target"))
    words = lambda use: F.least(F.col("size"), F.ceil(F.col("target") - use["start"]))
    position = lambda use: _moment((use["start"] + words(use) / 2) / F.col("target"), F.col("turn"), curriculum)
    placed = placed.withColumn("uses", F.transform(uses, lambda use: F.struct(position(use).alias("position"), words(use).alias("words"))))
    taken = F.aggregate("uses", F.lit(0).cast("long"), lambda total, use: total + use["words"])
    return placed.select("doc", "source_size", "target", taken.alias("taken"), "uses")


def training_order(mixed: DataFrame) -> DataFrame:
    """One row per use of a document, range-partitioned and sorted by training position.

    Returns ``doc``, ``position`` and ``words``, how many leading words count;
    reading the partitions in order gives the curriculum.
    """
    return mixed.select("doc", F.explode("uses").alias("use")).select("doc", "use.*").orderBy("position", "doc.doc_id")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix over all ``documents``: per document its size, its source's size and target, and the words taken."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    mixed = mix_sources(table(spark, data_dir, "documents").select("doc_id", "source", words.alias("size")))
    first = F.get("uses", F.lit(0))["position"]
    return mixed.orderBy(first, "doc.doc_id").select("doc.doc_id", "doc.size", "source_size", "target", "taken", "uses")
