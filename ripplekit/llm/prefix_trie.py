"""The trie of conversation openings: what could be computed once and reused by all that begin alike."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ripplekit.llm.shared import stored
from ripplekit.operators.scan import Running, global_rank, ordered_scan

#: Turns of a conversation that are scanned together.
SEGMENT = 4096

#: Counters in a row of the sketch, at most. A fuller sketch sends more prefixes to exact grouping.
MOST_COUNTERS = 1 << 21
_SKETCH_ROWS = 2

#: Conversation ids that are joined to one text before hashing.
_IDS_AT_ONCE = 50_000
_MERSENNE = (1 << 31) - 1


class PrefixCounts:
    """A count-min sketch of 64-bit digests, of which only 'seen once' or 'perhaps more often' is kept."""

    def __init__(self, digests: DataFrame, name: str):
        counters = int(min(MOST_COUNTERS, max(1024, 4 * digests.count())))
        sketch = digests.agg(F.count_min_sketch(name, F.lit(2 / counters), F.lit(1 - 0.5**_SKETCH_ROWS), F.lit(7))).first()[0]
        # Version, total, rows and counters in a row; then a factor for each row and all counters.
        rows, self.width = (int(n) for n in np.frombuffer(sketch, ">i4", 2, 12))
        self.factors = np.frombuffer(sketch, ">i8", rows, 20).astype(np.int64)
        self.several = np.frombuffer(sketch, ">i8", offset=20 + 8 * rows).reshape(rows, self.width) > 1

    def maybe_shared(self, digests: np.ndarray) -> np.ndarray:
        """Whether each digest may occur more than once; where false, it occurs once for certain."""
        found = np.ones(len(digests), bool)
        for factor, several in zip(self.factors, self.several, strict=True):
            place = digests * factor
            place = (place + (place >> 32)) & _MERSENNE
            found &= several[place % self.width]
        return found


def _turn_digests(conversations: DataFrame) -> DataFrame:
    """Every turn with its position and the digests of the conversation up to it and before it.

    The digest of an opening is the exclusive or of the hashes of its turns,
    each hashed with its position. It therefore adds up over segments, and a
    conversation of any length is spread over many tasks.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    content = [F.xxhash64(F.lit(lane), text("role"), text("text")).alias(f"content_{lane}") for lane in "ab"]
    turns = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *content, F.length(text("text")).cast("long").alias("chars"))
    order = [F.col("turn").asc_nulls_first(), F.col("content_a"), F.col("content_b")]
    placed = global_rank(turns, order, ["conv_id"], "depth").withColumn("segment", F.floor((F.col("depth") - 1) / SEGMENT))
    lanes = {lane: F.xxhash64(F.lit(lane), "depth", f"content_{lane}") for lane in "ab"}
    placed = placed.select("conv_id", "segment", "depth", "chars", *[hashed.alias(f"turn_{lane}") for lane, hashed in lanes.items()])
    before, whole = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("conv_id")
    folded = lambda name, window: F.coalesce(F.bit_xor(name).over(window), F.lit(0))
    segments = placed.groupBy("conv_id", "segment").agg(F.count("*").alias("turns"), *[F.bit_xor(f"turn_{lane}").alias(f"turn_{lane}") for lane in "ab"])
    segments = segments.select("conv_id", "segment", F.sum("turns").over(whole).alias("last"), *[folded(f"turn_{lane}", before).alias(f"carried_{lane}") for lane in "ab"])
    within = Window.partitionBy("conv_id", "segment").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    run = placed.withColumns({lane: F.bit_xor(f"turn_{lane}").over(within) for lane in "ab"}).join(segments, ["conv_id", "segment"])
    digest = {lane: F.col(lane).bitwiseXOR(F.col(f"carried_{lane}")) for lane in "ab"}
    return run.select(
        "conv_id",
        "depth",
        "chars",
        (F.col("depth") == F.col("last")).alias("ends"),
        *[digest[lane].alias(lane) for lane in "ab"],
        *[digest[lane].bitwiseXOR(F.col(f"turn_{lane}")).alias(f"above_{lane}") for lane in "ab"],
    )


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write runs of sorted ids that belong to one node as one text."""
    for batch in batches:
        a, b, ids = (batch.column(name).to_numpy() for name in ("a", "b", "conv_id"))
        starts = np.flatnonzero((np.diff(a, prepend=0) != 0) | (np.diff(b, prepend=0) != 0) | (np.arange(len(a)) % _IDS_AT_ONCE == 0))
        texts = [",".join(map(str, part.tolist())) for part in np.split(ids, starts[1:])] if len(a) else []
        yield pa.RecordBatch.from_arrays([pa.array(a[starts]), pa.array(b[starts]), pa.array(ids[starts]), pa.array(texts, pa.large_string())], names=["a", "b", "least", "ids"])


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the texts of each node one after the other, without holding them."""
    node, state = None, None
    answer = lambda: pa.RecordBatch.from_arrays([pa.array([node[0]]), pa.array([node[1]]), pa.array([state.hexdigest()])], names=["a", "b", "ends_sha256"])
    for batch in batches:
        for a, b, ids in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), batch.column("ids"), strict=True):
            if (a, b) == node:
                state.update(b",")
            else:
                if node:
                    yield answer()
                node, state = (a, b), hashlib.sha256()
            state.update(ids.as_buffer())
    if node:
        yield answer()


def _ends(members: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their ascending, comma-joined ids.

    The ids are range-partitioned, so that many tasks write down those of a
    common node; the hash, which goes through them in order, reads few long texts.
    """
    ids = members.select("a", "b", "conv_id").repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
    texts = ids.mapInArrow(_join_ids, "a long, b long, least long, ids string")
    return texts.repartition("a", "b").sortWithinPartitions("a", "b", "least").mapInArrow(_hash_ids, "a long, b long, ends_sha256 string")


def prefix_trie(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Build the trie of the first turns that conversations share.

    ``conversations`` has a row per turn: ``conv_id``, ``turn`` (its order, null
    first), ``role`` and ``text`` (null counts as empty); turns of equal order
    go in a fixed order of their contents. Turns without ``conv_id`` and other
    columns are ignored.
    ``ids`` may name further conversations, which have no turns. A node stands
    for a distinct sequence of first turns, the root for none; its members are
    the conversations that begin so. Returns for each node:

    * ``conv_id``, the smallest member, whose first ``depth`` turns are the node's;
    * ``parent_conv_id``, the ``conv_id`` of the parent, null for the root;
    * ``n_convs``, ``n_children``, and ``n_leaves``, the childless nodes at or below it;
    * ``saved_tokens``, the characters at or below it that need not be processed
      again if each node's last turn is processed once;
    * ``ends_sha256``, the hash of the ids of members that end here.

    A count-min sketch of all openings is made first. An opening counted once
    belongs to one conversation, as do all that continue it: such tails become
    nodes where they are. Only the others are shuffled and grouped exactly.
    Openings are told apart by 128-bit digests. No rows give no nodes.
    """
    turns = stored(_turn_digests(conversations), "openings")
    counts = PrefixCounts(turns, "a")

    @F.pandas_udf("boolean")
    def maybe_shared(digests: pd.Series) -> pd.Series:
        return pd.Series(counts.maybe_shared(digests.to_numpy()))

    below_root = F.col("depth") == 1
    turns = turns.withColumns({"common": maybe_shared("a"), "common_above": below_root | maybe_shared("above_a")})
    turns = stored(turns, "screened-openings")
    none = F.lit(0).cast("long")
    firsts = turns.where("depth = 1").select("conv_id", F.lit(False).alias("ends"))
    if ids is not None:
        firsts = firsts.union(ids.select(F.col("conv_id").cast("long").alias("conv_id")).distinct().join(firsts, "conv_id", "left_anti").withColumn("ends", F.lit(True)))
    root = firsts.select("conv_id", none.alias("depth"), none.alias("chars"), "ends", *[none.alias(c) for c in ("a", "b", "above_a", "above_b")])
    shared = stored(turns.where("common").select(*root.columns).union(root), "shared-openings")
    tails = turns.where("NOT common")

    groups = shared.groupBy("a", "b", "depth").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *[F.min(c).alias(c) for c in ("chars", "above_a", "above_b")])
    parents = groups.where("depth > 0").select("above_a", "above_b").union(tails.where("common_above").select("above_a", "above_b"))
    children = parents.groupBy(F.col("above_a").alias("a"), F.col("above_b").alias("b")).agg(F.count("*").alias("n_children"))
    groups = groups.join(children, ["a", "b"], "left").fillna(0, ["n_children"])
    # A node hangs on the path of its smallest member; sums run along these paths.
    weighed = groups.withColumn("saved", (F.col("n_convs") - 1) * F.col("chars"))
    groups = stored(ordered_scan(weighed, ["conv_id"], [F.col("depth"), F.col("a"), F.col("b")], [Running("passed", "sum", "saved")]), "shared-nodes")

    # What each conversation adds to all nodes it belongs to: the sum of its own path, and its leaf.
    owned = groups.select("conv_id", "saved", (F.col("n_children") == 0).cast("long").alias("leaf"))
    owned = owned.union(tails.where("ends").select("conv_id", none, F.lit(1).cast("long"))).groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.sum("leaf").alias("leaf"))
    sums = shared.select("a", "b", "conv_id").join(owned.where("saved > 0 OR leaf > 0"), "conv_id").groupBy("a", "b").agg(F.sum("saved").alias("below"), F.sum("leaf").alias("n_leaves"))

    above = groups.select(F.col("a").alias("above_a"), F.col("b").alias("above_b"), F.col("conv_id").alias("parent"))
    no_ends = F.sha2(F.lit("").cast("binary"), 256)
    nodes = groups.join(sums, ["a", "b"], "left").join(_ends(shared.where("ends")), ["a", "b"], "left").join(above, ["above_a", "above_b"], "left")
    nodes = nodes.select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > 0, F.coalesce("parent", "conv_id")).alias("parent_conv_id"),
        "n_convs",
        "n_children",
        F.coalesce("n_leaves", none).alias("n_leaves"),
        # What the path holds above this node belongs to its member too, but is not below.
        (F.coalesce("below", none) - F.col("passed") + F.col("saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", no_ends).alias("ends_sha256"),
    )
    alone = lambda parent: [
        "conv_id",
        "depth",
        parent.alias("parent_conv_id"),
        F.lit(1).cast("long").alias("n_convs"),
        (~F.col("ends")).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"),
        none.alias("saved_tokens"),
        F.when(F.col("ends"), F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(no_ends).alias("ends_sha256"),
    ]
    heads = tails.where("common_above").join(above, ["above_a", "above_b"], "left")
    return nodes.union(heads.select(*alone(F.coalesce("parent", "conv_id")))).union(tails.where("NOT common_above").select(*alone(F.col("conv_id"))))
