"""Join documents whose word shingles overlap, by a blocked sparse matrix product."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplekit.llm.components import connected_components
from ripplekit.llm.shared import MembershipFilter, stored
from ripplekit.llm.wordhash import mix, shingles, slices, words
from ripplekit.session import table

#: Entries of the incidence matrix that one block of shingles holds, about.
BLOCK_ENTRIES = 500_000

#: Documents per shingle up to which all pairs are formed at once.
SMALL_COLUMN = 16

#: Shingles of which the occurrences are counted together, about.
COUNTED_TOGETHER = 8_000_000

#: Set sizes are taken together in bands; a size is at most e^(1/16), 6%, larger than the least of its band.
BANDS = 16

_CELLS = 1 << 24
_PARTS = 16


def _sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and ascending distinct shingle hashes of every text."""
    for first, end in slices(column):
        hashes, bounds = words(column.slice(first, end - first))
        for k in range(end - first):
            yield first + k, np.unique(shingles(hashes[bounds[k] : bounds[k + 1]], size))


def _name(own: np.ndarray) -> np.uint64:
    """A 64-bit name of a shingle set: equal sets have equal names."""
    return mix(np.array([np.bitwise_xor.reduce(mix(own + np.uint64(1))) + np.uint64(len(own))]))[0]


def _least_overlap(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that sets of sizes ``a`` and ``b`` must share to reach the similarity."""
    return -(-(a + b) * percent // (100 + percent))


def _length(n, percent: int):
    """How many of a set's first shingles can decide: one must be shared with every set similar to it."""
    return n - -(-n * percent // 100) + 1


def _least_shared(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Of the first shingles of two sets, how many both must have to reach the similarity.

    All but the last ``need - 1`` shingles of either set hold a common one if
    ``need`` are common at all, and each further place holds one more.
    """
    need = _least_overlap(a, b, percent)
    return np.minimum(_length(a, percent) - a, _length(b, percent) - b) + need


def _summarise(size: int):
    """Name and size of every document's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, n = np.zeros(batch.num_rows, np.uint64), np.zeros(batch.num_rows, np.int64)
            for row, own in _sets(batch.column("text"), size):
                n[row] = len(own)
                if len(own):
                    node[row] = _name(own)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(node.view(np.int64), mask=n == 0), pa.array(n)], names=["doc_id", "node", "n"])

    return run


def _occurrences(size: int, slices: int):
    """The shingles of a partition's distinct sets, dealt to slices of the hash range. The low half of a hash stands for it there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, entries = {}, 0

        def flush() -> pa.RecordBatch:
            token = np.concatenate(list(waiting.values()))
            own = ((token >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(own, kind="stable")
            starts = np.flatnonzero(np.diff(own[order], prepend=-1))
            low = np.split(token[order].astype(np.uint32), starts[1:])
            return pa.RecordBatch.from_arrays([pa.array(own[order][starts]), pa.array([part.tobytes() for part in low], pa.binary())], names=["slice", "low"])

        for batch in batches:
            for _, own in _sets(batch.column("text"), size):
                if len(own) and (name := int(_name(own))) not in waiting:
                    waiting[name] = own
                    entries += len(own)
                if entries >= 4 * BLOCK_ENTRIES:
                    yield flush()
                    waiting, entries = {}, 0
        if waiting:
            yield flush()

    return run


def _common(parts: pa.Table) -> pa.Table:
    """The shingles of a slice that more than ``SMALL_COLUMN`` sets hold, and the logarithm of that number."""
    values, counts = np.unique(np.frombuffer(b"".join(parts.column("low").to_pylist()), np.uint32), return_counts=True)
    held = counts > SMALL_COLUMN
    return pa.table({"cell": pa.array(values[held] % _CELLS, pa.int32()), "class": pa.array((np.log2(counts[held]) + 1).astype(np.int32))})


def _fill(cells: pa.Table) -> pa.Table:
    """One part of the table of classes."""
    place, width = cells.column("cell").to_numpy(), _CELLS // _PARTS
    table = np.zeros(width, np.uint8)
    table[place % width] = cells.column("class").to_numpy()
    return pa.table({"part": pa.array([int(place[0]) // width], pa.int32()), "classes": pa.array([table.tobytes()], pa.binary())})


def _rank_classes(texts: DataFrame, size: int, total: int) -> np.ndarray:
    """How common shingles are: 0 for ordinary ones, else the logarithm of the number of sets.

    All occurrences are counted exactly, slice by slice of the hash range. The
    few common shingles go into a table of fixed size by their hash. An
    ordinary shingle that shares a cell with one of them counts as common too,
    which is harmless: any order of shingles that is the same for all sets will do.
    """
    found = texts.mapInArrow(_occurrences(size, total // COUNTED_TOGETHER + 64), "slice long, low binary").groupBy("slice").applyInArrow(_common, "cell int, class int")
    cells = found.groupBy("cell").agg(F.max("class").alias("class"))
    classes = np.zeros((_PARTS, _CELLS // _PARTS), np.uint8)
    for row in cells.groupBy(F.floor(F.col("cell") / (_CELLS // _PARTS))).applyInArrow(_fill, "part int, classes binary").collect():
        classes[row.part] = np.frombuffer(row.classes, np.uint8)
    return classes.ravel()


def _class(token: np.ndarray, classes: np.ndarray) -> np.ndarray:
    return classes[(token % np.uint64(_CELLS)).astype(np.int64)]


def _shares(token: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Over how many blocks the sets of each shingle are dealt."""
    return np.maximum(1, 2.0 ** _class(token, classes) / BLOCK_ENTRIES).astype(np.uint64)


def _incidence(size: int, percent: int, classes: np.ndarray, blocks: int):
    """Cut the matrix into blocks of shingles.

    A set's shingles are ordered from rare to common. Two sets can only reach
    the similarity if they share one of the first few, so the rest stays out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, entries = {}, 0

        def flush() -> Iterator[pa.RecordBatch]:
            token = np.concatenate([w[0] for w in waiting.values()])
            count = [len(w[0]) for w in waiting.values()]
            node, n = np.repeat(np.fromiter(waiting, np.uint64, len(waiting)), count), np.repeat([w[1] for w in waiting.values()], count).astype(np.int32)
            at = np.concatenate([np.arange(k, dtype=np.int32) for k in count])
            # Very common shingles are dealt over several blocks, by set.
            block = (((token >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)) + mix(node) % _shares(token, classes)).astype(np.int64) % blocks
            order = np.argsort(block, kind="stable")
            ends = np.flatnonzero(np.diff(block[order], append=-1)) + 1
            cut = lambda values: pa.array([p.tobytes() for p in np.split(values[order], ends[:-1])], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(block[order][ends - 1]), cut(token), cut(node), cut(n), cut(at)], names=["block", "token", "node", "n", "at"])

        for batch in batches:
            for _, own in _sets(batch.column("text"), size):
                if not len(own):
                    continue
                name = int(_name(own))
                if name in waiting:
                    continue
                n = len(own)
                length = _length(n, percent)
                order = np.lexsort((own, _class(own, classes)))[:length]
                waiting[name] = (own[order], n)
                entries += length
                if entries >= BLOCK_ENTRIES:
                    yield from flush()
                    waiting, entries = {}, 0
        if waiting:
            yield from flush()

    return run


_PRODUCT = "a long, b long, shared long, centred long, least long, token long, node long, n int, at int"


def _product(percent: int, classes: np.ndarray):
    """Multiply a block by its transpose: pairs of sets and how many shingles they share here.

    Pairs too unlike in size are discarded. A shingle of many sets pairs them
    with one of them only, that with the fewest rarer shingles, which is most
    like the others. Such a pair counts as ``centred`` if what follows this
    shingle in both sets can reach the similarity. The column is handed on.
    So is every column that was dealt over several blocks, however few of its
    sets are in this one, since they have yet to meet those in the others.
    """

    def run(parts: pa.Table) -> pa.Table:
        read = lambda name, kind: np.frombuffer(b"".join(parts.column(name).to_pylist()), kind)
        token, node = read("token", np.uint64), read("node", np.uint64)
        n, at = read("n", np.int32).astype(np.int64), read("at", np.int32).astype(np.int64)
        order = np.lexsort((node, token))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(token[order]) != 0) | (np.diff(node[order]) != 0)
        order = order[new]
        token, node, n, at = token[order], node[order], n[order], at[order]
        starts = np.flatnonzero(np.diff(token, prepend=~token[:1]) != 0)
        widths = np.diff(np.append(starts, len(token)))
        wide = (widths > SMALL_COLUMN) | (_shares(token[starts], classes) > 1)
        lefts, rights = [], []
        for width in range(2, SMALL_COLUMN + 1):
            of = starts[(widths == width) & ~wide]
            i, j = np.triu_indices(width, 1)
            lefts.append((of[:, None] + i).ravel())
            rights.append((of[:, None] + j).ravel())
        small = sum(map(len, lefts))
        opened = [np.arange(s, s + w) for s, w in zip(starts[wide], widths[wide], strict=True)]
        for rows in opened:
            lefts.append(np.full(len(rows), rows[np.argmin(at[rows])]))
            rights.append(rows)
        left, right = np.concatenate(lefts), np.concatenate(rights)
        centred = np.arange(len(left)) >= small
        rest = lambda rows: n[rows] - np.where(centred, at[rows], 0)
        fits = (left != right) & (_least_overlap(n[left], n[right], percent) <= np.minimum(rest(left), rest(right)))
        left, right, centred = left[fits], right[fits], centred[fits]
        turned = node[left].view(np.int64) > node[right].view(np.int64)
        left, right = np.where(turned, right, left), np.where(turned, left, right)
        order = np.lexsort((node[right], node[left]))
        left, right, centred = left[order], right[order], centred[order]
        first = np.flatnonzero((np.diff(node[left], prepend=0) != 0) | (np.diff(node[right], prepend=0) != 0) | (np.arange(len(left)) == 0))
        met = np.add.reduceat(np.stack([~centred, centred]).astype(np.int64), first, axis=1) if len(first) else np.empty((2, 0), np.int64)
        left, right = left[first], right[first]
        opened = np.concatenate(opened) if opened else np.empty(0, np.int64)
        lead = lambda values: pa.chunked_array([pa.array(values, pa.int64()), pa.nulls(len(opened), pa.int64())])
        tail = lambda values, kind: pa.chunked_array([pa.nulls(len(left), kind), pa.array(values[opened], kind)])
        return pa.table(
            {
                "a": lead(node[left].view(np.int64)),
                "b": lead(node[right].view(np.int64)),
                "shared": lead(met[0]),
                "centred": lead(met[1]),
                "least": lead(_least_shared(n[left], n[right], percent)),
                "token": tail(token.view(np.int64), pa.int64()),
                "node": tail(node.view(np.int64), pa.int64()),
                "n": tail(n.astype(np.int32), pa.int32()),
                "at": tail(at.astype(np.int32), pa.int32()),
            }
        )

    return run


def _whole_sets(texts: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """The shingle sets that ``pairs`` name, read again from the texts."""
    possible = MembershipFilter(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for _, own in _sets(batch.column("text"), size):
                if len(own) and (name := _name(own)) not in found and possible(np.array([name]))[0]:
                    found[name] = own.tobytes()
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.array(list(found), np.uint64).view(np.int64)), pa.array(list(found.values()), pa.binary())], names=["node", "own"])

    return stored(texts.mapInArrow(run, "node long, own binary").dropDuplicates(["node"]), "whole-sets")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` whose whole shingle sets reach the similarity."""

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for x, y in zip(batch.column("left"), batch.column("right"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                near.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(near, pa.bool_()))

    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("own").alias("left")), "a").join(sets.select(F.col("node").alias("b"), F.col("own").alias("right")), "b")
    return both.select("a", "b", "left", "right").mapInArrow(test, "a long, b long")


def _decide(pairs: DataFrame, labels: DataFrame | None, sets: DataFrame, percent: int, few: int) -> DataFrame:
    """Compare ``pairs`` until each is linked, refuted, or within one component.

    While more than ``few`` are left, at most twice, every set meets only the
    partner it shares most with; what is then still apart is compared in full.
    Returns the component of each linked set, starting from the ``labels`` known before.
    """
    for turn in range(3):
        last = turn == 2 or pairs.count() <= few
        chosen = pairs if last else pairs.groupBy("b").agg(F.max_by("a", F.struct("shared", "a")).alias("a"))
        links = stored(_links(chosen.select("a", "b"), sets, percent), "links")
        if labels is None:
            labels = stored(connected_components(links), "labels")
        elif not links.isEmpty():
            labels = stored(connected_components(links.union(labels.select("node", "component"))), "labels")
        if last:
            break
        of = lambda name: labels.select(F.col("node").alias(name), F.col("component").alias(f"of_{name}"))
        rest = pairs.join(chosen, ["a", "b"], "left_anti").join(of("a"), "a", "left").join(of("b"), "b", "left")
        pairs = stored(rest.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b", "shared"), "pairs")
        if pairs.isEmpty():
            break
    return labels


def _grouped(opened: DataFrame, labels: DataFrame) -> DataFrame:
    """The columns whose sets are in more than one component, with the largest of these."""
    column = stored(opened.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node")), "columns")
    largest = column.groupBy("token", "component").count().groupBy("token").agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("groups")).where("groups > 1").select("token", "largest")
    return column.join(largest, "token")


def _late_pairs(opened: DataFrame, met: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs from different components that only the shingles of many sets can bring together.

    Sets are ordered from rare to common shingles. What two sets have in common
    begins at their first common shingle, so neither may have used up too much
    of its size before it. A set that differs too much from all others has done
    so before the first shingle of many sets, and meets none.
    """
    portion = lambda n, of: -F.floor(-n * percent / of)
    band = lambda n: F.floor(F.log(n) * BANDS)
    column = _grouped(opened, labels)
    # The least size in a band, rounded down, decides which sets can still meet one of that band.
    outside = column.where("component != largest").withColumn("band", F.explode(F.sequence(band(portion(F.col("n"), 100)), band(F.col("n") * 100 / percent + 1))))
    smallest = F.greatest(F.floor(F.exp(F.col("band") / BANDS) - 1e-6), portion(F.col("n"), 100))
    x, y = outside.where(portion(F.col("n") + smallest, 100 + percent) <= F.col("n") - F.col("at")).alias("x"), column.withColumn("band", band("n")).alias("y")
    need = portion(F.col("x.n") + F.col("y.n"), 100 + percent)
    once = (F.col("y.component") == F.col("y.largest")) | (F.col("x.node") < F.col("y.node"))
    reach = need <= F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at"))
    meets = (F.col("x.token") == F.col("y.token")) & (F.col("x.band") == F.col("y.band")) & (F.col("x.component") != F.col("y.component")) & once & reach
    first = x.join(y, meets).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))

    # Pairs that share rarer shingles too have met; those of many sets may add what they lack.
    wide = opened.groupBy("node").agg(F.count("*").alias("wide"))
    of = lambda name: wide.join(labels, "node", "left").select(F.col("node").alias(name), F.col("wide").alias(f"wide_{name}"), F.coalesce("component", "node").alias(f"of_{name}"))
    short = met.where("centred = 0 AND shared < least").join(of("a"), "a").join(of("b"), "b")
    short = short.where("of_a != of_b AND shared + least(wide_a, wide_b) >= least")
    return first.withColumn("shared", F.lit(0)).union(short.select("a", "b", "shared")).groupBy("a", "b").agg(F.count("*").alias("times"), F.max("shared").alias("shared")).select("a", "b", (F.col("times") + F.col("shared")).alias("shared"))


def similar_documents(docs: DataFrame, percent: int = 75, size: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` of their word shingles.

    A document's set is its distinct shingles of ``size`` words, A-Z taken as
    a-z; a shorter text is one shingle. The matrix of sets and shingles is cut
    into blocks of shingles, and each block's product with itself gives
    overlaps of pairs. Bounds from the set sizes discard pairs early; the rest
    is compared on whole sets. Documents already known to be connected are not
    compared again, so a large group of near copies costs about one comparison
    for each member; pairs between different groups are all decided.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id reachable by links. Null and empty texts
    have no shingles and link to nothing, not even each other. Null ids count
    as larger than all others. Sets are compared by 64-bit hashes. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    named = stored(rows.mapInArrow(_summarise(size), "doc_id long, node long, n long"), "shingle-sets")
    total = named.agg(F.sum("n")).first()[0] or 0
    classes = _rank_classes(rows.select("text"), size, total)
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total * (100 - percent) // 100 // BLOCK_ENTRIES + 1)
    texts = rows.select("text")
    entries = texts.mapInArrow(_incidence(size, percent, classes, blocks), "block long, token binary, node binary, n binary, at binary")
    product = stored(entries.groupBy("block").applyInArrow(_product(percent, classes), _PRODUCT), "overlaps")
    met = product.where("a IS NOT NULL").groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.sum("centred").alias("centred"), F.first("least").alias("least"))
    met = stored(met, "met")
    pairs = met.where("centred > 0 OR shared >= least").select("a", "b", (F.col("shared") + F.col("centred")).alias("shared"))
    opened = product.where("node IS NOT NULL").select("token", "node", "n", "at")

    sets = _whole_sets(texts, pairs, size)

    # A comparison for every second set costs less than looking for groups once more.
    few = sets.count() // 2
    labels = _decide(pairs, None, sets, percent, few)

    late = stored(_late_pairs(opened, met, labels, percent).join(pairs, ["a", "b"], "left_anti"), "late-pairs")
    if not late.isEmpty():
        labels = _decide(late, labels, _whole_sets(texts, late, size), percent, few)

    known = named.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = known.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return known.join(smallest, "component", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return similar_documents(table(spark, data_dir, "documents"))
