"""Exact duplicates of documents, found by exchanging compressed fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplekit.llm.shared import bit, keep_possible, stored
from ripplekit.session import table

#: Documents of which a task sorts and sends the fingerprints together.
LIST_ROWS = 1_000_000

_PRINTS = "sender long, owner int, rank long, doc_id long, digest binary, shift int, high binary, low binary"


def golomb_encode(ordered: np.ndarray) -> tuple[int, bytes, bytes]:
    """Golomb-Rice code of ascending 64-bit values: remainder width, quotients in unary, remainders."""
    gaps = np.diff(ordered, prepend=np.uint64(0))
    shift = max(0, int(ordered[-1] // np.uint64(len(ordered))).bit_length() - 1)
    quotients = (gaps >> np.uint64(shift)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    low = (gaps[:, None] >> np.arange(shift, dtype=np.uint64)) & np.uint64(1)
    return shift, np.packbits(unary).tobytes(), np.packbits(low.astype(np.uint8)).tobytes()


def golomb_decode(shift: int, high: bytes, low: bytes) -> np.ndarray:
    """The values that ``golomb_encode`` was given."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(high, np.uint8)))
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(shift)
    if shift:
        bits = np.unpackbits(np.frombuffer(low, np.uint8), count=len(ends) * shift).reshape(len(ends), shift)
        for k in range(shift):
            gaps |= bits[:, k].astype(np.uint64) << np.uint64(k)
    return np.cumsum(gaps, dtype=np.uint64)


def _send(owners: int):
    """Sort a partition's fingerprints and code them, one list for each owner of a hash range."""

    def lists(rows: list[pa.RecordBatch], sender: int) -> Iterator[pa.RecordBatch]:
        ids = np.concatenate([r.column(0).cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False) for r in rows])
        empty = np.concatenate([r.column(0).is_null().to_numpy(zero_copy_only=False) for r in rows])
        digests = np.frombuffer(b"".join(b for r in rows for b in r.column(1).to_pylist()), np.uint8).reshape(-1, 32)
        prints = np.ascontiguousarray(digests[:, :8]).view(">u8").ravel().astype(np.uint64)
        order = np.lexsort((ids, prints))
        prints, ids, empty, digests = prints[order], ids[order], empty[order], digests[order]
        owner = ((prints >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int32)
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        rank = np.arange(len(owner)) - np.repeat(starts, np.diff(np.append(starts, len(owner))))
        schema = pa.schema([("sender", pa.int64()), ("owner", pa.int32()), ("rank", pa.int64()), ("doc_id", pa.int64()), ("digest", pa.binary()), ("shift", pa.int32()), ("high", pa.binary()), ("low", pa.binary())])
        for a in range(0, len(ids), 50_000):
            part, n = slice(a, a + 50_000), len(ids[a : a + 50_000])
            none = pa.nulls(n, pa.binary())
            columns = [pa.array(np.full(n, sender)), pa.array(owner[part]), pa.array(rank[part]), pa.array(ids[part], mask=empty[part]), pa.array([d.tobytes() for d in digests[part]], pa.binary()), pa.nulls(n, pa.int32()), none, none]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)
        coded = [(int(owner[a]), *golomb_encode(prints[a:b])) for a, b in zip(starts, [*starts[1:], len(owner)], strict=True)]
        n = len(coded)
        yield pa.RecordBatch.from_arrays(
            [pa.array([sender] * n, pa.int64()), pa.array([c[0] for c in coded], pa.int32()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary()), pa.array([c[1] for c in coded], pa.int32()), pa.array([c[2] for c in coded], pa.binary()), pa.array([c[3] for c in coded], pa.binary())],
            schema=schema,
        )

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender, rows = TaskContext.get().partitionId() << 20, []
        for batch in batches:
            if batch.num_rows:
                rows.append(batch)
            if sum(r.num_rows for r in rows) >= LIST_ROWS:
                yield from lists(rows, sender)
                sender, rows = sender + 1, []
        if rows:
            yield from lists(rows, sender)

    return send


def _answer(lists: pa.Table) -> pa.Table:
    """For each sender's list, a bitmap of the fingerprints that occur more than once over all lists."""
    decoded = [golomb_decode(*(lists.column(c)[k].as_py() for c in ("shift", "high", "low"))) for k in range(lists.num_rows)]
    values, counts = np.unique(np.concatenate(decoded), return_counts=True)
    repeated = values[counts > 1]
    bits = [np.packbits(np.isin(d, repeated)).tobytes() for d in decoded]
    return pa.table({"sender": lists.column("sender"), "owner": lists.column("owner"), "bits": pa.array(bits, pa.binary())})


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are identical; the largest id of a group stays.

    Every partition sorts 64-bit fingerprints of its texts and sends them,
    Golomb-coded, to the owners of the hash ranges. The owners answer with
    bitmaps of repeated fingerprints, and only texts marked there are shuffled,
    to be grouped by their bytes. Copies are combined before the shuffle, so a
    text with any share of all rows costs no task more than one row per input
    partition.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept``, ``text_sha256``. A null text counts as empty. A null id never
    outranks another; it stays only if all ids of its group are null. Rows that
    repeat both the id and the text stay or go together. Other columns are
    ignored; no rows give no rows.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    digest = F.unhex(F.sha2(text, 256))
    owners = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prints = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"), digest.alias("digest")).mapInArrow(_send(owners), _PRINTS), "fingerprints")
    answers = (
        prints.where("shift IS NOT NULL")
        .select("sender", "owner", "shift", "high", "low")
        .groupBy("owner")
        .applyInArrow(_answer, "sender long, owner int, bits binary")
    )
    rows = prints.where("digest IS NOT NULL").select("sender", "owner", "rank", "doc_id", "digest")
    marked = stored(rows.join(answers, ["sender", "owner"]).select("doc_id", "digest", bit(F.col("bits"), F.col("rank"), lowest_first=False).alias("suspect")), "suspects")
    suspects = marked.where("suspect").select("digest").distinct()
    texts = keep_possible(docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), digest.alias("digest")), F.col("digest"), suspects)
    groups = texts.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = groups.where("group_size > 1").select("digest", "keep_id", "group_size")
    found = marked.join(groups, "digest", "left")
    single = F.col("group_size").isNull()
    keep_id = F.when(single, F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-duplicate groups over the whole ``documents`` table."""
    return exact_duplicates(table(spark, data_dir, "documents"))
