"""Helpers the operators share: intermediate tables and fixed-size row filters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplekit.session import work_path

_SLICES = 2048
_SLICE_BITS = 32768
_FILTER_SLICES = 1024


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def plain_text(text: Column) -> Column:
    """Lower-cased text with spaces in place of punctuation and symbols; null becomes empty."""
    return F.regexp_replace(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\xA0\u2000-\u206F]+", " ")


def bit(bits: Column, position: Column, lowest_first: bool = True) -> Column:
    """Whether the bit at ``position`` of a binary column is set."""
    byte = F.conv(F.hex(F.substring(bits, (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    within = (position % 8).cast("int")
    mask = F.element_at(F.array(*[F.lit(1 << (k if lowest_first else 7 - k)) for k in range(8)]), within + 1)
    return byte.bitwiseAND(mask) != 0


def keep_possible(rows: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """Rows whose 64-bit ``key`` may occur in the one column of ``wanted``.

    Tests each row against a bitmap of the wanted keys' hashes before anything
    is shuffled. The bitmap has 2048 slices of 4 KB whatever the size of
    ``wanted``, so it is always safe to broadcast; a fuller bitmap only lets
    more rows through, never fewer.
    """
    hashed = F.xxhash64(F.col(wanted.columns[0]))
    bitmap = (
        wanted.select(F.pmod(hashed, F.lit(_SLICES)).alias("_slice"), F.pmod(F.shiftright(hashed, 20), F.lit(_SLICE_BITS)).alias("_bit"))
        .groupBy("_slice")
        .agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    )
    names = [f"`{c}`" for c in rows.columns]
    hashed = F.xxhash64(key)
    probed = rows.withColumns({"_slice": F.pmod(hashed, F.lit(_SLICES)), "_bit": F.pmod(F.shiftright(hashed, 20), F.lit(_SLICE_BITS))})
    return probed.join(F.broadcast(bitmap), "_slice").where(bit(F.col("_bits"), F.col("_bit"))).select(*names)


class MembershipFilter:
    """A bitmap of fixed size that tells which 64-bit values may belong to a set.

    It never misses a member. Each value sets two of 2^25 bits, so with a
    million members about one other value in 300 passes too.
    """

    bits = _FILTER_SLICES * _SLICE_BITS

    def __init__(self, members: DataFrame):
        value = F.col(members.columns[0])
        spots = members.select(F.explode(F.array(value, F.shiftrightunsigned(value, 32))).alias("spot"))
        spots = spots.select(F.pmod("spot", F.lit(self.bits)).alias("spot"))
        rows = spots.groupBy(F.floor(F.col("spot") / _SLICE_BITS).alias("slice")).agg(F.bitmap_construct_agg(F.col("spot") % _SLICE_BITS).alias("bits"))
        self.table = np.zeros(self.bits // 8, np.uint8)
        for row in rows.collect():
            self.table[row.slice * _SLICE_BITS // 8 :][: len(row.bits)] = np.frombuffer(row.bits, np.uint8)

    def __call__(self, values: np.ndarray) -> np.ndarray:
        """Which of the unsigned 64-bit values may be members."""
        found = np.ones(len(values), bool)
        for spot in (values, values >> np.uint64(32)):
            spot = (spot % np.uint64(self.bits)).astype(np.int64)
            found &= (self.table[spot >> 3] >> (spot & 7).astype(np.uint8) & 1).astype(bool)
        return found


def _add_up(kind: type, result: type):
    """Add the counts of each slice in a partition, holding one sum per slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counts in zip(batch.column("slice").to_pylist(), batch.column("counts"), strict=True):
                counts = np.frombuffer(counts.as_buffer(), kind)
                sums[number] = sums[number] + counts if number in sums else counts.astype(np.int64)
        for number, counts in sums.items():
            counts = counts.astype(result)
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([counts.tobytes()], pa.binary())], names=["slice", "counts"])

    return run


def total_counts(parts: DataFrame, slices: int, width: int) -> np.ndarray:
    """Sum count tables of fixed size that many tasks have made.

    ``parts`` has ``slice`` and ``counts`` (32-bit), each task's table being cut
    into ``slices``. They are added up in two steps, so no task reads them all;
    the driver receives one table, in single precision. Returns one row of ``width`` per slice.
    """
    schema = "slice int, counts binary"
    salted = parts.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(64)))
    some = salted.repartition("slice", "salt").select("slice", "counts").mapInArrow(_add_up(np.uint32, np.int64), schema)
    total = np.zeros((slices, width), np.float32)
    for row in some.repartition("slice").mapInArrow(_add_up(np.int64, np.float32), schema).collect():
        total[row.slice] = np.frombuffer(row.counts, np.float32)
    return total
