"""Sessions: runs of rows of a key that follow one another within a gap."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ripplekit.session import reliable_checkpoint


def _local_sessions(gap: int, sums: Sequence[str]):
    """Sessions within a partition sorted by key and time. The first and the
    last may go on in its neighbours and are marked as ``edge``."""
    numbers = ["rows", *sums]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: pa.RecordBatch | None = None
        first = True
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.RecordBatch.from_pydict({"key": batch.column("key"), "first": batch.column("time"), "last": batch.column("time"), "edge": pa.array(np.zeros(batch.num_rows, bool))} | {n: batch.column(n) for n in numbers})
            if waiting is not None:
                rows = pa.concat_batches([waiting, rows])
            key = rows.column("key").dictionary_encode().indices.to_numpy()
            begins, ends = rows.column("first").to_numpy(), rows.column("last").to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], (np.diff(key) != 0) | (begins[1:] - ends[:-1] > gap)]))
            edge = np.zeros(len(starts), bool)
            edge[0] = first
            found = {"key": rows.column("key").take(pa.array(starts)), "first": begins[starts], "last": ends[np.append(starts[1:], rows.num_rows) - 1], "edge": edge}
            found = pa.RecordBatch.from_pydict(found | {n: np.add.reduceat(rows.column(n).to_numpy(), starts) for n in numbers})
            if found.num_rows > 1:
                yield found.slice(0, found.num_rows - 1)
                first = False
            waiting = found.slice(found.num_rows - 1)
        if waiting is not None:
            yield waiting.set_column(waiting.schema.get_field_index("edge"), "edge", pa.array([True]))

    return run


def sessions(df: DataFrame, key: str, time: str, gap: int, sums: Sequence[str] = ()) -> DataFrame:
    """Sessions of each ``key``: each row comes at most ``gap`` after the one before.

    ``time`` is an integer column in the unit of ``gap``. Returns ``key``
    (text), ``first`` and ``last`` time, the number of ``rows`` and the sum of
    every integer column in ``sums``, nulls counting as 0. Rows without key or
    time belong to no session.

    One range-partitioned shuffle spreads even a single hot key over many
    tasks. Each task reports whole sessions; only those at its two ends can go
    on in other tasks, and these few are joined afterwards.
    """
    columns = [F.col(key).cast("string").alias("key"), F.col(time).cast("bigint").alias("time"), F.lit(1).cast("bigint").alias("rows")]
    rows = df.select(*columns, *[F.coalesce(F.col(c).cast("bigint"), F.lit(0)).alias(c) for c in sums]).where("key IS NOT NULL AND time IS NOT NULL")
    # The hash only keeps many rows of one instant from being a single range.
    spread = rows.withColumn("spread", F.monotonically_increasing_id() % 1024)
    ranged = spread.repartitionByRange("key", "time", "spread").sortWithinPartitions("key", "time").drop("spread")
    schema = "key string, first bigint, last bigint, edge boolean, " + ", ".join(f"`{c}` bigint" for c in ["rows", *sums])
    found = reliable_checkpoint(ranged.mapInArrow(_local_sessions(gap, sums), schema))
    order = Window.partitionBy("key").orderBy("first", "last")
    apart = F.coalesce(F.col("first") - F.lag("last").over(order) > gap, F.lit(True))
    edges = found.where("edge").withColumn("starts", apart.cast("int")).withColumn("run", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    joined = edges.groupBy("key", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"), *[F.sum(c).alias(c) for c in ["rows", *sums]])
    return found.where("NOT edge").drop("edge").union(joined.drop("run"))
