"""Ordered scans: positions and running aggregates per key, without hot groups.

Order-dependent results (a row's position in its key, a running total, the
value before the current row) are usually written as a window function
``partitionBy(key).orderBy(...)``. That sends every row of a key to one task,
so one key holding a third of the data becomes one enormous task.

``ordered_scan`` instead range-partitions on ``(key, order)``: the sampler
splits a hot key over as many partitions as its size needs. Each partition is
scanned locally (sorted Arrow batches, vectorised pandas cumulative sums), the
result is written to the shared checkpoint folder, and a summary with one row
per partition says how far each partition's first key had already got in the
partitions before it. That summary is bounded by the partition count, so it is
broadcast and added back in a narrow join. One shuffle in total, no task sees
more than one range of rows, and the positions survive executor loss because
they are read from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ripplekit.session import reliable_checkpoint


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``func`` over ``column``, written to ``name``.

    ``func`` is ``sum`` (of non-null values, 0 while none), ``count`` (non-null
    values), ``max`` or ``min`` (of non-null values, null while none).
    """

    name: str
    func: str
    column: str


_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "smallint": pa.int16(), "tinyint": pa.int8(), "double": pa.float64(), "float": pa.float32()}


def _nothing(func: str, isfloat: bool):
    """What an aggregate holds before it has seen a value."""
    if func in ("sum", "count"):
        return 0
    if isfloat:
        return -np.inf if func == "max" else np.inf
    return np.iinfo(np.int64).min if func == "max" else np.iinfo(np.int64).max


def _out_type(func: str, src: T.DataType) -> T.DataType:
    if func == "count":
        return T.LongType()
    if func == "sum":
        return T.DoubleType() if isinstance(src, (T.FloatType, T.DoubleType)) else T.LongType()
    return src


def _local_scan(aggs: Sequence[Running], before: bool, float_cols: set[str]):
    """Per-partition scan over rows sorted by (_k, order)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry_key = None
        carry: dict[str, object] = {}
        lpos = 0
        for pdf in batches:
            if pdf.empty:
                continue
            n = len(pdf)
            keys = pdf["_k"].to_numpy(dtype=object)
            starts = np.empty(n, dtype=bool)
            starts[0] = True
            starts[1:] = keys[1:] != keys[:-1]
            grp = np.cumsum(starts)
            g = pd.Series(grp)
            cont = (grp == 1) & (carry_key is not None) & (keys[0] == carry_key)
            seq = g.groupby(grp).cumcount().to_numpy() + 1
            if cont.any():
                seq = seq + np.where(cont, carry["_pos"], 0)
            out = {"_pos": seq}
            for a in aggs:
                v = pdf[a.column]
                isfloat = a.column in float_cols
                if a.func in ("sum", "count"):
                    if a.func == "sum":
                        vv = v.fillna(0).astype("float64" if isfloat else "int64")
                    else:
                        vv = v.notna().astype("int64")
                    res = vv.groupby(grp).cumsum().to_numpy()
                    if cont.any():
                        res = res + np.where(cont, carry[a.name], 0)
                else:
                    fill = _nothing(a.func, isfloat)
                    vv = v.fillna(fill).astype("float64" if isfloat else "int64")
                    grouped = vv.groupby(grp)
                    res = (grouped.cummax() if a.func == "max" else grouped.cummin()).to_numpy()
                    if cont.any():
                        c = carry[a.name]
                        res = np.where(cont, np.maximum(res, c) if a.func == "max" else np.minimum(res, c), res)
                out[a.name] = res
            if before:
                for name in ["_pos"] + [a.name for a in aggs]:
                    res = out[name]
                    prev = np.empty(n, dtype=object)
                    prev[1:] = res[:-1]
                    ident = 0 if name == "_pos" else next(_nothing(a.func, a.column in float_cols) for a in aggs if a.name == name)
                    first_vals = np.full(n, ident, dtype=object)
                    if cont.any():
                        first_vals = np.where(cont, carry[name], first_vals)
                    out[name + "_before"] = np.where(starts, first_vals, prev)
            # remember the state of the last key for the next batch
            last = n - 1
            carry_key = keys[last]
            carry = {name: out[name][last] for name in ["_pos"] + [a.name for a in aggs]}
            res_df = pdf.copy()
            res_df["_lpos"] = np.arange(lpos, lpos + n, dtype="int64")
            lpos += n
            for name, vals in out.items():
                res_df[name] = vals
            for a in aggs:
                for name in [a.name] + ([a.name + "_before"] if before else []):
                    col = pd.Series(res_df[name], index=res_df.index)
                    if a.func in ("max", "min"):
                        isfloat = a.column in float_cols
                        col = col.astype("float64" if isfloat else "Int64")
                        res_df[name] = col.mask(col == _nothing(a.func, isfloat))
                    elif a.func == "sum" and a.column in float_cols:
                        res_df[name] = col.astype("float64")
                    else:
                        res_df[name] = col.astype("int64")
            if before:
                res_df["_pos_before"] = pd.Series(res_df["_pos_before"]).astype("int64")
            res_df["_pos"] = pd.Series(res_df["_pos"]).astype("int64")
            yield res_df

    return run


def _beside(scan, inputs: list[str], outputs: dict[str, pa.DataType]):
    """Run ``scan`` on the columns it needs and add its results to the untouched rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[pa.RecordBatch] = []

        def frames() -> Iterator[pd.DataFrame]:
            for batch in batches:
                if batch.num_rows:
                    rows.append(batch)
                    # Nullable integers: a null must not turn its column into floating point.
                    yield batch.select(inputs).to_pandas(types_mapper={pa.int64(): pd.Int64Dtype(), pa.int32(): pd.Int32Dtype()}.get)

        for found in scan(frames()):
            batch = rows.pop()
            added = [pa.Array.from_pandas(found[name], type=kind) for name, kind in outputs.items()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, *outputs])

    return run


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    aggs: Sequence[Running] = (),
    before: bool = False,
    partitions: int | None = None,
    position: str = "seq",
) -> DataFrame:
    """Add ``position`` (1-based position of each row within ``keys`` in ``order``)
    and the running aggregates ``aggs`` up to and including each row.

    ``order`` must make the order total up to identical rows. With ``before``
    every output also gets a ``<name>_before`` column holding its value just
    before the row (``<position>_before`` = position - 1). Null keys form one group.
    Select only the columns you need before scanning: every column passes
    through an Arrow batch.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions") or 200)
    key_col = (
        F.to_json(F.struct(*[F.col(k) for k in keys]), {"ignoreNullFields": "false"}) if keys else F.lit("")
    )
    d = df.withColumn("_k", key_col)
    sort_cols = [F.col("_k").asc()] + list(order)
    ranged = (
        d.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_pid", F.spark_partition_id())
    )
    float_cols = {
        f.name for f in d.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))
    }
    fields = list(ranged.schema.fields) + [
        T.StructField("_lpos", T.LongType()),
        T.StructField("_pos", T.LongType()),
    ]
    src_types = {f.name: f.dataType for f in d.schema.fields}
    for a in aggs:
        fields.append(T.StructField(a.name, _out_type(a.func, src_types[a.column])))
    if before:
        fields.append(T.StructField("_pos_before", T.LongType()))
        for a in aggs:
            fields.append(T.StructField(a.name + "_before", _out_type(a.func, src_types[a.column])))
    outputs = {f.name: _ARROW[f.dataType.simpleString()] for f in fields[len(ranged.schema.fields):]}
    inputs = list(dict.fromkeys(["_k", *(a.column for a in aggs)]))
    local = ranged.mapInArrow(_beside(_local_scan(aggs, before, float_cols), inputs, outputs), T.StructType(fields))
    local = reliable_checkpoint(local)

    # One row per partition: first key, and the local totals of its last key.
    stat_names = ["_pos"] + [a.name for a in aggs]
    summary = local.groupBy("_pid").agg(
        F.min("_k").alias("first_k"),
        F.max_by(F.struct(F.col("_k").alias("last_k"), *[F.col(s) for s in stat_names]), F.col("_lpos")).alias("last"),
    ).select("_pid", "first_k", "last.*")
    by_run = Window.partitionBy("last_k").orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0)
    cum = [F.sum("_pos").over(by_run).alias("c__pos")]
    for a in aggs:
        f = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}[a.func]
        cum.append(f(a.name).over(by_run).alias("c_" + a.name))
    runs = summary.select("_pid", "first_k", "last_k", *cum)
    w = Window.orderBy("_pid")
    prev = [F.lag("last_k").over(w).alias("p_last_k")] + [
        F.lag("c_" + s).over(w).alias("p_" + s) for s in stat_names
    ]
    carry = runs.select("_pid", "first_k", *prev).where(F.col("p_last_k") == F.col("first_k"))
    carry = carry.select(
        "_pid", F.col("first_k").alias("carry_k"), *[F.col("p_" + s).alias("carry_" + s) for s in stat_names]
    )
    # bounded by the number of partitions: safe to broadcast
    joined = local.join(F.broadcast(carry), "_pid", "left")
    hit = F.col("carry_k").isNotNull() & (F.col("_k") == F.col("carry_k"))

    def combine(col: str, func: str, carry_col: str) -> Column:
        c = F.col(col)
        cc = F.col(carry_col)
        if func in ("sum", "count"):
            return F.when(hit, c + F.coalesce(cc, F.lit(0))).otherwise(c)
        if func == "max":
            return F.when(hit, F.greatest(c, cc)).otherwise(c)
        return F.when(hit, F.least(c, cc)).otherwise(c)

    outs = {"_pos": combine("_pos", "count", "carry__pos")}
    for a in aggs:
        outs[a.name] = combine(a.name, a.func, "carry_" + a.name)
    if before:
        outs["_pos_before"] = combine("_pos_before", "count", "carry__pos")
        for a in aggs:
            outs[a.name + "_before"] = combine(a.name + "_before", a.func, "carry_" + a.name)
    base_cols = [c for c in df.columns]
    names = {"_pos": position, "_pos_before": position + "_before"}
    return joined.select(
        *base_cols, *[v.cast(local.schema[k].dataType).alias(names.get(k, k)) for k, v in outs.items()]
    )


def global_rank(df: DataFrame, order: Sequence[Column], keys: Sequence[str] = (), name: str = "rank") -> DataFrame:
    """Dense 1-based row numbers in ``order`` (within ``keys``), as ``bigint``.

    Distributed: a range-partitioned scan, never a single-task window.
    """
    return ordered_scan(df, keys, order, position=name)
