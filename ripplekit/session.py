"""Session-level helpers: table loading and shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_WORK_ROOT_KEY = "spark.ripplekit.workRoot"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``data_dir``.

    A table is either ``<data_dir>/<name>.parquet`` (one file or a folder of
    part files); column pruning and filters reach the Parquet scan.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` / the context's checkpoint folder from the
    session. Only when neither is set (a local run or a test) is a private
    folder created and registered, so reliable ``checkpoint()`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="ripplekit-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path (not yet created) for one job's output or state.

    Lives in the shared checkpoint folder so every executor can reach it and a
    lost executor's output survives. ``spark.ripplekit.workRoot`` overrides it.
    """
    root = spark.conf.get(_WORK_ROOT_KEY, None) or f"{checkpoint_root(spark)}/ripplekit"
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where later steps depend on a non-repeatable ordering (row positions)
    or where recomputation after an executor loss would be expensive.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
