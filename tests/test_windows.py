"""Streamed windows: what is published when, and that splitting, pausing and restarting change nothing."""

import random

import pytest
from ripplekit.streaming import logs

ORDERS = "order_id string, user_id bigint, money bigint, create_time bigint"
LINES = "seq bigint, line string"


def _arrive(spark, folder, name, rows, schema):
    """Add a file to a table's folder."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def _lines(rng, count):
    """Made-up lines of two keys, some late and one malformed."""
    late = lambda: rng.choice([0, 0, 0, 2_500, 4_000, 9_000])
    return [(k, f"{rng.choice('ab')} {20_000 + k * 700 - late()} {k}") for k in range(count)] + [(count, "a b c")]


def _split(spark, folder, rows, parts):
    size = -(-len(rows) // parts)
    for part in range(parts):
        _arrive(spark, folder, "keyed_lines", rows[part * size : (part + 1) * size], LINES)


def test_log_figures_do_not_depend_on_how_files_arrive(spark, tmp_path):
    # made-up request lines: time, client, host, method, path, status, bytes, flag
    lines = ["3600000|1.1.1.1|a|GET|/|200|10|", "3600001|1.1.1.1|a|GET|/|500|5|x", "7199999||a|GET|/|503|1", "7200000|1.1.1.1|a|GET|/|5000|1|", "1|c|b|GET|/|200|0|y|z"]
    unusable = ["", "3600000", "x|1.1.1.1|a|GET|/|200|10|", "3600000|1.1.1.1|a|GET|/|200||", "3600000|1.1.1.1|a|GET|/|200|-1|"]
    want = [("a", 1, 3, 2, 16, 2), ("a", 2, 1, 0, 1, 1), ("b", 0, 1, 0, 0, 1)]
    folder, out = tmp_path / "in", tmp_path / "out"
    folder.mkdir()
    for number, part in enumerate([lines[3:] + unusable, lines[:2], lines[2:3]]):
        (folder / f"{number}.log").write_text("\n".join(part))
        got = logs.host_traffic(spark, str(folder), str(out), str(tmp_path / "checkpoint"))
    rows = got.selectExpr("host", "unix_seconds(hour_start) div 3600", "hits", "server_errors", "bytes", "clients").collect()
    assert sorted(map(tuple, rows)) == want
    assert sorted(r.line for r in spark.read.parquet(str(out / "rejected")).collect()) == sorted(unusable)
