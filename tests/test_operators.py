"""Operators against brute-force versions on small rows built here."""

import random

import pandas as pd
from pyspark.sql import functions as F
from ripplekit.functions.text import fields, tokens, url_subject, url_tail, url_teacher
from ripplekit.operators.scan import Running, global_rank, ordered_scan


def test_ordered_scan_matches_brute_force_with_hot_key_and_nulls(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        # one key holds about a third of the rows; a null key is a group too
        key = "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"k{rng.randint(0, 20)}")
        value = None if i % 11 == 0 else rng.randint(-50, 50)
        rows.append((key, i, value))
    df = spark.createDataFrame(rows, "key string, t bigint, v bigint")
    aggs = [Running("s", "sum", "v"), Running("c", "count", "v"), Running("mx", "max", "v"), Running("mn", "min", "v")]
    got = ordered_scan(df, ["key"], [F.col("t").asc()], aggs, before=True, partitions=13).toPandas()

    pdf = pd.DataFrame(rows, columns=["key", "t", "v"]).sort_values("t")
    expected = {}
    for key, g in pdf.groupby(pdf["key"].fillna("<null>"), sort=False):
        s = c = 0
        mx = mn = None
        for pos, (t, v) in enumerate(zip(g["t"], g["v"]), start=1):
            before = (pos - 1, s, c, mx, mn)
            if not pd.isna(v):
                v = int(v)
                s, c = s + v, c + 1
                mx = v if mx is None else max(mx, v)
                mn = v if mn is None else min(mn, v)
            expected[t] = (pos, s, c, mx, mn) + before
    for r in got.itertuples():
        want = expected[r.t]
        have = (r.seq, r.s, r.c, None if pd.isna(r.mx) else int(r.mx), None if pd.isna(r.mn) else int(r.mn),
                r.seq_before, r.s_before, r.c_before,
                None if pd.isna(r.mx_before) else int(r.mx_before), None if pd.isna(r.mn_before) else int(r.mn_before))
        assert have == want, (r.t, have, want)
    assert len(got) == len(rows)


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.createDataFrame([(i % 7, f"x{i}") for i in range(200)], "n int, s string")
    ranked = global_rank(df, [F.col("n").desc(), F.col("s").asc()], name="r").toPandas()
    assert sorted(ranked["r"]) == list(range(1, 201))
    ordered = ranked.sort_values("r")
    assert list(ordered.itertuples(index=False, name=None)) == sorted(
        ordered.itertuples(index=False, name=None), key=lambda t: (-t[0], t[1])
    )


def test_fields_tokens_and_urls(spark):
    df = spark.createDataFrame([("a  b c  ", "http://math.x.example/tom", "Hello  world\tx ")], "l string, u string, w string")
    r = df.select(
        fields("l", " ", drop_trailing_empty=True).alias("f"), fields("l", " ").alias("g"),
        url_subject("u").alias("s"), url_teacher("u").alias("t"), url_tail("u").alias("tail"),
        tokens("w").alias("tok"), tokens("w", lower=True).alias("low"),
    ).first()
    assert r.f == ["a", "", "b", "c"]
    assert r.g == ["a", "", "b", "c", "", ""]
    assert (r.s, r.t, r.tail) == ("math", "tom", "tom")
    assert r.tok == ["Hello", "world\tx"]
    assert r.low == ["hello", "world\tx"]


def test_ordered_scan_keeps_large_integers_exact(spark):
    big = 2**53 + 1
    df = spark.createDataFrame([(1, big, None), (2, None, 1), (3, big, big)], "t bigint, user bigint, v bigint")
    got = ordered_scan(df, [], [F.col("t").asc()], [Running("s", "sum", "v"), Running("m", "max", "v")], partitions=1).orderBy("t").collect()
    assert [(r.user, r.s, r.m) for r in got] == [(big, 0, None), (None, 1, 1), (big, big + 1, big)]


def test_sessions_run_on_across_tasks(spark):
    import random

    from ripplekit.operators.sessions import sessions

    rng = random.Random(2)
    rows = [(rng.choice(["hot", "hot", "hot", "k1", None]), rng.choice([rng.randint(0, 3000), None]), rng.randint(-5, 5), "x") for _ in range(600)]
    want = []
    for key in ("hot", "k1"):
        for time, value in sorted((t, v) for k, t, v, _ in rows if k == key and t is not None):
            if want and want[-1][0] == key and time - want[-1][2] <= 7:
                want[-1][2:] = [time, want[-1][3] + 1, want[-1][4] + value]
            else:
                want.append([key, time, time, 1, value])
    df = spark.createDataFrame(rows, "who string, at int, value int, rows string").repartition(5)
    got = sessions(df, "who", "at", 7, ["value"])
    assert sorted(map(list, got.collect())) == sorted(want)
    assert sessions(df.limit(0), "who", "at", 7).count() == 0
