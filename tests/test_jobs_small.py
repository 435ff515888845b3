"""Jobs on small tables built here, with the answers worked out by hand."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from conftest import write_table
from ripplekit.plans import clicks, keyed, orders, products, visits, weblog
from ripplekit.plans.keyed import firings_from_routes, with_watermark_routes

KEYED = "seq bigint, line string"


def _keyed_dir(spark, tmp_path, lines):
    folder = str(tmp_path)
    write_table(spark, folder, "keyed_lines", [(i, l) for i, l in enumerate(lines)], KEYED)
    return folder


def test_count_windows_on_one_key(spark, tmp_path):
    folder = _keyed_dir(spark, tmp_path, [f"k 1000 {v}" for v in range(1, 8)] + ["bad line", "k 1 2 3"])
    sliding = sorted((r.row_no, r.total) for r in keyed.count_window_sliding(spark, folder).collect())
    assert sliding == [(2, 3), (4, 10), (6, 20)]
    tumbling = [(r.group_no, r.total) for r in keyed.count_window_tumbling(spark, folder).collect()]
    assert tumbling == [(1, 15)]


def test_validation_keeps_zero_line_and_rejects_blanks(spark, tmp_path):
    folder = _keyed_dir(spark, tmp_path, ["0 0 0", "a  1 2", "a 1 2 ", "a 1.5 2", "a 1 -2", ""])
    got = {r.seq: r.valid for r in keyed.keyed_line_validation(spark, folder).collect()}
    assert got == {0: True, 1: False, 2: False, 3: False, 4: True, 5: False}


def test_lateness_routes_and_firings(spark):
    # one key, one row per arrival: times in ms
    rows = spark.createDataFrame(
        [(i, "k", t, 1) for i, t in enumerate([1000, 7999, 2000, 9999, 3000])],
        "seq bigint, key string, event_ms bigint, value bigint",
    )
    routed = with_watermark_routes(rows)
    routes = [r.route for r in routed.orderBy("seq").collect()]
    assert routes == ["on_time", "on_time", "refire", "on_time", "too_late"]
    fired = firings_from_routes(routed).where(F.col("window_start") == dt.datetime(1970, 1, 1)).orderBy("firing_no")
    assert [r.event_times for r in fired.collect()] == [[1000], [1000, 2000]]


def test_sessions_merge_rows_exactly_gap_apart(spark, tmp_path):
    folder = _keyed_dir(spark, tmp_path, ["k 1000 1", "k 6000 2", "k 11001 3", "j 5 4"])
    got = sorted((r.key, r.rows, r.total) for r in keyed.key_sessions(spark, folder).collect())
    assert got == [("j", 1, 4), ("k", 1, 3), ("k", 2, 3)]


def test_parity_routes_tag_negative_values(spark, tmp_path):
    folder = _keyed_dir(spark, tmp_path, ["k 1 5", "k 2 4", "k 3 -3", "k 4 0"])
    got = sorted((r.route, r.tagged) for r in keyed.parity_routes(spark, folder).collect())
    assert got == [("even", "even0"), ("even", "even4"), ("odd", "odd-3"), ("odd", "odd5")]


def test_teacher_rankings_from_rebuilt_urls(spark, tmp_path):
    counts = {("bigdata", "tom"): 15, ("bigdata", "jack"): 6, ("bigdata", "andy"): 2,
              ("javaee", "jerry"): 9, ("javaee", "tony"): 6, ("php", "lucy"): 4}
    urls = [(f"http://{s}.learn.example/{t}",) for (s, t), n in counts.items() for _ in range(n)]
    urls += [("http://bigdata.learn.example/",), ("not a url",), ("",)]
    folder = str(tmp_path)
    write_table(spark, folder, "visit_urls", urls, "url string")
    best = sorted((r.subject, r.teacher, r.visits) for r in visits.best_teacher_per_subject(spark, folder).collect())
    assert best == [("bigdata", "tom", 15), ("javaee", "jerry", 9), ("php", "lucy", 4)]
    lists = {r.subject: [(t.teacher, t.visits) for t in r.teachers] for r in visits.teacher_ranked_lists(spark, folder).collect()}
    assert lists["bigdata"] == [("tom", 15), ("jack", 6), ("andy", 2)]
    tails = {r.tail: r.visits for r in weblog.popular_url_tails(spark, folder).collect()}
    assert tails["tom"] == 15 and tails[""] == 2 and tails["not a url"] == 1


def test_order_summary_and_changelog(spark, tmp_path):
    rows = [("a", 1, 100, 1), ("b", 1, 50, 2), ("c", 1, None, 3), ("d", 2, 7, 4), ("e", None, 9, 5)]
    folder = str(tmp_path)
    write_table(spark, folder, "order_stream", rows, "order_id string, user_id bigint, money bigint, create_time bigint")
    log = sorted((r.user_id or 0, r.seq, r.op, r.total_money, r.order_count)
                 for r in orders.order_summary_changelog(spark, folder).collect())
    assert log == [
        (0, 1, "+I", 9, 1),
        (1, 1, "+I", 100, 1), (1, 2, "+U", 150, 2), (1, 2, "-U", 100, 1),
        (1, 3, "+U", 150, 3), (1, 3, "-U", 150, 2),
        (2, 1, "+I", 7, 1),
    ]
    total = orders.seeded_money_sum(spark, folder).first().total
    assert total == 10 + 166


def test_clicks_between_purchases(spark, tmp_path):
    def rec(off, user, kind, pid):
        # made-up click records for the test
        value = f'{{"userID": "{user}", "eventTime": "t", "eventType": "{kind}", "productID": {pid}}}'
        return ("user-activity", 0, off, dt.datetime(2025, 6, 3, 0, 0, off), None, value)

    recs = [rec(0, "u", "click", 1), rec(1, "u", "cart", 2), rec(2, "u", " Purchase ", 3), rec(3, "u", "purchase", 4),
            rec(4, "u", "browse", 5), rec(5, "u", "purchase", 6), rec(6, "u", "click", 7)]
    folder = str(tmp_path)
    write_table(spark, folder, "click_records", recs,
                "topic string, partition int, offset bigint, ts timestamp, key string, value string")
    got = sorted((r.marker_offset, r.events, r.product_ids) for r in clicks.clicks_between_purchases(spark, folder).collect())
    assert got == [(2, 2, [1, 2]), (5, 1, [5])]


def test_recommendations_put_together_from_blocks(spark, tmp_path, monkeypatch):
    """Tasks add up whole scores of their blocks, and only the best of each user are ranked."""
    for name, size in {"BLOCK_KNOWN": 60, "BLOCK_OFFERS": 10, "BLOCK_PAIRS": 200, "_AT_ONCE": 50}.items():
        monkeypatch.setattr(products, name, size)
    rng = random.Random(1)  # made-up click records for the test
    known = {f"u{u}": {rng.randint(1, 40) for _ in range(rng.randint(1, 9))} for u in range(40)} | {"alone": {99}}
    events = [(user, product) for user, own in known.items() for product in own] * 2
    rows = [("t", 0, k, dt.datetime(2025, 6, 3), None, f'{{"userID": "{u}", "eventTime": "t", "eventType": "click", "productID": {p}}}') for k, (u, p) in enumerate(events)]
    folder = str(tmp_path)
    write_table(spark, folder, "click_records", rows, "topic string, partition int, offset bigint, ts timestamp, key string, value string")
    fans = {p: {u for u, own in known.items() if p in own} for own in known.values() for p in own}
    alike = lambda a, b: Decimal(repr(len(fans[a] & fans[b]) / len(fans[a] | fans[b])))
    expected = set()
    for user, own in known.items():
        scores = {p: sum(alike(p, q) for q in own).quantize(Decimal("1e-9"), ROUND_HALF_UP) for p in fans if p not in own}
        best = sorted((-score, p) for p, score in scores.items() if score > 0)[:3]
        expected |= {(user, rank, p, float(-score)) for rank, (score, p) in enumerate(best, 1)}
    got = products.product_recommendations(spark, folder, k=3).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
