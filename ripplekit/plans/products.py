"""Product suggestions from who dealt with what.

A user belongs to a product's audience once any event names both. Events that
are sent again change nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripplekit.plans.clicks import EVENTS_SQL, events
from ripplekit.session import reliable_checkpoint

#: What one block of the score table covers at most, about: products that its users know, products on offer, and similarities.
BLOCK_KNOWN, BLOCK_OFFERS, BLOCK_PAIRS = 2_000_000, 4096, 4_000_000

#: Scores and similarities that a task adds up at once, about.
_AT_ONCE = 2_000_000


def audiences(click_rows: DataFrame) -> DataFrame:
    """Each user and product that appear together in an event, once."""
    named = click_rows.where(F.col("user_id").isNotNull() & (F.col("product_id") != 0))
    return named.select("user_id", "product_id").distinct()


def shared_audiences(known: DataFrame) -> DataFrame:
    """Pairs of products with a common user, the sizes of both audiences, and
    how alike they are (shared users by all users of either).

    A user adds one row for each two products they know, however many events
    they sent, and each of these pairs is part of the result; tasks add them up
    before the shuffle.
    """
    left, right = known.withColumnRenamed("product_id", "product_a"), known.withColumnRenamed("product_id", "product_b")
    both = left.join(right, "user_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("users_both"))
    size = known.groupBy("product_id").agg(F.count(F.lit(1)).alias("users"))
    sized = both.join(size.toDF("product_a", "users_a"), "product_a").join(size.toDF("product_b", "users_b"), "product_b")
    alike = F.col("users_both") / (F.col("users_a") + F.col("users_b") - F.col("users_both"))
    return sized.select("product_a", "product_b", "users_a", "users_b", "users_both", alike.alias("similarity"))


def related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike the audiences of every two products are, if they share a user."""
    return shared_audiences(reliable_checkpoint(audiences(events(spark, data_dir))))


def _best_offers(k: int):
    """The ``k`` best products of one block for each of its users, from their products and the similarities to those on offer."""

    def run(users: pa.Table, pairs: pa.Table) -> pa.Table:
        source, other = pairs.column("product_id").to_numpy(), pairs.column("other").to_numpy()
        order = np.argsort(source, kind="stable")
        source, (offers, offer) = source[order], np.unique(other[order], return_inverse=True)
        # Billionths and the rest are added apart: both sums are whole numbers that a double holds exactly.
        high, low = (part.astype(float) for part in np.divmod(pairs.column("units").to_numpy()[order], 1_000_000_000))
        lists = users.column("products").combine_chunks()
        known, row = lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        first, last = np.searchsorted(source, known), np.searchsorted(source, known, "right")
        width = len(offers)
        work = np.cumsum(np.bincount(row, last - first, len(lists)) + width)
        found, start = [], 0
        while width and start < len(lists):
            end = max(start + 1, int(np.searchsorted(work, (work[start - 1] if start else 0) + _AT_ONCE, "right")))
            a, b = np.searchsorted(row, [start, end])
            count = last[a:b] - first[a:b]
            at = np.arange(count.sum()) + np.repeat(first[a:b] - np.cumsum(count) + count, count)
            cell = np.repeat(row[a:b] - start, count) * width + offer[at]
            sums = [np.bincount(cell, part[at], (end - start) * width).astype(np.int64) for part in (high, low)]
            score = (sums[0] + (sums[1] + 500_000_000) // 1_000_000_000).reshape(end - start, width)
            place = np.minimum(np.searchsorted(offers, known[a:b]), width - 1)
            own = offers[place] == known[a:b]
            score[row[a:b][own] - start, place[own]] = 0
            user, product = np.nonzero(score)
            value = score[user, product]
            order = np.lexsort((product, -value, user))
            user, product, value = user[order], product[order], value[order]
            best = np.arange(len(user)) - np.searchsorted(user, user) < k
            found.append((user[best] + start, offers[product[best]], value[best] / 1e9))
            start = end
        user, product, score = (np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0))
        return pa.table({"user_id": users.column("user_id").take(pa.array(user)), "product_id": pa.array(product, pa.int32()), "score": score})

    return run


def product_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products new to each user that are most like those they know.

    A product scores the sum of its similarities to the user's products. These
    are added as decimals, so the score does not depend on their order. The
    table of users and products on offer is cut into blocks; a task adds up
    the scores of one block and passes on only the best of each user.
    """
    known = reliable_checkpoint(audiences(events(spark, data_dir)))
    units = (F.col("similarity").cast("decimal(19,18)") * F.lit(10**18).cast("decimal(19,0)")).cast("long")
    pairs = reliable_checkpoint(shared_audiences(known).select("product_a", "product_b", units.alias("units")))
    towards = pairs.toDF("product_id", "other", "units").union(pairs.select("product_b", "product_a", "units"))

    size, similar = known.agg(F.count("*").alias("known"), F.count_distinct("product_id").alias("products")).first(), 2 * pairs.count()
    across = max(size.products // BLOCK_OFFERS, similar // BLOCK_PAIRS) + 1
    # Every block of users gets the similarities, so it has as many products of its own where memory allows.
    down = size.known // min(max(similar, BLOCK_KNOWN // 20), BLOCK_KNOWN) + 1
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    users = known.groupBy("user_id").agg(F.collect_list("product_id").alias("products"))
    users = users.withColumn("down", F.pmod(F.xxhash64("user_id"), F.lit(down)).cast("int")).withColumn("across", every(across))
    towards = towards.withColumn("across", F.pmod(F.xxhash64("other"), F.lit(across)).cast("int")).withColumn("down", every(down))
    best = users.groupBy("down", "across").cogroup(towards.groupBy("down", "across")).applyInArrow(_best_offers(k), "user_id string, product_id int, score double")
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "product_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("user_id", "rank", "product_id", "score")


# Expected-result SQL (DuckDB dialect), used by the tests.
_ALIKE_SQL = EVENTS_SQL + """
, known AS (SELECT DISTINCT user_id, product::INT AS product FROM e WHERE user_id IS NOT NULL AND product::INT <> 0),
size AS (SELECT product, count(*) AS users FROM known GROUP BY product),
both_known AS (SELECT a.product AS a, b.product AS b, count(*) AS n FROM known a JOIN known b USING (user_id) WHERE a.product <> b.product GROUP BY ALL),
alike AS (SELECT a, b, x.users AS users_a, y.users AS users_b, n, n / (x.users + y.users - n) AS similarity
          FROM both_known JOIN size x ON x.product = a JOIN size y ON y.product = b)
"""

RELATED_PRODUCTS_SQL = _ALIKE_SQL + "SELECT * FROM alike WHERE a < b"

RECOMMENDATIONS_SQL = _ALIKE_SQL + """
, s AS (SELECT user_id, b AS product, round(sum(similarity::DECIMAL(20,18)), 9)::DOUBLE AS score FROM known JOIN alike ON a = product GROUP BY ALL),
ranked AS (SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product) AS rank, product, score
      FROM s ANTI JOIN known USING (user_id, product) WHERE score > 0)
SELECT * FROM ranked WHERE rank <= 10
"""
