"""File conversions: the 35-field advertising export to CSV, log folders,
and whole-file reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ripplekit.functions.text import fields
from ripplekit.session import table, work_path
from ripplekit.sources.files import read_csv_strings, read_lines, read_whole_files, split_content_lines

# Column names of the advertising report export, in field order.
AD_COLUMNS = [
    "ad_date", "store_id", "account_name", "campaign_id", "campaign_name", "adgroup_id", "adgroup_name",
    "category_id", "brand_id", "impressions", "clicks", "cost", "app_waken_uv", "cost_per_app_waken_uv",
    "app_waken_pv", "app_waken_rate", "miniapp_uv", "app_uv", "cost_per_app_uv", "cost_per_miniapp_uv",
    "general_uv", "product_uv", "special_uv", "effect", "book_customer", "new_customer", "customer",
    "book_sales", "order_value", "book_orders", "order_quantity", "data_source", "dw_etl_date",
    "dw_batch_id", "channel",
]
# The export's field separator: the four characters backslash, 0, 0, 1.
AD_SEPARATOR = "\\001"


def convert_ad_export(lines: DataFrame, sep: str = AD_SEPARATOR) -> tuple[DataFrame, DataFrame]:
    """Split export lines into the 35 named text columns.

    A line with 35 fields, or 36 whose last is empty (a trailing separator),
    is converted; any other line is rejected. Returns (converted, rejected).
    """
    n = len(AD_COLUMNS)
    f = fields("line", sep)
    ok = (F.size(f) == n) | ((F.size(f) == n + 1) & (F.get(f, F.lit(n)) == ""))
    tagged = lines.select("line", f.alias("f"), ok.alias("ok"))
    converted = tagged.where("ok").select(*[F.get(F.col("f"), F.lit(i)).alias(c) for i, c in enumerate(AD_COLUMNS)])
    rejected = tagged.where(~F.col("ok")).select("line")
    return converted, rejected


def ad_export_to_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Convert the export to a CSV folder (with a header, fields holding
    commas or quotes quoted), set rejected lines aside, and read the CSV back."""
    base = out_dir or work_path(spark, "ad_export")
    converted, rejected = convert_ad_export(table(spark, data_dir, "ad_export"))
    obs = Observation("ad_export")
    (
        converted.observe(obs, F.count(F.lit(1)).alias("converted"))
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(f"{base}/csv")
    )
    rejected.write.mode("overwrite").text(f"{base}/rejected")
    back = read_csv_strings(spark, f"{base}/csv", AD_COLUMNS, header=True)
    return back.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in AD_COLUMNS])


def campaign_performance(spark: SparkSession, data_dir: str, set_aside: str | None = None) -> DataFrame:
    """Daily impressions, clicks, exact cost, click rate and cost per click of
    each campaign. Lines whose date or figures can't be read go to ``set_aside``."""
    converted, rejected = convert_ad_export(table(spark, data_dir, "ad_export"))
    day = F.when(F.col("ad_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("ad_date").try_cast("date"))
    count = lambda name: F.when(F.col(name).rlike(r"^[0-9]+\z"), F.col(name).try_cast("bigint"))
    cost = F.when(F.col("cost").rlike(r"^[0-9]+(\.[0-9]{1,2})?\z"), F.col("cost").try_cast("decimal(18,2)"))
    read = converted.withColumns({"day": day, "shown": count("impressions"), "clicked": count("clicks"), "paid": cost})
    usable = F.col("day").isNotNull() & F.col("shown").isNotNull() & F.col("clicked").isNotNull() & F.col("paid").isNotNull()
    aside = read.where(~usable).select(F.concat_ws(AD_SEPARATOR, *AD_COLUMNS).alias("line"))
    aside.union(rejected).write.mode("overwrite").text(set_aside or work_path(spark, "unusable_ads"))
    sums = read.where(usable).groupBy(F.col("day").alias("ad_date"), "campaign_id").agg(
        F.sum("shown").alias("impressions"), F.sum("clicked").alias("clicks"), F.sum("paid").cast("decimal(20,2)").alias("cost")
    )
    ratio = lambda a, b: F.when(F.col(b) != 0, F.col(a).cast("double") / F.col(b))
    return sums.withColumns({"click_rate": ratio("clicks", "impressions"), "cost_per_click": ratio("cost", "clicks")})


#: The same figures as DuckDB SQL.
CAMPAIGN_PERFORMANCE_SQL = r"""
WITH f AS (SELECT string_split(line, '\001') AS f FROM ad_export),
u AS (SELECT try_cast(f[1] AS DATE) AS ad_date, f[4] AS campaign_id, f[10]::BIGINT AS shown, f[11]::BIGINT AS clicked, f[12]::DECIMAL(18, 2) AS paid
      FROM f WHERE (len(f) = 35 OR len(f) = 36 AND f[36] = '') AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND regexp_full_match(f[10], '[0-9]+') AND regexp_full_match(f[11], '[0-9]+') AND regexp_full_match(f[12], '[0-9]+([.][0-9]{1,2})?')),
s AS (SELECT ad_date, campaign_id, sum(shown)::BIGINT AS impressions, sum(clicked)::BIGINT AS clicks, sum(paid)::DECIMAL(20, 2) AS cost FROM u WHERE ad_date IS NOT NULL GROUP BY ALL)
SELECT *, clicks / nullif(impressions, 0) AS click_rate, cost::DOUBLE / nullif(clicks, 0) AS cost_per_click FROM s
"""


def log_folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file under ``folder`` (recursively; ``.gz`` files
    decompressed by extension)."""
    return read_lines(spark, folder, recursive=True)


def whole_file_lines(spark: SparkSession, folder: str, line_sep: str = "\r\n") -> DataFrame:
    """Read each file whole with its path and split it into lines."""
    return split_content_lines(read_whole_files(spark, folder), line_sep)
