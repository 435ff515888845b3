"""Allow or block web pages by rules and by the reputation of their hosts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplekit.session import table

#: (host, path, verdict); a rule holds for the host and all its subdomains.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

#: Public suffixes of two labels; all others are the last label.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "net.au", "co.jp", "ne.jp", "co.kr", "com.br", "com.cn", "co.in", "co.nz", "co.za")

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Lower-cased text between the first ``://`` and the next ``/``, ``?`` or ``#``; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Text between the host and the next ``?`` or ``#``; empty if the url has no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def suffix(host: Column) -> Column:
    """The public suffix of a host."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*LONG_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))


def registered_domain(host: Column) -> Column:
    """The public suffix and the label before it."""
    return F.when(F.substring_index(host, ".", -2).isin(*LONG_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def _shrunk(level: DataFrame, parents: DataFrame, parent: str, max_strength: float) -> DataFrame:
    """Add each row's beta posterior, with its parent's rate as the prior mean.

    The prior's strength comes from how much the rates of all rows vary around
    their parents' beyond binomial noise (method of moments).
    """
    joined = level.join(parents.select(parent, F.col("rate").alias("prior")), parent)
    noise = F.col("prior") * (1 - F.col("prior"))
    excess = F.sum(F.pow(F.col("bad") - F.col("seen") * F.col("prior"), 2) - F.col("seen") * noise)
    spread = joined.groupBy().agg((excess / F.sum(F.col("seen") * (F.col("seen") - 1) * noise)).alias("rho"))
    rho = F.when(F.col("rho") > 1 / (max_strength + 1), F.least("rho", F.lit(0.5))).otherwise(F.lit(1 / (max_strength + 1)))
    shrunk = joined.crossJoin(F.broadcast(spread.select((1 / rho - 1).alias("strength"))))
    shrunk = shrunk.withColumn("weight", F.col("seen") + F.col("strength"))
    return shrunk.withColumn("rate", (F.col("bad") + F.col("strength") * F.col("prior")) / F.col("weight"))


def host_reputation(outcomes: DataFrame, hosts: DataFrame, max_strength: float = 1000.0, deviations: float = 1.64) -> DataFrame:
    """Posterior rate of bad pages for every host, with a lower bound.

    ``outcomes`` has ``host`` and ``bad`` (boolean) per labelled page; null
    labels are ignored. Rates shrink from host to registered domain, to public
    suffix, to the overall rate, the less evidence there is the more. A host in
    ``hosts`` without outcomes takes what its domain tells. Returns ``host``,
    ``seen``, ``rate`` and ``rate_bound``, the posterior mean less
    ``deviations`` standard deviations. Without any outcome all rates are one half.
    """
    counted = outcomes.where(F.col("bad").isNotNull()).groupBy("host").agg(F.count("*").alias("seen"), F.sum(F.col("bad").cast("long")).alias("bad"))
    known = hosts.select("host").distinct().join(counted, "host", "left").fillna(0, ["seen", "bad"])
    known = known.withColumns({"domain": registered_domain(F.col("host")), "suffix": suffix(F.col("host")), "root": F.lit(0)})
    total = lambda rows, *keys: rows.groupBy(*keys).agg(F.sum("seen").alias("seen"), F.sum("bad").alias("bad"))
    domains = total(known, "domain", "suffix", "root")
    suffixes = total(domains, "suffix", "root")
    overall = total(suffixes, "root").withColumn("rate", (F.col("bad") + 0.5) / (F.col("seen") + 1))
    suffixes = _shrunk(suffixes, overall, "root", max_strength)
    domains = _shrunk(domains.drop("root"), suffixes, "suffix", max_strength)
    judged = _shrunk(known.drop("root", "suffix"), domains, "domain", max_strength)
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("weight") + 1))
    return judged.select("host", "seen", "rate", F.greatest(F.col("rate") - deviations * deviation, F.lit(0.0)).alias("rate_bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, max_bad_rate: float = 0.3) -> DataFrame:
    """Allow or block every page: by the longest rule that fits its url, else by its host's reputation.

    A host is blocked when even the lower bound of its rate of bad pages
    passes ``max_bad_rate``. Returns one row per page: ``page_id``, ``host``,
    ``path``, ``rule`` (null if none fits), ``verdict``, ``rate``,
    ``rate_bound``. A null url, or one without ``://``, has an empty host,
    which is judged like any other. Other columns are ignored.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for host, path, says in sorted(rules, key=lambda r: len(r[0]) + len(r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        rule, verdict = F.when(fits, F.lit(host + path)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    reputation = host_reputation(outcomes, parts)
    judged = parts.withColumns({"rule": rule, "by_rule": verdict}).join(reputation, "host", "left")
    by_host = F.when(F.col("rate_bound") > max_bad_rate, F.lit("block")).otherwise(F.lit("allow"))
    return judged.select("page_id", "host", "path", "rule", F.coalesce("by_rule", by_host).alias("verdict"), "rate", "rate_bound")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every row of ``pages``.

    A page's url ends in the id of the document it shows; where ``labels`` has
    that document, the page counts as bad if it is toxic or of low quality.
    """
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    shown = F.regexp_extract(url_path(F.col("url")), r"/(\d{1,18})(?:\.html)?/?$", 1)
    shown = pages.select(url_host(F.col("url")).alias("host"), F.when(shown != "", shown).cast("long").alias("doc_id"))
    labels = table(spark, data_dir, "labels").select("doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    return judge_urls(pages, shown.join(labels, "doc_id"))
