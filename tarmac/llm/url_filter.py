"""Filtering pages by URL rules and host reputation.

Rules name a host and a path prefix; the longest rule that fits decides. Other
pages are judged by their host's reputation: the good and bad outcomes of
labelled pages are shrunk through beta-binomial priors, from the whole corpus
to the suffix (``com``, ``co.uk``), to the registered domain, to the host. A page passes
if the lower bound of its host's expected share of good pages is high enough.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (host and path prefix, verdict)
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))
#: Suffixes of several labels under which names are registered; for other hosts, the last label is the suffix.
SUFFIXES = tuple(
    f"{name}.{country}"
    for country, names in {
        "ar": "com", "au": "com net org edu gov", "br": "com net org gov", "cn": "com net org edu gov", "hk": "com org", "il": "co org ac", "in": "co net org ac gov",
        "jp": "co or ne ac go", "kr": "co or ac go", "mx": "com org gob", "nz": "co net org ac govt", "sg": "com edu gov", "tr": "com org edu gov", "tw": "com org edu gov",
        "ua": "com org gov", "uk": "co org ac gov me net ltd plc sch nhs", "za": "co org ac gov",
    }.items()
    for name in names.split()
)
#: Labelled pages that a parent's mean counts for in its children.
PRIOR_PAGES = 10.0
#: Standard deviations below the mean at which the lower bound lies.
DEVIATIONS = 1.0
#: Least lower bound of the share of good pages.
LEAST_GOOD = 0.2


def host_of(url: Column) -> Column:
    """What follows ``://`` up to a slash, question mark, hash or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def site_of(url: Column) -> Column:
    """The host in lower case, without user name and port; NULL if there is none."""
    site = F.regexp_extract(url, r"(?s)^.*?://(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^:/?#]*)", 1)
    return F.lower(F.when(site != "", site))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits a host, or one of its parent domains, and starts the path; else NULL."""

    def fits(rule: str) -> Column:
        domain, _, prefix = rule.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{prefix}")

    return F.coalesce(*(F.when(fits(rule), F.lit(rule)) for rule, _ in sorted(rules, key=lambda r: -len(r[0]))))


def _last_labels(host: str, suffixes, more: int = 0) -> Column:
    """A host's suffix, with ``more`` labels before it."""
    out = F.substring_index(host, ".", -1 - more)
    for n in sorted({s.count(".") + 1 for s in suffixes}):
        out = F.when(F.substring_index(host, ".", -n).isin([s for s in suffixes if s.count(".") + 1 == n]), F.substring_index(host, ".", -n - more)).otherwise(out)
    return out


def reputations(outcomes: DataFrame, prior_pages: float = PRIOR_PAGES, deviations: float = DEVIATIONS, suffixes=SUFFIXES) -> DataFrame:
    """Per ``host``: ``share``, the expected share of good pages, and ``bound``, its lower bound.

    ``outcomes`` has ``host`` and ``good`` (boolean; NULL: not labelled). Hosts without labelled pages get their parent's mean.
    """
    levels = {"all": F.lit(""), "suffix": _last_labels("host", suffixes), "domain": _last_labels("host", suffixes, 1)}
    hosts = outcomes.groupBy("host").agg(F.count_if("good").alias("good"), F.count("good").alias("n")).withColumns(levels)
    known, mean = hosts, F.lit(0.5)
    for level in levels:
        sums = hosts.groupBy(level).agg(F.sum("good").alias(f"{level}_good"), F.sum("n").alias(f"{level}_n"))
        known = known.join(sums, level)
        mean = (F.col(f"{level}_good") + prior_pages * mean) / (F.col(f"{level}_n") + prior_pages)
    known = known.select("host", (F.col("good") + prior_pages * mean).alias("a"), (F.col("n") - F.col("good") + prior_pages * (1 - mean)).alias("b"))
    share, spread = F.expr("a / (a + b)"), F.expr("sqrt(a * b / ((a + b) * (a + b) * (a + b + 1)))")
    return known.select("host", share.alias("share"), (share - deviations * spread).alias("bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules=RULES, least_good: float = LEAST_GOOD) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page.

    ``outcomes`` has the ``url`` of labelled pages and whether they were ``good`` (1 or 0; others don't count). Hosts get
    their reputation from them, in any case and on any port. NULL urls and those without ``://`` have an empty host,
    which is judged by the mean of all.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.coalesce(site_of(F.col("url")), F.lit("")).alias("site"))
    parts = parts.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    decided = reduce(lambda other, r: F.when(F.col("rule") == r[0], F.lit(r[1])).otherwise(other), rules, F.lit(None).cast("string"))
    labelled = outcomes.where("good IN (0, 1)").select(site_of(F.col("url")).alias("host"), (F.col("good") == 1).alias("good")).where("host IS NOT NULL")
    known = reputations(labelled.unionByName(parts.select(F.col("site").alias("host"), F.lit(None).cast("boolean").alias("good")))).withColumnRenamed("host", "site")
    return parts.join(known, "site", "left").select(
        "page_id", "host", "path", "rule", F.coalesce(decided, F.when(F.col("bound") >= least_good, "allow").otherwise("block")).alias("verdict"), "share", "bound"
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for every page of the ``pages`` table, with what ``page_outcomes`` says of its host."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), spark.read.parquet(f"{folder}/page_outcomes.parquet"))


def page_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Per row of ``pages``: its host, and the labelled pages of that host that were good and bad."""
    labelled = spark.read.parquet(f"{folder}/page_outcomes.parquet").groupBy(site_of(F.col("url")).alias("host")).agg(
        F.count_if(F.col("good") == 1).alias("good_pages"), F.count_if(F.col("good") == 0).alias("bad_pages")
    )
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", site_of(F.col("url")).alias("host"))
    return pages.join(labelled, "host", "left").select("page_id", "host", *[F.coalesce(n, F.lit(0)).alias(n) for n in ("good_pages", "bad_pages")])
