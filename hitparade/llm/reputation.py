"""Web hosts judged by the outcomes of their labelled pages, with little evidence shrunk to what is above.

The share of bad pages is modelled as a beta distribution at every level. A
public suffix starts from the whole table's rate, a registered domain from its
suffix, a host from its domain; each level adds its own labelled pages to its
parent's rate, which counts as many pages as the spread between the parent's
children supports (a beta-binomial fitted by moments). A host is blocked when
even the lower bound of its posterior share of bad pages exceeds the limit, so
a few bad pages on a small host do not condemn it.

Rules of the owner come first: a rule names a host (and its subdomains) and the
start of a path, and the longest fitting rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.llm.corpus import read_table
from hitparade.session import written

#: (host, start of the path, verdict)
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"))
#: Second-level labels under which countries register names, as in ``example.co.uk``.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "or", "org")
#: A host is blocked when its share of bad pages exceeds this with the given one-sided certainty (in deviations).
MOST_BAD, DEVIATIONS = 0.5, 1.645
#: Bounds of a parent's weight, in pages.
LEAST_WEIGHT, MOST_WEIGHT = 2.0, 1000.0


def host_of(url: Column) -> Column:
    """The host with A-Z in lower case; empty without ``://``. Ports and credentials stay part of it."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """The path from the first slash after the host up to a query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, as its text, and its verdict; null if none fits."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, start, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        text, verdict = F.when(fits, name + start).otherwise(text), F.when(fits, says).otherwise(verdict)
    return text, verdict


def domain_of(host: Column) -> Column:
    """The name registered under the public suffix; the host itself if it has no dot."""
    return _last_labels(host, 2)


def suffix_of(host: Column) -> Column:
    return _last_labels(host, 1)


def _last_labels(host: Column, n: int) -> Column:
    """The last ``n`` labels of a host, counting a two-part public suffix as one."""
    two_parts = host.rlike(r"(?:^|\.)(?:" + "|".join(SECOND_LEVEL) + r")\.[a-z]{2}$")
    return F.when(two_parts, F.substring_index(host, ".", -n - 1)).otherwise(F.substring_index(host, ".", -n))


def _shrunk(level: DataFrame, key: str, parent: str | None) -> DataFrame:
    """Posterior rate of each key from its ``bad`` of ``n`` pages and its parent's ``rate``.

    The parent's weight follows from how far its children's rates spread beyond chance: for rate p
    and spread v among them, p(1 - p) / v - 1 pages. Few or even children give the bounds.
    """
    group = [parent] if parent else []
    noise = F.col("rate") * (1 - F.col("rate"))
    beyond_chance = F.sum(F.pow(F.col("bad") - F.col("n") * F.col("rate"), 2)) - F.sum(F.col("n") * noise)
    excess = F.try_divide(beyond_chance, F.sum(F.col("n") * (F.col("n") - 1)))
    weights = level.groupBy(*group, "rate").agg(excess.alias("excess")).select(
        *group, "rate", F.when(F.col("excess") > 0, F.least(F.greatest(noise / F.col("excess") - 1, F.lit(LEAST_WEIGHT)),
                                                         F.lit(MOST_WEIGHT))).otherwise(MOST_WEIGHT).alias("weight"))
    joined = level.join(weights, [*group, "rate"])
    return joined.withColumn("total", F.col("weight") + F.col("n")).withColumn(
        "posterior", (F.col("weight") * F.col("rate") + F.col("bad")) / F.col("total")).select(
        key, F.col("posterior").alias("rate"), "total", "n", "bad")


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``(host, pages, bad_pages, bad_share, lower_bound)`` for every host with labelled pages.

    ``outcomes`` has a row per labelled page: ``url`` and ``bad`` (boolean; rows with a null are left
    out). Counts are aggregated before anything is joined, so a host with a third of all pages is one row.
    """
    counts = outcomes.filter("bad is not null").groupBy(host_of(F.col("url")).alias("host")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("bad").cast("long")).alias("bad"))
    counts = written(counts.withColumns({"domain": domain_of(F.col("host")), "suffix": suffix_of(F.col("host"))}),
                     "host-counts")

    def total(*keys: str) -> DataFrame:
        return counts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))

    overall = total().select(((F.col("bad") + 1) / (F.col("n") + 2)).alias("rate"))
    suffixes = _shrunk(total("suffix").crossJoin(F.broadcast(overall)), "suffix", None)
    domains = _shrunk(total("suffix", "domain").join(suffixes.select("suffix", "rate"), "suffix"), "domain", "suffix")
    hosts = _shrunk(counts.join(domains.select("domain", "rate"), "domain"), "host", "domain")
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("total") + 1))
    return hosts.select("host", F.col("n").alias("pages"), F.col("bad").alias("bad_pages"),
                        F.col("rate").alias("bad_share"), (F.col("rate") - DEVIATIONS * deviation).alias("lower_bound"))


def judge_urls(pages: DataFrame, reputation: DataFrame, rules=RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``lower_bound``.

    ``verdict`` is the fitting rule's, else ``block`` for hosts whose lower bound exceeds the limit and
    ``allow`` for all others, hosts without labelled pages included. A null url, or one without
    ``://``, has an empty host and path, fits no rule and is allowed. Repeated rows stay repeated;
    columns of these names already in ``pages`` are replaced.
    """
    added = ("host", "path", "rule", "verdict", "lower_bound")
    judged = pages.drop(*added).withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    rule, says = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = judged.withColumns({"rule": rule, "_says": says}).join(
        reputation.select("host", "lower_bound"), "host", "left")
    by_host = F.when(F.col("lower_bound") > MOST_BAD, "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce("_says", by_host)).drop("_says")


def page_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """``(url, bad)`` of the pages whose document is labelled: bad if of low quality or toxic.

    A page's url names its document by number after the language, as in ``/en/123.html``.
    """
    number = F.regexp_extract("url", r"://[^/?#]*/[a-z]+/([0-9]+)", 1).try_cast("long")
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return pages.select("url", number.alias("doc_id")).join(marks, "doc_id").select("url", "bad")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of every stored page's url."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    reputation = host_reputation(page_outcomes(pages, read_table(spark, data_dir, "labels")))
    return judge_urls(pages, reputation).select("page_id", "host", "path", "rule", "verdict", "lower_bound")
