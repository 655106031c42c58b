"""Judging page addresses by nested host and path rules.

With its labels in reverse, a host is a key under which it stands directly before
all its subdomains: ``org example`` before ``org example www``. So a rule on a host
covers an interval of keys, and intervals are nested or apart. One sweep over rules
and urls, sorted by key, answers every lookup: where a rule's interval begins, the
stack of rules that are open there is known, and a url takes the longest rule of the
last stack that it fits.

Rules are repeated for every salt and urls dealt over them, so that one host may own
most of the pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rules as (verdict, host, start of the path).
Rule = tuple[str, str, str]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    """The host's labels from the last to the first, each closed by the lowest character in use."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "\x01"), F.lit("\x01"))


def _open_rules(rules: list[Rule]) -> list[tuple[str, list[tuple[int, int, str, str, str]]]]:
    """Each host that rules name, with all rules of it and of the domains above it:
    length of the rule and of its host, host, path and verdict."""
    own: dict[str, list] = {}
    for verdict, host, path in rules:
        own.setdefault(host, []).append((len(host) + len(path), len(host), host, path, verdict))
    above = lambda host: [host, *(host[i + 1:] for i, c in enumerate(host) if c == ".")]
    return [(at, [rule for host in above(at) for rule in own.get(host, [])]) for at in own]


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """For every row of ``pages`` (page_id, url): host, path, the longest rule that
    fits, as host plus path, and its verdict.

    A url without a fitting rule gets a null rule and the ``default`` verdict; so
    does a null url or one without ``://``, whose host and path are empty. Of
    two equally long rules the one on the longer host wins, and of an allowing
    and a blocking rule for the same place the blocking one. Repeated rows stay
    repeated; other columns are ignored. A url is compared with all rules of its host
    and the domains above, so one host should not have many thousand rules.
    """
    spark = pages.sparkSession
    rules = [(verdict, host.translate(str.maketrans(UPPER, LOWER)), path) for verdict, host, path in rules]
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    opened = (spark.createDataFrame(_open_rules(rules), "domain string, open array<struct<length int, host_length int, host string, path string, verdict string>>")
              .select(reversed_host(F.col("domain")).alias("key"), "open", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt")))
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                        F.pmod(F.xxhash64("page_id", "url"), F.lit(salts)).cast("int").alias("salt"))
    swept = urls.withColumn("key", reversed_host(F.col("host"))).unionByName(opened, allowMissingColumns=True)
    sweep = Window.partitionBy("salt").orderBy("key", F.col("open").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    fits = F.filter(F.last("open", ignorenulls=True).over(sweep), lambda r: F.startswith(F.col("path"), r["path"]) & (
        (F.col("host") == r["host"]) | F.endswith(F.col("host"), F.concat(F.lit("."), r["host"]))))
    return (swept.withColumn("best", F.array_max(fits)).where(F.col("open").isNull())
            .select("page_id", "host", "path", F.concat("best.host", "best.path").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
