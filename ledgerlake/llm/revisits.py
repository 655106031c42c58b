"""Resolving "not modified" revisits of a web archive.

A revisit record holds no page, only the server's word that the page had not changed.
It is resolved to the latest full response captured earlier for the same canonical
url, if their validators (ETag, Last-Modified) agree. Headers that a "not modified"
answer may update replace those of the response.

The as-of join works on records dealt into blocks by url and time. Each block passes
its last response of a url on to the url's later blocks, so a url that makes up a
third of the archive is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.staging import staged

# Headers that a 304 answer may send in order to update a stored response.
UPDATABLE = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, no default port, fragment or empty path."""
    url = F.regexp_replace(F.trim(url), r"(?s)#.*$", "")
    start = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*", 0))
    start = F.regexp_replace(start, r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    rest = F.substring(url, F.length(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*", 0)) + 1, F.length(url))
    return F.concat(start, F.when((start != "") & ~F.startswith(rest, F.lit("/")), F.lit("/")).otherwise(F.lit("")), rest)


def _lower_names(headers: Column) -> Column:
    """Header names in lower case; of a repeated one, the first counts."""
    entries = F.transform(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))),
                          lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.transform(entries, lambda e: e["key"])
    return F.map_from_entries(F.filter(entries, lambda e, i: F.array_position(names, e["key"]) == i + 1))


def resolve_revisits(records: DataFrame, blocks: int | None = None) -> DataFrame:
    """What each revisit in ``records`` stands for.

    ``records`` has record_id, url, captured_at, kind ("response" for a full response,
    "revisit"; others are ignored) and headers (a map). Returns for each revisit
    record_id, url (canonical), captured_at, response_id and outcome: "resolved";
    "changed" if their ETags differ or, unless both have one, their Last-Modified times;
    "unverified" if they share no validator;
    "missing" without an earlier response, response_id then being null. headers are the
    merged ones of a resolved revisit, else null. A response of the same instant is not
    earlier; of several at one instant the largest record_id counts. Records without
    url or time match nothing.
    """
    spark = records.sparkSession
    blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["captured_at", "full", "record_id"]
    rows = (records.where(F.col("kind").isin("response", "revisit"))
            .select("record_id", canonical_url(F.col("url")).alias("url"), "captured_at", (F.col("kind") == "response").alias("full"),
                    _lower_names(F.col("headers")).alias("headers"))
            .repartitionByRange(blocks, "url", *order).withColumn("block", F.spark_partition_id()))
    rows = staged(rows, "archive-records")
    usable = F.col("url").isNotNull() & F.col("captured_at").isNotNull()
    response = F.when(F.col("full") & usable, F.struct(F.col("record_id").alias("id"), "headers"))

    last = (rows.where(F.col("full") & usable).groupBy("url", "block")
            .agg(F.max_by(F.struct(F.col("record_id").alias("id"), "headers"), F.struct("captured_at", "record_id")).alias("last")))
    # A url's blocks with a response; the one before a revisit's own block is found among them.
    ends = rows.select("url", "block").distinct().join(last, ["url", "block"], "left")
    earlier = Window.partitionBy("url").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(F.col("url").alias("of"), F.col("block").alias("into"), F.last("last", ignorenulls=True).over(earlier).alias("carried"))

    within = Window.partitionBy("url", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    found = (rows.withColumn("own", F.last(response, ignorenulls=True).over(within)).where(~F.col("full"))
             .join(carried, (F.col("url") == F.col("of")) & (F.col("block") == F.col("into")), "left")
             .withColumn("response", F.when(usable, F.coalesce("own", "carried"))))

    plain = lambda tag: F.regexp_replace(tag, "^W/", "")
    pairs = [(plain(F.col("headers")["etag"]), plain(F.col("response.headers")["etag"])),
             (F.col("headers")["last-modified"], F.col("response.headers")["last-modified"])]
    differ = F.coalesce(pairs[0][0] != pairs[0][1], pairs[1][0] != pairs[1][1])
    outcome = (F.when(F.col("response").isNull(), "missing").when(differ.isNull(), "unverified").when(differ, "changed").otherwise("resolved"))
    update = F.map_filter("headers", lambda name, _: name.isin(UPDATABLE))
    merged = F.map_concat(F.map_filter("response.headers", lambda name, _: ~F.map_contains_key(update, name)), update)
    return (found.withColumn("outcome", outcome)
            .select("record_id", "url", "captured_at", F.col("response.id").alias("response_id"), "outcome",
                    F.when(F.col("outcome") == "resolved", merged).alias("headers")))
