"""Resolve "not modified" revisit records of a web archive to the full response that they stand for.

An as-of join by canonical URL: each revisit takes the latest full response that was captured
earlier. Captures are first cut into time buckets. The last response of each bucket is carried
over to later ones, so even a URL that holds a large share of all captures is worked on in many
tasks, each with one bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a 304 answer may bring up to date (RFC 9110, section 15.4.5, and RFC 9111, section 3.2).
UPDATED_HEADERS = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """One spelling for addresses that name the same page.

    Drops the scheme, "www.", default ports, fragments, tracking parameters and a final slash, puts
    the host in lower case and the other parameters in order. Null stays null.
    """
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    bare = F.regexp_replace(bare, r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\d*\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")
    kept = F.array_sort(F.filter(query, lambda p: (p != "") & ~F.lower(p).rlike(r"^(utm_\w+|fbclid|gclid)=")))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def _header(headers: Column, name: str) -> Column:
    """A header's value whatever the case of its name."""
    return F.get(F.filter(F.map_entries(headers), lambda e: F.lower(e["key"]) == name), F.lit(0))["value"]


def merged_headers(stored: Column, fresh: Column) -> Column:
    """Stored headers, of which the permitted ones take their newer values. Names come in lower case."""
    def lowered(headers: Column) -> Column:
        return F.transform(F.coalesce(F.map_entries(headers), F.expr("array()")),
                           lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))

    newer = F.filter(lowered(fresh), lambda e: e["key"].isin(*UPDATED_HEADERS))
    names = F.transform(newer, lambda e: e["key"])
    older = F.filter(lowered(stored), lambda e: ~F.array_contains(names, e["key"]))
    every = F.concat(older, newer)
    # Of a name that is spelt in two ways the last value counts.
    unique = F.filter(every, lambda e, i: ~F.exists(F.slice(every, i + 2, F.size(every)), lambda f: f["key"] == e["key"]))
    return F.map_from_entries(unique)


def resolve_revisits(captures: DataFrame, bucket: str = "day") -> DataFrame:
    """Find the full response behind every revisit record.

    captures: record_id, url, captured_at (timestamp), kind ("response" or "revisit") and headers
    (map of strings); other columns are ignored. Returns one row per revisit: record_id,
    canonical_url, captured_at, response_id, outcome and headers. Outcomes are "resolved",
    "validator mismatch" (the latest earlier response has another ETag, or, where one of the two has
    no ETag, another Last-Modified), "unvalidated" (nothing to compare) and "no earlier response".
    Only resolved and unvalidated revisits have a response_id and merged headers. A response
    captured at the same instant counts as earlier; of several the largest record_id is taken. A
    revisit without a URL or a time has no earlier response. Repeated rows are all returned.
    """
    rows = captures.select(
        "record_id", canonical_url(F.col("url")).alias("canonical_url"), "captured_at", "kind", "headers",
        F.date_trunc(bucket, "captured_at").alias("bucket")).filter(F.col("kind").isin("response", "revisit"))
    known = F.col("canonical_url").isNotNull() & F.col("captured_at").isNotNull()
    response = F.when((F.col("kind") == "response") & known,
                      F.struct("captured_at", "record_id", F.map_entries("headers").alias("headers")))

    keys = ["canonical_url", "bucket"]
    last = rows.filter(known & (F.col("kind") == "response")).groupBy(*keys).agg(
        F.max_by(response, F.struct("captured_at", "record_id")).alias("last"))
    active = rows.filter(known & (F.col("kind") == "revisit")).select(*keys).distinct()
    before = Window.partitionBy("canonical_url").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (active.join(last, keys, "full").withColumn("carried", F.last("last", True).over(before))
               .select(*keys, "carried"))
    within = Window.partitionBy(*keys).orderBy("captured_at", "kind", "record_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (rows.withColumn("inside", F.last(response, True).over(within)).filter("kind = 'revisit'")
             .join(carried, keys, "left").withColumn("full", F.coalesce("inside", "carried")))

    stored = F.map_from_entries("full.headers")
    tags = [F.regexp_replace(_header(h, "etag"), "^W/", "") for h in (stored, F.col("headers"))]
    dates = [_header(h, "last-modified") for h in (stored, F.col("headers"))]
    agree = F.coalesce(tags[0] == tags[1], dates[0] == dates[1])
    outcome = (F.when(F.col("full").isNull() | ~known, "no earlier response").when(agree, "resolved")
               .when(~agree, "validator mismatch").otherwise("unvalidated"))
    usable = F.col("outcome").isin("resolved", "unvalidated")
    return found.withColumn("outcome", outcome).select(
        "record_id", "canonical_url", "captured_at", F.when(usable, F.col("full.record_id")).alias("response_id"),
        "outcome", F.when(usable, merged_headers(stored, F.col("headers"))).alias("headers"))
