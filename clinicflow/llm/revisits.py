"""Resolving "not modified" captures of a web archive to the full response they stand for.

A crawler that is told a page has not changed stores a revisit record without a body. Its content
is that of the latest earlier full response for the same URL, provided that the validators agree;
its headers are those of that response, brought up to date by the few the revisit may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.common import last_before
from clinicflow.session import shared_dir

#: Header fields that a "not modified" answer updates; all others describe the stored body.
UPDATED_HEADERS = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: str) -> Column:
    """One spelling per address: no scheme, fragment or default port, and the host in lower case."""
    parts = r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?#]*)([^#]*)"
    host = F.regexp_replace(F.lower(F.regexp_extract(url, parts, 1)), r":(80|443)$", "")
    path = F.regexp_extract(url, parts, 2)
    return F.concat(host, F.when(path == "", "/").otherwise(path))


def _header(headers: str, name: str) -> Column:
    """Value of the first header of that name, whatever its case; null if there is none."""
    named = F.filter(F.col(headers), lambda h: F.lower(h["name"]) == name)
    return F.get(named, F.lit(0))["value"]


def _merged(original: Column, update: Column) -> Column:
    """The original headers, those replaced that the update names and may change."""
    none = F.array().cast("array<struct<name:string,value:string>>")
    new = F.filter(F.coalesce(update, none), lambda h: F.lower(h["name"]).isin(*UPDATED_HEADERS))
    names = F.transform(new, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(F.coalesce(original, none), lambda h: ~F.coalesce(F.array_contains(names, F.lower(h["name"])), F.lit(False))), new)


def resolve(records: DataFrame) -> DataFrame:
    """``(record_id, url, status, response_id, headers)`` for each revisit in ``records``.

    ``records`` has ``record_id``, ``type`` ("response" or "revisit"), ``url``, ``captured_at``
    and ``headers``, an array of ``(name, value)``. Status: ``resolved``; ``mismatch`` when the
    latest earlier response has another ETag, or, without two ETags to compare, another
    Last-Modified; ``unverified`` when there is no validator to compare; ``missing`` when no
    response is earlier, or the URL or time is null. Only resolved records get headers and a
    response. Responses of the same instant are not earlier. One URL's captures may fill many
    tasks: they are dealt out by range of URL and time.
    """
    shared_dir(records.sparkSession)
    # The checkpoint fixes the rows' places, so they can be numbered by them. Ids may be null or repeated.
    rows = (records.where(F.col("type").isin("response", "revisit")).select("record_id", "type", "url", "captured_at", "headers")
            .checkpoint().withColumn("row", F.monotonically_increasing_id()))
    slim = rows.select(
        "row", "record_id", "type", canonical_url("url").alias("url"), "captured_at",
        F.regexp_replace(_header("headers", "etag"), "^W/", "").alias("etag"),
        _header("headers", "last-modified").alias("modified"))
    usable = F.col("url").isNotNull() & F.col("captured_at").isNotNull()
    response = F.when((F.col("type") == "response") & usable, F.struct("url", "row", "record_id", "etag", "modified"))
    order = [F.col("url"), F.col("captured_at"), F.col("type").desc(), F.col("record_id"), F.col("row")]
    seen = last_before(slim, order, response, "last").where("type = 'revisit'")
    last = F.when(usable & (F.col("last.url") == F.col("url")), F.col("last"))
    same = F.coalesce(F.col("etag") == last["etag"], F.col("modified") == last["modified"])
    status = (F.when(last.isNull(), "missing").when(same.isNull(), "unverified").when(same, "resolved").otherwise("mismatch"))
    judged = seen.select("row", "record_id", "url", status.alias("status"), F.when(same, last["record_id"]).alias("response_id"),
                         F.when(same, last["row"]).alias("source"))
    # Headers are fetched only now, so that the sweep carries validators alone.
    bodies = rows.where("type = 'response'").select(F.col("row").alias("source"), F.col("headers").alias("original"))
    updates = rows.where("type = 'revisit'").select("row", F.col("headers").alias("update"))
    return (judged.join(updates, "row").join(bodies, "source", "left")
            .select("record_id", "url", "status", "response_id",
                    F.when(F.col("source").isNotNull(), _merged(F.col("original"), F.col("update"))).alias("headers")))
