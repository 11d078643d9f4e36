"""Resolving "not modified" records of a web archive to the page they stand for.

A crawler that meets an unchanged page stores a revisit record without the page. Its content is that of
the latest earlier full response of the same address, provided that their validators agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a "not modified" answer may update; all others stay those of the full response.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary")
TRACKING = r"(?i)^(utm_[a-z]+|gclid|fbclid)(=|$)"


def canonical_url(url: Column) -> Column:
    """An address without scheme, default port, fragment, tracking parameters and closing slash, the host
    in lower case and parameters in order."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), ":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), "/+$", "")
    parameters = F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.rlike(TRACKING))
    query = F.array_join(F.array_sort(parameters), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _lower_names(headers: Column) -> Column:
    """Headers as (name, value) with names in lower case; of a repeated name the first counts."""
    return F.transform(F.coalesce(F.map_entries(headers), F.array()), lambda h: F.struct(F.lower(h["key"]).alias("name"), h["value"].alias("value")))


def _header(headers: Column, name: str) -> Column:
    return F.get(F.filter(headers, lambda h: h["name"] == name), F.lit(0))["value"]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every revisit record with its outcome, the response it stands for, merged headers and payload.

    ``records`` has record_id, record_type ("response" or "revisit"), url, captured_at, status, headers
    (map) and payload. Full responses are those with status 200 and a payload. outcome is "resolved",
    "changed" (the latest earlier response has another entity tag or, without tags, another modification
    time) or "missing" (no earlier response, or no url or time). Only resolved records get response_id,
    headers and payload. Among responses of one moment the largest record_id counts; repeated rows of a
    revisit each give a row; repeated rows of a response count once. Other columns are ignored.
    """
    tidy = records.select(
        "record_id", "record_type", "captured_at", "status", "payload", canonical_url(F.col("url")).alias("address"), _lower_names(F.col("headers")).alias("headers")
    )
    full = tidy.where("record_type = 'response' and status = 200 and payload is not null and address is not null and captured_at is not null")
    full = full.dropDuplicates(["record_id"]).withColumn("tag", F.regexp_replace(_header(F.col("headers"), "etag"), "^W/", "")).withColumn("modified", _header(F.col("headers"), "last-modified"))
    revisits = tidy.where("record_type = 'revisit'").select("record_id", "captured_at", "address", "headers")

    # As-of join without sorting all captures of an address in one task: first within a day, then over days.
    moment = F.struct("captured_at", F.col("record_id").alias("response_id"))
    day = F.to_date("captured_at").alias("day")
    responses = full.select("address", day, "captured_at", moment.alias("latest"))
    asked = revisits.select("address", "captured_at").distinct().select("address", day, "captured_at", F.lit(None).cast(responses.schema["latest"].dataType).alias("latest"))
    same_day = responses.unionByName(asked)
    days = same_day.groupBy("address", "day").agg(F.max("latest").alias("of_day"))
    before = Window.partitionBy("address").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("address", "day", F.max("of_day").over(before).alias("of_earlier_days"))
    # A response of the very moment of the revisit is not earlier, so the time just before is looked at.
    earlier = Window.partitionBy("address", "day").orderBy(F.unix_micros("captured_at")).rangeBetween(Window.unboundedPreceding, -1)
    found = (
        same_day.withColumn("of_same_day", F.max("latest").over(earlier))
        .where("latest is null")
        .join(days, ["address", "day"])
        .select("address", "captured_at", F.coalesce("of_same_day", "of_earlier_days")["response_id"].alias("response_id"))
    )
    matched = revisits.join(found, ["address", "captured_at"], "left")
    origin = full.select(F.col("record_id").alias("response_id"), F.col("headers").alias("original"), "payload", "tag", "modified")
    matched = matched.join(origin, "response_id", "left")

    tag, modified = F.regexp_replace(_header(F.col("headers"), "etag"), "^W/", ""), _header(F.col("headers"), "last-modified")
    by_tag = tag.isNotNull() & F.col("tag").isNotNull()
    agrees = F.when(by_tag, tag == F.col("tag")).otherwise(F.coalesce(modified == F.col("modified"), F.lit(True)))
    outcome = F.when(F.col("response_id").isNull(), "missing").when(agrees, "resolved").otherwise("changed")
    updates = F.filter("headers", lambda h: h["name"].isin(*UPDATED_HEADERS) & h["value"].isNotNull())
    names = F.transform(updates, lambda h: h["name"])
    merged = F.concat(F.filter("original", lambda h: ~F.array_contains(names, h["name"])), updates)
    first = F.filter(merged, lambda h, k: F.array_position(F.transform(merged, lambda x: x["name"]), h["name"]) == k + 1)
    resolved = F.col("outcome") == "resolved"
    return matched.withColumn("outcome", outcome).select(
        "record_id",
        "captured_at",
        "address",
        "outcome",
        *[F.when(resolved, c).alias(n) for n, c in (("response_id", F.col("response_id")), ("headers", F.map_from_entries(first)), ("payload", F.col("payload")))],
    )
