"""Webhook delivery routing: each archived delivery becomes an action or a reject.

Content is parsed leniently into a VARIANT (``try_parse_json``), so unknown
fields cost nothing and a malformed delivery becomes a reject row instead of
stopping the replay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUTE_COLUMNS = ["object_key", "day", "hour", "delivery_id", "action", "reason", "repository", "sender", "ref",
                 "installation_id", "tag_name"]
ROUTED_FIELDS = ("eventType string, body struct<deleted boolean, ref string, repository struct<full_name string>, "
                 "sender struct<login string>, installation struct<id bigint>, release struct<tag_name string>>, "
                 "_corrupt_record string")


def _get(v, path: str, kind: str = "string"):
    return F.try_variant_get(v, path, kind)


def _parsed(content: Column) -> Column:
    """The whole text as one JSON value, null if it isn't one.

    The parser stops after the first value, so the text must also be exactly
    one element of an array. It refuses repeated keys too; such a delivery is
    cut down to the fields read here, the last value of each key.
    """
    whole = F.json_array_length(F.concat(F.lit("["), content, F.lit(",0]"))) == 2
    last_values = F.from_json(content, ROUTED_FIELDS, {"allowSingleQuotes": "false"})
    repeated = F.when(last_values["_corrupt_record"].isNull(), F.try_parse_json(F.to_json(last_values)))
    return F.when(whole, F.coalesce(F.try_parse_json(content), repeated))


def route_deliveries(deliveries: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Action per delivery: installation, branch deletion, release or tagged
    release. Columns named in ``carry`` are kept beside the routed ones."""
    v = _parsed(F.col("content"))
    event = _get(v, "$.eventType")
    body = F.try_variant_get(v, "$.body", "variant")
    body_missing = body.isNull() | F.is_variant_null(body)
    deleted = F.try_variant_get(v, "$.body.deleted", "variant")
    deleted_is_bool = deleted.isNotNull() & (F.schema_of_variant(deleted) == "BOOLEAN")
    deleted_val = F.try_variant_get(v, "$.body.deleted", "boolean")
    reason = (F.when(v.isNull(), F.lit("bad_json"))
              .when(event.isNull() | body_missing, F.lit("missing_field"))
              .when((event == "push") & ~deleted_is_bool, F.lit("missing_deleted"))
              .when(~event.isin("installation_repositories", "push", "release"), F.lit("unsupported_event")))
    action = (F.when(event == "installation_repositories", F.lit("installation"))
              .when((event == "push") & deleted_val, F.lit("branch_deletion"))
              .when(event == "push", F.lit("release"))
              .when(event == "release", F.lit("tagged_release")))
    rows = deliveries.select("object_key", "day", "hour", F.get(F.split("object_key", "/"), 2).alias("delivery_id"),
                             v.alias("_v"), reason.alias("reason"), action.alias("_action"), *carry)
    ok = F.col("reason").isNull()
    v = F.col("_v")
    return rows.select(
        "object_key", "day", "hour", "delivery_id", F.when(ok, F.col("_action")).alias("action"), "reason",
        F.when(ok, _get(v, "$.body.repository.full_name")).alias("repository"),
        F.when(ok, _get(v, "$.body.sender.login")).alias("sender"),
        F.when(ok, _get(v, "$.body.ref")).alias("ref"),
        F.when(ok, _get(v, "$.body.installation.id", "bigint")).alias("installation_id"),
        F.when(ok, _get(v, "$.body.release.tag_name")).alias("tag_name"), *carry)


def branch_states(deliveries: DataFrame) -> DataFrame:
    """State of every branch and tag that ``deliveries`` concern: their number, and the newest one, which decides.

    The newest delivery has the greatest ``last_modified``, then the greatest
    key. It runs on a table or on a stream.
    """
    routed = route_deliveries(deliveries, carry=("last_modified",)).filter(
        F.col("action").isin("release", "branch_deletion", "tagged_release"))
    version = F.when(F.col("action") == "tagged_release", F.col("tag_name")).otherwise(
        F.regexp_replace("ref", r"\Arefs/(heads|tags)/", ""))
    known = routed.withColumn("version", version).filter("repository is not null and version is not null")
    states = known.groupBy("repository", "version").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_if(F.col("action") == "branch_deletion").alias("deletions"),
        F.min("last_modified").alias("first_seen"), F.max(F.struct("last_modified", "object_key", "action")).alias("last"))
    return states.select("repository", "version", "deliveries", "deletions", "first_seen", F.col("last.action").alias("last_action"),
                         F.col("last.object_key").alias("last_key"), F.col("last.last_modified").alias("last_modified"),
                         (F.col("last.action") != "branch_deletion").alias("is_present"))


def catalog_effects(deliveries: DataFrame, catalog: DataFrame) -> DataFrame:
    """What a replay of ``deliveries`` leaves of each catalog version they concern.

    Versions of a branch or tag that was deleted last are removed, others are
    refreshed. Deliveries are reduced to one row per branch or tag before they
    meet the catalog.
    """
    states = branch_states(deliveries).withColumn("repo_path", F.concat(F.lit("github.com/"), F.col("repository")))
    return catalog.join(states, ["repo_path", "version"]).select(
        "catalog_id", "trs_id", "version", "published", "deliveries", "last_action", "last_key", "last_modified",
        F.when(F.col("is_present"), F.lit("refresh")).otherwise(F.lit("remove")).alias("effect"))


def select_archive(deliveries: DataFrame, day: str | None = None, hour: str | None = None,
                   key: str | None = None) -> DataFrame:
    """Deliveries of one day, one hour of it, or one archive key."""
    out = deliveries
    if key is not None:
        out = out.filter(F.col("object_key") == key)
    if day is not None:
        out = out.filter(F.col("day") == day)
    if hour is not None:
        out = out.filter(F.col("hour") == hour)
    return out


def duplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Contents archived two or more times: copies, first key and all keys.

    Rows are grouped by the SHA-256 digest of their content, so the shuffle
    carries 32-byte keys instead of whole event bodies.
    """
    digest = F.sha2(F.col("content"), 256)
    out = deliveries.groupBy(digest.alias("_digest")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("last_modified", "object_key")).alias("_first"),
        F.array_sort(F.collect_list("object_key")).alias("keys"))
    return out.filter(F.col("copies") >= 2).select(F.col("_first.object_key").alias("first_key"), "copies", "keys")


def hourly_volume(routed: DataFrame) -> DataFrame:
    """Deliveries and distinct repositories per day, hour and outcome."""
    outcome = F.coalesce(F.col("action"), F.concat(F.lit("reject:"), F.col("reason")))
    return routed.groupBy("day", "hour", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct("repository").alias("repositories"))
