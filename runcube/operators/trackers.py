"""Issue-tracker reconciliation: code-host issues against tracker tickets.

Issues link to a ticket through a key in their body; tickets carry fix
versions with a product prefix. All results are action tables; nothing is
written to either tracker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TICKET_KEY = r"(?:Issue Number: |friendlyId: )(RGY-\d+)"
FIX_VERSION = r"(?:Fix Versions:|fixVersions:) *(?:Registry )?([^\r\n]*)"
PRODUCT_PREFIX = "Registry "
# Milestone spellings treated as the same milestone.
MILESTONE_ALIASES = [("Open-ended research tasks", "Open ended research tasks")]


def linked_issues(issues: DataFrame) -> DataFrame:
    """Open issues (not pull requests) with their ticket key and fix version."""
    body = F.col("body")
    key = F.when(body.rlike(TICKET_KEY), F.regexp_extract(body, TICKET_KEY, 1))
    fix = F.when(body.rlike(FIX_VERSION), F.regexp_extract(body, FIX_VERSION, 1))
    rows = issues.filter((F.col("state") == "open") & ~F.col("is_pull_request"))
    return rows.select("issue_number", "milestone", key.alias("ticket_key"), fix.alias("fix_version")).filter(
        F.col("ticket_key").isNotNull())


def _same_milestone(a, b):
    same = a == b
    for x, y in MILESTONE_ALIASES:
        same = same | ((a == x) & (b == y)) | ((a == y) & (b == x))
    return same


def milestone_mismatches(issues: DataFrame) -> DataFrame:
    """Linked open issues whose milestone disagrees with the body's fix version."""
    rows = linked_issues(issues)
    fix, ms = F.col("fix_version"), F.col("milestone")
    mismatch = ((fix.isNotNull() & ms.isNull()) | (fix.isNotNull() & ms.isNotNull() & ~_same_milestone(fix, ms))
                | (fix.isNull() & ms.isNotNull()))
    return rows.filter(mismatch).select("issue_number", "ticket_key", "fix_version", "milestone")


def reconcile_milestones(mismatches: DataFrame, tickets: DataFrame, issues: DataFrame) -> DataFrame:
    """Action per mismatched issue: set the ticket's fix version, set the issue's
    milestone (when that milestone exists), or leave it to a person."""
    known = issues.filter(F.col("milestone").isNotNull()).select(F.col("milestone").alias("_known")).distinct()
    rows = mismatches.join(tickets.select("ticket_key", "fix_versions"), "ticket_key", "inner")
    stripped = F.regexp_replace(F.get(F.col("fix_versions"), 0), "^" + PRODUCT_PREFIX, "")
    rows = rows.withColumn("_stripped", F.when(F.size("fix_versions") == 1, stripped))
    rows = rows.join(known, F.col("_stripped") == F.col("_known"), "left")
    set_fix = (F.size("fix_versions") == 0) & F.col("milestone").isNotNull()
    set_ms = (F.size("fix_versions") == 1) & F.col("milestone").isNull() & F.col("_known").isNotNull()
    action = F.when(set_fix, F.lit("set_fix_version")).when(set_ms, F.lit("set_milestone")).otherwise(F.lit("manual"))
    value = F.when(set_fix, F.concat(F.lit(PRODUCT_PREFIX), F.col("milestone"))).when(set_ms, F.col("_stripped"))
    return rows.select("issue_number", "ticket_key", action.alias("action"), value.alias("value"))


def open_but_done(issues: DataFrame, tickets: DataFrame) -> DataFrame:
    """Done tickets still linked from open issues, newest first."""
    links = linked_issues(issues).groupBy("ticket_key").agg(F.count(F.lit(1)).alias("open_issues"))
    done = tickets.filter(F.col("status") == "Done").select("ticket_key", "created")
    return done.join(links, "ticket_key", "inner").select("ticket_key", "created", "open_issues").orderBy(
        F.col("created").desc(), F.col("ticket_key").asc())
