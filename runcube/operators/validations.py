"""Validation pass rates per scope and validator, with subtotals.

Groups are ``scope x tool x (platform | ALL) x (tool version | ALL)``; the
latest validation of a group is found with one ``max(struct(date, platform,
execution_id, ...))`` inside the same aggregation, in place of a global rank
and two self-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runcube.operators.executions import latest_per_key, leaf_zip, scope_columns, usable_submissions
from runcube.schemas import SCOPE_ENTRY, SCOPE_VERSION

ALL = "ALL"
VALIDATION_FIELDS = ["date_executed", "validator_tool", "validator_tool_version", "is_valid", "error_message"]
# Validation fields the rates read; the free-form properties are left unread.
VALIDATION_LEAVES = {name: name for name in ["execution_id", *VALIDATION_FIELDS]}


def flatten_validations(subs: DataFrame) -> DataFrame:
    """One row per validation element of usable submissions; elements whose
    tool version is ``ALL`` or whose tool is null are dropped."""
    rows = usable_submissions(subs).select(
        *SCOPE_VERSION, "platform", "file_time", "file_path", "submission_id",
        F.posexplode(leaf_zip("validation_executions", VALIDATION_LEAVES)).alias("pos", "v"))
    rows = rows.filter(F.col("v.validator_tool").isNotNull() & (
        F.col("v.validator_tool_version").isNull() | (F.col("v.validator_tool_version") != ALL)))
    return rows.select(*SCOPE_VERSION, "platform", "file_time", "file_path", "submission_id", "pos",
                       F.col("v.execution_id").alias("execution_id"),
                       *[F.col("v." + c).alias(c) for c in VALIDATION_FIELDS])


def validation_set(subs: DataFrame, grain: str = "version") -> DataFrame:
    """Latest copy of each validation per scope, platform and execution id."""
    scope = scope_columns(grain)
    key = [*scope, "platform", "execution_id"]
    payload = [c for c in SCOPE_VERSION if c not in scope] + VALIDATION_FIELDS
    return latest_per_key(flatten_validations(subs), key, payload)


RATE_COLUMNS = ["validator_tool", "platform", "validator_tool_version", "is_subtotal_platform",
                "is_subtotal_version", "runs", "passing_rate", "latest_date", "latest_tool_version",
                "latest_is_valid", "latest_error"]


def validation_rates(validations: DataFrame, scope: list[str]) -> DataFrame:
    """Runs, passing rate and latest result per group (null validity is not passing)."""
    dims = ["platform", "validator_tool_version"]
    base = [*scope, "validator_tool"]
    sets = [[*base, *dims], [*base, dims[0]], [*base, dims[1]], base]
    latest = F.max(F.struct("date_executed", "platform", "execution_id", "validator_tool_version",
                            "is_valid", "error_message")).alias("l")
    out = validations.groupingSets(sets, *base, *dims).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.coalesce(F.col("is_valid"), F.lit(False))).alias("passed"),
        latest, F.grouping("platform").alias("gp"), F.grouping("validator_tool_version").alias("gv"))
    return out.select(
        *base,
        F.when(F.col("gp") == 1, F.lit(ALL)).otherwise(F.col("platform")).alias("platform"),
        F.when(F.col("gv") == 1, F.lit(ALL)).otherwise(F.col("validator_tool_version")).alias("validator_tool_version"),
        (F.col("gp") == 1).alias("is_subtotal_platform"),
        (F.col("gv") == 1).alias("is_subtotal_version"),
        "runs",
        (F.lit(100.0) * F.col("passed") / F.col("runs")).alias("passing_rate"),
        F.col("l.date_executed").alias("latest_date"),
        F.col("l.validator_tool_version").alias("latest_tool_version"),
        F.col("l.is_valid").alias("latest_is_valid"),
        F.col("l.error_message").alias("latest_error"),
    )


def validator_summary(rates: DataFrame, scope: list[str]) -> DataFrame:
    """Per scope, platform label and tool: totals, most recent tool version and
    one element per tool version (sorted by name, null first)."""
    key = [*scope, "platform", "validator_tool"]
    version_entry = F.struct(
        F.col("validator_tool_version").alias("name"), "runs", "passing_rate",
        F.col("latest_is_valid").alias("is_valid"), F.col("latest_date").alias("date_executed"),
        F.col("latest_error").alias("error_message"))
    sub = F.col("is_subtotal_version")
    out = rates.groupBy(*key).agg(
        F.max(F.when(sub, F.col("runs"))).alias("runs"),
        F.max(F.when(sub, F.col("passing_rate"))).alias("passing_rate"),
        F.max(F.when(sub, F.col("latest_tool_version"))).alias("most_recent_version"),
        F.collect_list(F.when(~sub, version_entry)).alias("versions"),
    )
    return out.withColumn("versions", F.array_sort("versions"))


def rates_for(subs: DataFrame, grain: str) -> DataFrame:
    scope = SCOPE_VERSION if grain == "version" else SCOPE_ENTRY
    return validation_rates(validation_set(subs, grain), list(scope))
