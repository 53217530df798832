"""The lake without superseded copies, every published metric left as it was.

Each run, task set and validation that survives deduplication within its version
stays whole, in a submission with its file's time and path, and keeps its
position there. So it still wins and loses against the same copies, of newer
submissions and of other versions of its entry too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runcube.operators.executions import usable_submissions
from runcube.schemas import SCOPE_VERSION, SUBMISSIONS

LISTS = {"run_executions": "runs", "task_executions": "task_sets", "validation_executions": "validations"}
FILE = [f.name for f in SUBMISSIONS if f.name not in LISTS]
GROUP = [*SCOPE_VERSION, "platform"]


def _counts(name: str, element: Column) -> Column:
    """Whether metrics use an element of a list at all."""
    if name == "run_executions":
        return F.coalesce(element["execution_status"] != "ALL", F.lit(True))
    if name == "validation_executions":
        return element["validator_tool"].isNotNull() & F.coalesce(element["validator_tool_version"] != "ALL", F.lit(True))
    return F.lit(True)


def compact_submissions(subs: DataFrame) -> DataFrame:
    """Submissions with the latest copy of each element only, and ``<list>_positions``, where these were in their files.

    A compacted lake can be compacted again with newer submissions; those
    without positions of their own have them by order.
    """
    usable, kept = usable_submissions(subs), None
    for name in LISTS:
        own = F.col(f"{name}_positions") if f"{name}_positions" in subs.columns else F.lit(None).cast("array<int>")
        elements = usable.select(*FILE, own.alias("own"), F.posexplode(name).alias("place", "element")).filter(
            _counts(name, F.col("element")))
        order = F.struct("file_time", "file_path", F.coalesce(F.get("own", F.col("place")), "place").alias("pos"),
                         *[c for c in FILE if c not in (*GROUP, "file_time", "file_path")], "element")
        latest = elements.groupBy(*GROUP, F.col("element.execution_id").alias("execution_id")).agg(F.max(order).alias("k"))
        rows = latest.select(*GROUP, "k.*").select(*FILE, F.struct("pos", "element").alias(name))
        kept = rows if kept is None else kept.unionByName(rows, allowMissingColumns=True)
    whole = kept.groupBy(*FILE).agg(*[F.sort_array(F.collect_list(name)).alias(name) for name in LISTS])
    return whole.select(*FILE, *[F.col(f"{name}.element").alias(name) for name in LISTS],
                        *[F.col(f"{name}.pos").alias(f"{name}_positions") for name in LISTS])


def compaction_report(subs: DataFrame, compacted: DataFrame) -> DataFrame:
    """Per version and platform: submissions, elements kept of each list, and all others, which were removed."""
    def sizes(df: DataFrame) -> list[Column]:
        return [F.sum(F.coalesce(F.size(f"{name}.execution_id"), F.lit(0))).cast("bigint").alias(short)
                for name, short in LISTS.items()]

    before = usable_submissions(subs).groupBy(*GROUP).agg(F.count("*").alias("submissions"), *sizes(subs))
    before = before.select(*GROUP, "submissions", sum(F.col(c) for c in LISTS.values()).alias("elements"))
    joined = before.join(compacted.groupBy(*GROUP).agg(*sizes(compacted)), GROUP, "left").fillna(0, list(LISTS.values()))
    return joined.select(*GROUP, "submissions", *LISTS.values(),
                         (F.col("elements") - sum(F.col(c) for c in LISTS.values())).alias("removed"))
