"""Fixed schemas of the stored tables and of the on-disk submission JSON.

Nothing is ever inferred: type inference merges versions such as ``1.1`` and
``1.10`` and silently reads nulls for mis-cased field names.
"""

from __future__ import annotations

from pyspark.sql import types as T

SCOPE_VERSION = ["entity", "registry", "org", "name", "version"]
SCOPE_ENTRY = ["entity", "registry", "org", "name"]

COST = T.StructType([
    T.StructField("value", T.DoubleType()),
    T.StructField("currency", T.StringType()),
])

RUN = T.StructType([
    T.StructField("execution_id", T.StringType()),
    T.StructField("date_executed", T.StringType()),
    T.StructField("execution_status", T.StringType()),
    T.StructField("execution_time", T.StringType()),
    T.StructField("execution_time_seconds", T.IntegerType()),
    T.StructField("memory_requirements_gb", T.DoubleType()),
    T.StructField("cpu_requirements", T.IntegerType()),
    T.StructField("cost", COST),
    T.StructField("region", T.StringType()),
    T.StructField("additional_properties", T.StringType()),
])

TASK_SET = T.StructType([
    T.StructField("execution_id", T.StringType()),
    T.StructField("tasks", T.ArrayType(RUN)),
])

VALIDATION = T.StructType([
    T.StructField("execution_id", T.StringType()),
    T.StructField("date_executed", T.StringType()),
    T.StructField("validator_tool", T.StringType()),
    T.StructField("validator_tool_version", T.StringType()),
    T.StructField("is_valid", T.BooleanType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("additional_properties", T.StringType()),
])

SUBMISSIONS = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("entity", T.StringType()),
    T.StructField("registry", T.StringType()),
    T.StructField("org", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("file_time", T.TimestampType()),
    T.StructField("file_size", T.LongType()),
    T.StructField("owner", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("run_executions", T.ArrayType(RUN)),
    T.StructField("task_executions", T.ArrayType(TASK_SET)),
    T.StructField("validation_executions", T.ArrayType(VALIDATION)),
])

# On-disk submission files use camelCase names; additional properties are a
# JSON object there, read back as raw JSON text.
JSON_RUN = T.StructType([
    T.StructField("executionId", T.StringType()),
    T.StructField("dateExecuted", T.StringType()),
    T.StructField("executionStatus", T.StringType()),
    T.StructField("executionTime", T.StringType()),
    T.StructField("executionTimeSeconds", T.IntegerType()),
    T.StructField("memoryRequirementsGB", T.DoubleType()),
    T.StructField("cpuRequirements", T.IntegerType()),
    T.StructField("cost", COST),
    T.StructField("region", T.StringType()),
    T.StructField("additionalProperties", T.StringType()),
])

JSON_VALIDATION = T.StructType([
    T.StructField("executionId", T.StringType()),
    T.StructField("dateExecuted", T.StringType()),
    T.StructField("validatorTool", T.StringType()),
    T.StructField("validatorToolVersion", T.StringType()),
    T.StructField("isValid", T.BooleanType()),
    T.StructField("errorMessage", T.StringType()),
    T.StructField("additionalProperties", T.StringType()),
])

JSON_SUBMISSION = T.StructType([
    T.StructField("runExecutions", T.ArrayType(JSON_RUN)),
    T.StructField("taskExecutions", T.ArrayType(T.StructType([
        T.StructField("executionId", T.StringType()),
        T.StructField("taskExecutions", T.ArrayType(JSON_RUN)),
    ]))),
    T.StructField("validationExecutions", T.ArrayType(JSON_VALIDATION)),
])

# Archived webhook deliveries, one per file.
DELIVERIES = T.StructType([
    T.StructField("object_key", T.StringType()), T.StructField("day", T.StringType()),
    T.StructField("hour", T.StringType()), T.StructField("delivery_id", T.StringType()),
    T.StructField("content", T.StringType()), T.StructField("last_modified", T.TimestampType())])
