"""runcube: workflow-execution analytics on Spark.

Ingests, cleans and deduplicates run, task-set and validation records of a
workflow registry, and computes status counts, resource statistics,
percentiles, dense time series, run-time histograms and validation pass rates
per workflow version and entry, in batch or with Structured Streaming.
Companion jobs cover run-export and validation-feed ingest, test-run log
analytics, webhook delivery routing, topic enrichment with blocklist
screening, backup inventories and issue-tracker reconciliation.
"""

__version__ = "0.1.0"
