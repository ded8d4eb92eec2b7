"""ledgerline: revenue and customer analytics on Spark.

The package turns landed payment-processor and CRM API responses into raw
tables, cleans and deduplicates them, maintains a revenue fact table and a
customer history, and computes the dashboard and data-quality reports, all as
Spark DataFrame jobs.

Layout:

- ``functions``  column expressions (trimming, timestamp parsing, keys, channel codes)
- ``sources``    landed API pages, source specs and raw table readers
- ``operators``  DataFrame -> DataFrame building blocks (staging, marts, history,
                 metrics, quality checks, table writes)
- ``plans``      composed jobs over a data folder, one function per report or job
- ``streaming``  Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
