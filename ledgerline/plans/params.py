"""Default run parameters of the jobs.

The reports describe the state after the nightly run for ``AS_OF``; the models
stamp rows with ``RUN_TS``, the time that run started.  Every job takes these
as keyword arguments, so a scheduler passes its own run date.
"""

AS_OF = "2024-09-30"
RUN_TS = "2024-10-01 06:00:00"
TRAILING_DAYS = 30

# First and last run dates of the raw loads; both hold full contact snapshots.
FIRST_RUN = "2024-07-01"
LAST_RUN = "2024-09-30"

# Landing run used by the single-day ingest jobs.
INGEST_RUN_DATE = "2024-10-03"
INGEST_RUN_TS = "2024-10-04 06:00:00"

# High-water marks of the incremental examples.
INCREMENTAL_SPLIT = "2024-08-31"
RESTATEMENT_SPLIT = "2024-09-15"
MERGE_BATCH_FROM = "2024-08-25"
