"""Customer history: type-2 versions, hard deletes and history-based reports.

Rows are sequenced by windows per customer and day, with carries between days,
so no task holds all rows of a customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import surrogate_key
from ledgerline.operators import sequence
from ledgerline.operators.dedup import greatest_first, latest_per_key
from ledgerline.operators.marts import DIMENSION_COLUMNS, with_attribute_hash
from ledgerline.operators.staging import CONTACT_COLUMNS, CONTACT_ORDER, _tie_break, clean_contacts

# Columns a version takes from its last row.
VERSION_VALUES = ("email", "first_name", "last_name", "company", "lifecycle_stage", "lead_status",
                  "acquisition_channel", "country", "city", "owner_id", "attributes_hash",
                  "created_at")

_T = "__t"
_DAY = "__day"


def _contact_rank_struct() -> Column:
    """A struct whose maximum is the contact row that staging keeps: newest
    update (NULL lowest), latest load, then greatest remaining values."""
    fields = _tie_break("customer_id", CONTACT_ORDER, CONTACT_COLUMNS)
    return F.struct(*[F.col(c) for c in fields])


def scd2_history(cleaned: DataFrame, built_at) -> DataFrame:
    """Type-2 history from cleaned contact rows (all loads).

    Rows are placed at ``t = coalesce(updated_at, created_at)`` (rows without a
    time are dropped) and one row is kept per (customer, t) by the staging tie
    rule.  A version starts at each change of the tracked-attribute hash;
    ``valid_to`` is the next version's start, and the open version is current.
    A -> B -> A gives three versions.

    Rows are sequenced per (customer, day of t) with carries between days
    (``operators.sequence``), so a customer with very many rows is spread over
    many tasks.
    """
    rows = with_attribute_hash(
        cleaned.withColumn(_T, F.coalesce("updated_at", "created_at")).where(F.col(_T).isNotNull()))
    versions = _versions_by_day(rows)
    return (versions
            .withColumns({
                "customer_surrogate_key": surrogate_key(
                    "customer_id", "attributes_hash", F.col("valid_from").cast("string")),
                "is_current": F.col("valid_to").isNull(),
                "built_at": F.lit(built_at).cast("timestamp"),
            })
            .select(*DIMENSION_COLUMNS))


def _tie_order():
    return greatest_first(_tie_break("customer_id", CONTACT_ORDER, CONTACT_COLUMNS))


def _versions_by_day(rows: DataFrame) -> DataFrame:
    """Versions sequenced per (customer, day) with carries between days."""
    rows = rows.withColumn(_DAY, F.to_date(_T))
    w = Window.partitionBy("customer_id", _DAY).orderBy(F.col(_T).asc(), *_tie_order())
    # Rows of one instant share a day; the best of them comes first.
    kept = (rows.withColumn("__prev_t", F.lag(_T).over(w))
            .where(~F.col("__prev_t").eqNullSafe(F.col(_T))).drop("__prev_t"))
    with_prev = sequence.previous_value(kept, "customer_id", _T, _DAY, "attributes_hash", "__prev_hash")
    starts = with_prev.withColumn(
        "__start", F.col("__prev_hash").isNull() | (F.col("__prev_hash") != F.col("attributes_hash")))
    placed = sequence.last_marked(starts, "customer_id", _T, _DAY, "__start", _T, "valid_from")
    versions = (placed.groupBy("customer_id", "valid_from")
                .agg(F.max_by(F.struct(*VERSION_VALUES), F.col(_T)).alias("__last"))
                .withColumn(_DAY, F.to_date("valid_from")))
    closed = sequence.next_value(versions, "customer_id", "valid_from", _DAY, "valid_from", "valid_to")
    return closed.select("customer_id", "valid_from", "valid_to", "__last.*")


def close_missing(history: DataFrame, snapshot_ids: DataFrame, closed_at) -> DataFrame:
    """Close the open row of every customer absent from a full snapshot.

    ``snapshot_ids`` holds the customer_id column of the newest full snapshot.
    Other rows are unchanged.
    """
    present = snapshot_ids.select("customer_id").distinct().withColumn("__present", F.lit(True))
    joined = history.join(present, "customer_id", "left")
    close = F.col("is_current") & F.col("__present").isNull()
    return joined.withColumns({
        "valid_to": F.when(close, F.lit(closed_at).cast("timestamp")).otherwise(F.col("valid_to")),
        "is_current": F.when(close, F.lit(False)).otherwise(F.col("is_current")),
    }).select(*DIMENSION_COLUMNS)


def stage_transitions(history: DataFrame) -> DataFrame:
    """Moves between consecutive versions whose lifecycle stage differs (NULL is a stage).

    Like ``scd2_history``, versions are sequenced per day with carries.
    """
    by_day = history.select("customer_id", "valid_from", "lifecycle_stage", F.to_date("valid_from").alias(_DAY),
                            F.lit(True).alias("__has"))
    with_prev = sequence.previous_value(by_day, "customer_id", "valid_from", _DAY, "lifecycle_stage", "from_stage")
    with_prev = sequence.previous_value(with_prev, "customer_id", "valid_from", _DAY, "__has", "__has_prev")
    pairs = with_prev.where(F.col("__has_prev").isNotNull()
                            & ~F.col("from_stage").eqNullSafe(F.col("lifecycle_stage")))
    return (pairs.groupBy("from_stage", F.col("lifecycle_stage").alias("to_stage"))
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.count_distinct("customer_id").alias("customers")))


def days_to_customer(history: DataFrame) -> DataFrame:
    """Whole days (floored) from creation to the first version in stage customer."""
    first = (history.where(F.col("lifecycle_stage") == "customer")
             .groupBy("customer_id")
             .agg(F.min("valid_from").alias("first_customer_at"),
                  F.min_by("created_at", "valid_from").alias("created_at")))
    micros = F.unix_micros("first_customer_at") - F.unix_micros("created_at")
    days = F.floor(micros.cast("decimal(20,0)") / F.lit(86_400_000_000)).cast("int")
    return first.withColumn("days_to_convert", days)


def snapshot_diff(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Classify customers of two staged snapshots as added, deleted, changed or unchanged."""
    old = with_attribute_hash(earlier).select(
        "customer_id", F.col("lifecycle_stage").alias("old_stage"), F.col("attributes_hash").alias("old_hash"))
    new = with_attribute_hash(later).select(
        "customer_id", F.col("lifecycle_stage").alias("new_stage"), F.col("attributes_hash").alias("new_hash"))
    both = old.withColumn("__old", F.lit(True)).join(new.withColumn("__new", F.lit(True)),
                                                     "customer_id", "full")
    change = (F.when(F.col("__old").isNull(), "added")
              .when(F.col("__new").isNull(), "deleted")
              .when(F.col("old_hash") != F.col("new_hash"), "changed")
              .otherwise("unchanged"))
    return both.select("customer_id", change.alias("change"), "old_stage", "new_stage")


def email_duplicates(staged: DataFrame) -> DataFrame:
    """Normalised emails held by two or more distinct customers, with their ids."""
    return (staged.where(F.col("email").isNotNull())
            .groupBy("email")
            .agg(F.count_distinct("customer_id").alias("customers"),
                 F.array_sort(F.collect_set("customer_id")).alias("customer_ids"))
            .where(F.col("customers") >= 2))


def dimension_over_runs(cleaned: DataFrame, first_run, last_run, build_hour: int = 6) -> DataFrame:
    """The never-closed dimension after one daily run per date in [first_run, last_run].

    Run ``d`` writes one version row per customer from the contact rows loaded
    up to ``d`` and merges them by surrogate key.  A customer's staged row only
    changes on dates when rows for it were loaded, so the runs are evaluated
    together: a running maximum over each customer's load dates gives the row
    each run would stage, the span of runs that stage it, and the last run
    producing each key, whose values survive the merges.  This reads the raw
    rows once instead of once per run.
    """
    first = F.lit(first_run).cast("date")
    last = F.lit(last_run).cast("date")
    rows = cleaned.where(F.col("_partition_date") <= last)
    per_day = rows.groupBy("customer_id", "_partition_date").agg(
        F.max(_contact_rank_struct()).alias("__best_today"))
    w = Window.partitionBy("customer_id").orderBy("_partition_date")
    running = per_day.select(
        "customer_id", "_partition_date",
        F.max("__best_today").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("__best"),
        F.coalesce(F.date_sub(F.lead("_partition_date").over(w), 1), last).alias("__span_end"))
    spans = running.where(F.col("__span_end") >= first)
    staged = spans.select("customer_id", "__span_end", "__best.*")
    built_at = F.timestamp_add("HOUR", F.lit(24 + build_hour), F.col("__span_end").cast("timestamp"))
    rows_out = (with_attribute_hash(staged)
                .withColumn("customer_surrogate_key", surrogate_key("customer_id", "attributes_hash"))
                .withColumns({"valid_from": F.col("updated_at"),
                              "valid_to": F.lit(None).cast("timestamp"),
                              "is_current": F.lit(True),
                              "built_at": built_at}))
    merged = latest_per_key(rows_out, ["customer_surrogate_key"], [F.col("__span_end").desc()])
    return merged.select(*DIMENSION_COLUMNS)


def contact_history(contacts: DataFrame, built_at) -> DataFrame:
    """scd2_history over raw contact rows."""
    return scd2_history(clean_contacts(contacts), built_at)


def current_contacts(contacts: DataFrame) -> DataFrame:
    """The row behind each customer's current version, without building the history."""
    rows = clean_contacts(contacts).withColumn(_T, F.coalesce("updated_at", "created_at")).where(F.col(_T).isNotNull())
    return latest_per_key(rows, ["customer_id"], [F.col(_T).desc(), *_tie_order()]).drop(_T)
