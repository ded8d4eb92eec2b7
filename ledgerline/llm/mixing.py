"""Mixing sources to target weights, by whole documents in a random order.

Every source's documents get hash-random keys and are taken in key order until
the source's budget of words is reached.  A budget above the source's size
takes whole passes first and cuts the last one.  Positions come from prefix
sums in two steps: totals of key ranges per source, then the rows of each range,
so the largest source is spread over as many tasks as there are ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
KEY_BITS = 12


def word_count(text: Column | str) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                   max_repeats: float = 2.0) -> DataFrame:
    """Rows (source, source_size, target) from rows (source, source_size).

    Sources in the order of their names, NULL last, weigh ``weights`` in turn
    and share ``share`` times all words.  No target exceeds ``max_repeats``
    times its source; what is above goes to the other sources by weight until
    none is above.  That settles at one level of words per weight: sources are
    full in the order of their limit per weight for as long as the level that
    is left for the rest stays above.
    """
    weigh = F.element_at(F.array(*map(F.lit, weights)),
                         (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
                         % len(weights) + 1).cast("double")
    limit = F.lit(float(max_repeats)) * F.col("source_size")
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.lit(float(share)) * F.sum("source_size").over(everything)
              - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / F.sum("weight").over(onward))
    full = F.col("limit") <= F.col("level") * F.col("weight")
    open_level = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return (sizes.withColumn("weight", weigh).withColumn("limit", limit).withColumn("level", level)
            .withColumn("full", full)
            .select("source", "source_size",
                    F.when(F.col("full"), F.col("limit")).otherwise(open_level * F.col("weight")).alias("target")))


def mix_sources(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, max_repeats: float = 2.0,
                seed: int = 7) -> DataFrame:
    """``df`` with the columns mix_size, mix_source_size, mix_target, mix_copies and mix_taken.

    ``mix_copies`` says how often the mix takes the document and ``mix_taken``
    how many words that gives.  Documents are taken whole: the last pass stops
    at the document whose middle passes the budget, so a source misses its
    target by half a document at most.  The choice depends on id, text and
    ``seed`` alone, and reruns agree.  Rows equal in id and text may change
    places.  NULL texts count no words and are taken with their neighbours;
    rows of a source without words are not taken.  An empty table gives none.
    """
    keyed = (df.withColumn("mix_size", word_count(text_col))
             .withColumn("mix_key", F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)))
             .withColumn("mix_range", F.shiftrightunsigned("mix_key", 64 - KEY_BITS))
             .withColumn("mix_source", F.col(source_col)))
    ranges = keyed.groupBy("mix_source", "mix_range").agg(F.sum("mix_size").alias("words"))
    targets = source_targets(ranges.groupBy(F.col("mix_source").alias("source"))
                             .agg(F.sum("words").alias("source_size")), weights, share, max_repeats)
    earlier = (Window.partitionBy("mix_source").orderBy("mix_range")
               .rowsBetween(Window.unboundedPreceding, -1))
    ranges = (ranges.withColumn("mix_before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
              .join(targets, F.col("mix_source").eqNullSafe(F.col("source")))
              .select(F.col("mix_source").alias("range_source"), F.col("mix_range").alias("range_no"), "mix_before",
                      F.col("source_size").alias("mix_source_size"), F.col("target").alias("mix_target")))
    placed = keyed.join(ranges, F.col("mix_source").eqNullSafe(F.col("range_source"))
                        & (F.col("mix_range") == F.col("range_no")))
    upto = (Window.partitionBy("mix_source", "mix_range").orderBy("mix_key", "mix_size")
            .rowsBetween(Window.unboundedPreceding, 0))
    middle = F.col("mix_before") + F.sum("mix_size").over(upto) - F.col("mix_size") / 2
    passes = F.floor(F.col("mix_target") / F.nullif("mix_source_size", F.lit(0)))
    rest = F.col("mix_target") - passes * F.col("mix_source_size")
    copies = F.when(F.col("mix_source_size") > 0, passes + (middle < rest).cast("bigint")).otherwise(F.lit(0))
    return (placed.withColumn("mix_copies", copies.cast("bigint"))
            .withColumn("mix_taken", F.col("mix_copies") * F.col("mix_size"))
            .select(*df.columns, "mix_size", "mix_source_size", "mix_target", "mix_copies", "mix_taken"))


def mixed_documents(df: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``df``, each as often as it is taken."""
    mixed = mix_sources(df, **options).where("mix_copies > 0")
    return (mixed.withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies"))))
            .select(*df.columns))
