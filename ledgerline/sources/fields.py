"""The fields that landed records carry, and how they change between run dates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.tables import cut_lineage
from ledgerline.sources.pages import counted_pages, parse_pages
from ledgerline.sources.specs import SPECS, SourceSpec

DAY = ("source_name", "run_date")


def _kind(value):
    """The JSON type of a variant: array, boolean, number, object or string; NULL for JSON null."""
    name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return F.when(name != "VOID", F.when(name.isin("ARRAY", "BOOLEAN", "OBJECT", "STRING"), F.lower(name))
                  .otherwise("number"))


def field_counts(records: DataFrame) -> DataFrame:
    """Per run date and field of ``records`` (source_name, run_date, value): records, nulls and types.

    A field is the path of keys to a value, joined by dots; arrays are not
    entered.  Each pass over the stored records goes one level deeper and only
    its counts are kept, until no value is an object.
    """
    level, found = records.select(*DAY, F.lit(None).cast("string").alias("field"), "value"), None
    while True:
        inner = level.select(*DAY, F.col("field").alias("outer"),
                             F.explode(F.try_variant_get("value", "$", "map<string,variant>")).alias("key", "value"))
        fields = inner.select(*DAY, F.concat_ws(".", "outer", "key").alias("field"), "value",
                              _kind(F.col("value")).alias("kind"))
        counts = cut_lineage(fields.groupBy(*DAY, "field").agg(
            F.count(F.lit(1)).alias("records"), F.count_if(F.col("kind").isNull()).alias("nulls"),
            F.collect_set("kind").alias("kinds")))
        found = counts if found is None else found.unionByName(counts)
        if counts.where(F.array_contains("kinds", "object")).isEmpty():
            break
        level = fields.where("kind = 'object'")
    types = F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_list("kinds")))), ",")
    return found.groupBy(*DAY, "field").agg(F.sum("records").alias("records"), F.sum("nulls").alias("nulls"),
                                            F.nullif(types, F.lit("")).alias("types"))


def schema_changes(pages: DataFrame, specs: Mapping[str, SourceSpec] = SPECS) -> DataFrame:
    """Each run date's fields, and which were added, removed or retyped since the source's date before.

    Reads the records of counted pages; dates without records are skipped.  A
    source's first date has no changes.  Records that are not JSON objects, or
    that repeat a key, have no fields.
    """
    parsed = counted_pages(parse_pages(pages, specs))
    records = cut_lineage(parsed.select(*DAY, F.explode("records").alias("record"))
                          .select(*DAY, F.try_parse_json("record").alias("value")))
    order = Window.partitionBy("source_name").orderBy("run_date")
    dates = records.select(*DAY).distinct().withColumns(
        {"following": F.lead("run_date").over(order), "is_first": F.row_number().over(order) == 1})
    counts = field_counts(records).join(dates, list(DAY))
    state = F.struct("records", "nulls", "types", "is_first")
    nothing = F.lit(None).cast("struct<records:bigint,nulls:bigint,types:string,is_first:boolean>")
    now = counts.select(*DAY, "field", state.alias("now"), nothing.alias("before"))
    before = counts.where("following is not null").select(
        "source_name", F.col("following").alias("run_date"), "field", nothing.alias("now"), state.alias("before"))
    both = now.unionByName(before).groupBy(*DAY, "field").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    change = (F.when(F.col("now").isNull(), "removed").when(F.col("now.is_first"), None)
              .when(F.col("before").isNull(), "added").when(F.col("now.types") != F.col("before.types"), "retyped"))
    return both.select(*DAY, "field", F.coalesce("now.records", F.lit(0)).alias("records"),
                       F.coalesce("now.nulls", F.lit(0)).alias("nulls"), F.col("now.types").alias("types"),
                       change.alias("change"))


def change_alerts(changes: DataFrame) -> DataFrame:
    """One row per source and run date that lost or retyped fields, with their names."""
    def named(change):
        return F.array_sort(F.collect_set(F.when(F.col("change") == change, F.col("field"))))

    return (changes.where(F.col("change").isin("removed", "retyped")).groupBy(*DAY)
            .agg(named("removed").alias("removed"), named("retyped").alias("retyped")))
