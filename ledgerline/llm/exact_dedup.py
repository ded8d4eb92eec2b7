"""Groups of documents with the same text, by a 128-bit content hash and a comparison of bytes.

Texts are compared without their white space.  A small table holds each row's
hash, length and id; the groups and the row that stays in each are found from
it.  The texts of rows that share a hash are then compared byte by byte.  Hashes
that different texts share, if there are any, are grouped again by the text itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import saved

WHITE_SPACE = " \t\n\v\f\r"
LARGE_GROUPS = 1000


def without_white_space(text: Column | str) -> Column:
    """A text column without ASCII white space; NULL counts as empty."""
    out = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    for character in WHITE_SPACE:
        out = F.replace(out, F.lit(character), F.lit(""))
    return out


def hash_128(text: Column) -> Column:
    """A 128-bit hash of a text column, as 16 bytes."""
    return F.unhex(F.md5(text))


def duplicate_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = (),
                     content_hash: Callable[[Column], Column] = hash_128) -> DataFrame:
    """Rows (id, keep_id, group_size, kept, row), one for each row of ``df``.

    Texts are equal if they are identical without white space; NULL is equal to
    the empty text.  Of each group the row with the longest original text stays,
    of several the one with the smallest id, a NULL id last.  Rows that repeat
    an id and a text count one by one, and one of them stays.  ``row`` is a
    struct of the columns named in ``carry``, NULL without any.  An empty table gives no rows.
    """
    text = without_white_space(text_col)

    def slim(rows: DataFrame, key: Column) -> DataFrame:
        return saved(rows.select(
            F.col(id_col).alias("id"), F.coalesce(F.length(text_col), F.lit(0)).alias("length"), key.alias("key"),
            (F.struct(*carry) if carry else F.lit(None).cast("int")).alias("row"),
            F.monotonically_increasing_id().alias("number")), "exact-dedup")

    rows = slim(df, content_hash(text))
    shared = saved(rows.groupBy("key").count().where("count > 1").select("key"), "exact-dedup")
    texts = df.select(content_hash(text).alias("key"), text.alias("text")).join(shared, "key", "left_semi")
    mixed = saved(texts.groupBy("key", "text").count().groupBy("key").count().where("count > 1").select("key"),
                  "exact-dedup")
    if mixed.isEmpty():
        return _with_groups(rows)
    again = df.withColumn("__key", content_hash(text)).join(
        mixed.withColumnRenamed("key", "__key"), "__key", "left_semi")
    return _with_groups(rows.join(mixed, "key", "left_anti")).unionByName(_with_groups(slim(again, text)))


def _with_groups(rows: DataFrame) -> DataFrame:
    """Mark the row that stays among the rows of each key.

    Keys are aggregated before they are shuffled.  Of the groups joined back to
    the rows, those with more than a thousandth of all rows, of which there are
    fewer than a thousand, are broadcast, so their rows stay where they are.
    """
    best = F.min(F.struct((-F.col("length")).alias("length"), F.col("id").isNull().alias("nameless"), "id", "number"))
    groups = saved(rows.groupBy("key").agg(best.alias("best"), F.count("*").alias("size")).where("size > 1")
                   .select("key", F.col("best.id").alias("best_id"), F.col("best.number").alias("best_number"), "size"),
                   "exact-dedup")
    large = F.col("size") > rows.count() / LARGE_GROUPS
    many = F.broadcast(groups.where(large))
    others = rows.join(many.select("key"), "key", "left_anti").join(groups.where(~large), "key", "left")
    alone = F.col("size").isNull()
    return rows.join(many, "key").unionByName(others).select(
        "id", F.when(alone, F.col("id")).otherwise(F.col("best_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1).cast("bigint")).alias("group_size"),
        (alone | (F.col("number") == F.col("best_number"))).alias("kept"), "row")


def distinct_documents(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``df`` that stay, with all their columns."""
    return duplicate_groups(df, id_col, text_col, carry=df.columns).where("kept").select("row.*")
