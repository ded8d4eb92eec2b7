"""Writes to Parquet folders: appends, batches of a stream, partitioned layouts, and merges as plans.

Tables that are changed after they were written are in ``live_tables``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from ledgerline.session import new_run_dir

# Size of the broadcast summary of a set of keys, in words of 64 bits.
SUMMARY_WORDS = 1 << 20


class DuplicateKeyError(ValueError):
    """A merge batch holds a key more than once."""


def append_partitioned(df: DataFrame, path: str, partition_col: str = "_partition_date",
                       replace: bool = False) -> int:
    """Append ``df`` to a folder partitioned by ``partition_col``; return rows written.

    The count is observed during the write, so the batch is read once.  An
    empty batch writes no data files and returns 0.  With ``replace`` the
    partitions present in ``df`` are overwritten instead (a replayed write
    then lands its rows once).
    """
    obs = Observation("append")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.partitionBy(partition_col)
    if replace:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(path)
    return int(obs.get.get("rows", 0) or 0)


def read_folder(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None when nothing was written there yet."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        df = reader.parquet(path)
        df.schema  # resolves the file listing
        return df
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def raw_table(spark: SparkSession, base: DataFrame | None, appended_path: str,
              schema: T.StructType) -> DataFrame:
    """A raw table: loaded history (``base``) plus the partitions appended under ``appended_path``."""
    appended = read_folder(spark, appended_path, schema)
    if appended is not None:
        appended = appended.select(*schema.fieldNames())
    if base is None:
        return appended if appended is not None else spark.createDataFrame([], schema)
    return base if appended is None else base.unionByName(appended)


def _by_summary(rows: DataFrame, key: str, keys: DataFrame, how: str) -> DataFrame:
    """``rows`` joined to a summary of ``keys``: one bit per hash value of ``key``, set where a key has it."""
    place = F.pmod(F.xxhash64(F.col(key)), F.lit(64 * SUMMARY_WORDS))
    summary = (keys.select(place.alias("__place")).groupBy(F.shiftright("__place", 6).alias("__word"))
               .agg(F.expr("bit_or(shiftleft(1L, cast(__place % 64 as int)))").alias("__bits")))
    found = (F.shiftright(place, 6) == F.col("__word")) & (F.getbit("__bits", (place % 64).cast("int")) == 1)
    return rows.join(F.broadcast(summary), found, how)


def possibly_among(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """All ``rows`` whose ``key`` occurs in ``keys``, and a few others, without a shuffle of ``rows``.

    Either all rows of a key are kept or none.  NULL counts as a key.
    """
    return _by_summary(rows, key, keys, "left_semi")


def among(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` occurs in ``keys``; NULL counts as a key.

    Most other rows are dropped before the join, so the shuffle follows the
    keys and not the table.  ``keys`` is read twice.
    """
    wanted = keys.select(F.col(key).alias("__key"))
    return possibly_among(rows, key, keys).join(wanted, F.col(key).eqNullSafe(F.col("__key")), "left_semi")


def surely_not_among(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The ``rows`` that ``possibly_among`` leaves out; they stay in the tasks that read them."""
    return _by_summary(rows, key, keys, "left_anti")


def mistaken_for(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The few rows of ``possibly_among`` whose ``key`` does not occur in ``keys``."""
    unwanted = keys.select(F.col(key).alias("__key"))
    return possibly_among(rows, key, keys).join(unwanted, F.col(key).eqNullSafe(F.col("__key")), "left_anti")


def not_among(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` does not occur in ``keys``; the counterpart of ``among``."""
    return surely_not_among(rows, key, keys).unionByName(mistaken_for(rows, key, keys))


def reject_duplicate_keys(batch: DataFrame, key: str) -> None:
    """Raise ``DuplicateKeyError`` when a key occurs twice in ``batch``.

    Keys are compared only if two of their hash values, which are shorter, are equal.
    """
    hashes = batch.groupBy(F.xxhash64(F.col(key)).alias("hash")).agg(F.count(F.lit(1)).alias("n"))
    if hashes.where(F.col("n") > 1).isEmpty():
        return
    dup = batch.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"merge batch repeats {key} {dup[0][key]!r}")


def merge_by_key(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Upsert: target rows whose key is absent from the batch, plus every batch row.

    Rejects a batch holding a key twice.  Nothing is deleted; merging the same
    batch again gives the same rows.
    """
    batch = stored_once(batch)
    reject_duplicate_keys(batch, key)
    kept = not_among(target, key, batch)
    return kept.unionByName(batch.select(*target.columns) if set(batch.columns) == set(target.columns)
                            else batch, allowMissingColumns=True)


def align_to(old: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``old`` onto ``schema``: missing columns become typed NULLs,
    dropped columns go, and changed types are cast."""
    present = set(old.columns)
    return old.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint, so its inputs may be overwritten."""
    return df.checkpoint(eager=True)


def stored_once(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as compressed columns in a folder of its own, for rows that are read several times."""
    path = new_run_dir(df.sparkSession, "stored-once")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_col: str,
                      cluster_by: Sequence[str] = (), mode: str = "overwrite",
                      dynamic: bool = False, placed: DataFrame | None = None,
                      derived: Mapping[str, Column] | None = None) -> None:
    """Write one folder per ``partition_col`` value, rows sorted by ``cluster_by`` inside.

    The rebalance hint clusters rows by the partition value, and adaptive
    execution splits a large value (a busy day) into several advisory-size
    tasks and merges small ones, so each folder gets a few well-sized files.
    Rows are sorted within tasks so Parquet min/max statistics skip row groups
    on ``cluster_by`` predicates.  ``placed`` rows, read from such folders, are
    written too, by the tasks that read them.  ``derived`` columns follow from
    others and are made again after the shuffle instead of moving through it.
    """
    derived = {name: column for name, column in (derived or {}).items() if name in df.columns}
    rows = df.drop(*derived).hint("rebalance", partition_col).withColumns(derived).select(*df.columns)
    if placed is not None:
        rows = rows.unionByName(placed)
    writer = (rows.sortWithinPartitions(partition_col, *cluster_by)
              .write.mode(mode).option("compression", "zstd").partitionBy(partition_col))
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def in_values(col: str, values: Sequence) -> Column:
    """Whether a column has one of ``values``, which may include None."""
    cond = F.col(col).isin([v for v in values if v is not None])
    return cond | F.col(col).isNull() if None in values else cond


def key_bucket(key: str, buckets: int):
    """Stable hash bucket of a key column (NULL keys share one bucket)."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def write_batch(df: DataFrame, path: str, batch_id: int, column: str = "_batch_id",
                key: str | None = None, buckets: int = 0) -> None:
    """Write one micro-batch's rows as partition ``column=batch_id`` of ``path``.

    With ``key`` and ``buckets`` the rows are also partitioned by a hash bucket
    of the key (``_bucket=b/_batch_id=n``), so readers of a few keys list only
    their buckets.  Replaying the batch overwrites the same partitions, so the
    rows land once.
    """
    out = df.withColumn(column, F.lit(batch_id).cast("long"))
    parts = [column]
    if key is not None and buckets:
        out = out.withColumn("_bucket", key_bucket(key, buckets))
        parts = ["_bucket", column]
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy(*parts).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: T.StructType, column: str = "_batch_id",
                 buckets: list | None = None, without: int | None = None) -> DataFrame:
    """Micro-batch rows written by ``write_batch``, without the batch columns.

    ``buckets`` restricts the read to those key buckets (partition pruning);
    the batch ``without`` is left out.
    """
    fields = list(schema.fields)
    if buckets is not None:
        fields.append(T.StructField("_bucket", T.IntegerType()))
    full = T.StructType(fields + [T.StructField(column, T.LongType())])
    df = read_folder(spark, path, full)
    if df is None:
        return spark.createDataFrame([], schema)
    if buckets is not None:
        df = df.where(F.col("_bucket").isin(list(buckets))).drop("_bucket")
    if without is not None:
        df = df.where(F.col(column) != without)
    return df.drop(column)
