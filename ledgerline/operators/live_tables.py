"""Tables whose live folders are named by a manifest.

Every change writes new folders beside the old ones and then adds one small
file to the manifest.  Readers follow the manifest, so they see a change whole or
not at all: a job that stops halfway leaves folders that nothing names, and can
run again.  A replaced build stays readable for queries that still use it.

One writer at a time may change a table.  Folders that are no longer named are
not deleted here; remove them with the storage's own tools when no query needs
them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import tables as tbl

# Name of a partition without a value, as Parquet folders have it.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
# One row per changed partition, and one without a partition per commit.  A partition left
# without rows has no folder; ``whole`` commits replace everything before them.
MANIFEST = "commit bigint, part string, folder string, whole boolean, schema string"

# With more files than this on average, changed partitions are written in well-sized files again.
FILES_PER_PARTITION = 8


@dataclass(frozen=True)
class LiveTable:
    """The table at ``path``, in one folder per value of ``partition_col`` (a date or number), if given.

    ``derived`` columns follow from others, so they need not move when rows are dealt to folders.
    """

    spark: SparkSession
    path: str
    partition_col: str | None = None
    cluster_by: Sequence[str] = ()
    derived: Mapping[str, Column] | None = None

    def _manifest(self) -> tuple[int, T.StructType, dict[str, str]] | None:
        """The last commit, the schema, and the live folder of each partition."""
        log = tbl.read_folder(self.spark, f"{self.path}/manifest", T.StructType.fromDDL(MANIFEST))
        if log is None:
            return None
        rows = log.groupBy("part").agg(F.max("commit").alias("commit"), F.max_by("folder", "commit").alias("folder"),
                                       F.max_by("schema", "commit").alias("schema"),
                                       F.max(F.when(F.col("whole"), F.col("commit"))).alias("whole")).collect()
        last = next((r for r in rows if r.part is None), None)
        if last is None:
            return None
        live = {r.part: r.folder for r in rows if r.part is not None and r.folder and r.commit >= last.whole}
        return last.commit, T.StructType.fromJson(json.loads(last.schema)), live

    def read(self) -> DataFrame | None:
        """The published rows, or None before the first build."""
        manifest = self._manifest()
        if manifest is None:
            return None
        _, schema, live = manifest
        if not live:
            return self.spark.createDataFrame([], schema)
        folders = sorted(f"{self.path}/data/_build={folder}" + (f"/{self.partition_col}={part}" if part else "")
                         for part, folder in live.items())
        return (self.spark.read.schema(schema).option("basePath", f"{self.path}/data").parquet(*folders)
                .select(*schema.fieldNames()))

    def store(self, rows: DataFrame, placed: DataFrame | None = None) -> str:
        """Write ``rows`` as a build that no reader sees yet, and return its name.

        ``placed`` are further rows, read from this table's partitions and
        unchanged, which need no shuffle to get back into them.
        """
        build = f"b{uuid.uuid4().hex}"
        if self.partition_col:
            tbl.write_partitioned(rows, self._folder(build), self.partition_col, self.cluster_by, mode="error",
                                  placed=placed, derived=self.derived)
        else:
            rows.write.parquet(self._folder(build))
        return build

    def _folder(self, build: str) -> str:
        return f"{self.path}/data/_build={build}"

    def stored_schema(self, build: str) -> T.StructType:
        """Columns and types as the files of a build have them."""
        return self.spark.read.option("mergeSchema", True).parquet(self._folder(build)).schema

    def publish(self, build: str, schema: T.StructType, replaced: Sequence | None = None) -> None:
        """Make a stored build live, for all partitions or for those whose values are in ``replaced``.

        Replaced partitions that the build has no rows for are gone afterwards.
        """
        manifest = self._manifest()
        if self.partition_col:
            found = self.spark.read.schema(schema).parquet(self._folder(build)).select(self.partition_col).distinct()
            parts = {_part_name(r[0]) for r in found.collect()}
        else:
            parts = {""}
        gone = {_part_name(v) for v in replaced or ()} - parts
        commit, whole = (manifest[0] + 1 if manifest else 1), replaced is None
        rows = [(commit, None, None, True if whole else None, schema.json())]
        rows += [(commit, part, build, None, None) for part in sorted(parts)]
        rows += [(commit, part, None, None, None) for part in sorted(gone)]
        self.spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.path}/manifest")

    def replace(self, rows: DataFrame) -> None:
        """Publish ``rows`` as the whole table."""
        self.publish(self.store(rows), rows.schema)

    def store_changed(self, parts: Sequence, rows: DataFrame, unchanged: DataFrame) -> str:
        """Store the partitions ``parts`` anew from their ``unchanged`` rows and from ``rows``."""
        names = {f"{self.partition_col}={_part_name(v)}" for v in parts}
        files = sum(f.split("/")[-2] in names for f in self.read().inputFiles())
        if files > FILES_PER_PARTITION * len(names):
            return self.store(rows.unionByName(unchanged))
        return self.store(rows, placed=unchanged)

    def merge(self, rows: DataFrame, key: str, unique: bool = True, candidates: Sequence | None = None) -> list:
        """Replace all rows whose ``key`` occurs in ``rows`` by these; return the values of the changed partitions.

        Only partitions that lose or gain rows are written again.  A table
        without a build gets ``rows`` as its first.  With ``unique`` a key that
        occurs twice in ``rows`` is refused; otherwise a key stands for a group
        of rows.  ``candidates``, if given, are all partition values that can
        hold old rows of these keys, so others are not searched.  Merging the
        same rows again changes nothing.
        """
        rows = tbl.stored_once(rows)
        if unique:
            tbl.reject_duplicate_keys(rows, key)
        table = self.read()
        if table is None:
            self.replace(rows)
            return [r[0] for r in rows.select(self.partition_col).distinct().collect()]
        rows = rows.select(*table.columns)
        searched = table if candidates is None else table.where(tbl.in_values(self.partition_col, candidates))
        replaced = tbl.stored_once(tbl.among(searched.select(key, self.partition_col), key, rows))
        changed = [r[0] for r in replaced.select(self.partition_col)
                   .union(rows.select(self.partition_col)).distinct().collect()]
        if changed:
            old = table.where(tbl.in_values(self.partition_col, changed))
            build = self.store_changed(changed, rows.unionByName(tbl.mistaken_for(old, key, replaced)),
                                       tbl.surely_not_among(old, key, replaced))
            self.publish(build, table.schema, changed)
        return sorted(changed, key=lambda v: (v is None, str(v)))

    def sync(self, batch: DataFrame, key: str) -> None:
        """Merge ``batch`` by ``key`` into a table of another schema, which takes the batch's columns and types.

        All rows are written again.  Those that the batch surely does not
        replace are written by the tasks that read them, in their own folders.
        """
        batch = tbl.stored_once(batch)
        tbl.reject_duplicate_keys(batch, key)
        old = tbl.align_to(self.read(), batch.schema)
        build = self.store_changed(list(self._manifest()[2]), batch.unionByName(tbl.mistaken_for(old, key, batch)),
                                   tbl.surely_not_among(old, key, batch))
        self.publish(build, batch.schema)


def _part_name(value) -> str:
    return NO_VALUE if value is None else str(value)
