"""Tables that change as a whole or not at all."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import tables as tbl
from ledgerline.operators.live_tables import FILES_PER_PARTITION, LiveTable
from ledgerline.plans import revenue_tables

SCHEMA = "k string, v int, d date"
DAYS = [dt.date(2024, 9, i) for i in range(1, 6)]


def rows_of(table):
    return sorted(map(tuple, table.read().collect()), key=str)


def test_merge_moves_rows_and_drops_emptied_partitions(spark, tmp_path):
    table = LiveTable(spark, f"{tmp_path}/t", "d")
    assert table.read() is None
    table.merge(spark.createDataFrame([("a", 1, None), ("b", 2, DAYS[0]), ("c", 3, DAYS[1])], SCHEMA), "k")
    batch = spark.createDataFrame([("a", 10, DAYS[0]), ("c", 30, DAYS[2]), (None, 4, DAYS[2])], SCHEMA)
    assert table.merge(batch, "k") == [DAYS[0], DAYS[1], DAYS[2], None]
    want = rows_of(table)
    assert want == sorted([("a", 10, DAYS[0]), ("b", 2, DAYS[0]), ("c", 30, DAYS[2]), (None, 4, DAYS[2])], key=str)
    assert table.read().schema == batch.schema
    assert {f.split("/d=")[1].split("/")[0] for f in table.read().inputFiles()} == {str(DAYS[0]), str(DAYS[2])}
    table.merge(batch, "k")
    assert rows_of(table) == want
    with pytest.raises(tbl.DuplicateKeyError):
        table.merge(batch.union(batch), "k")
    assert rows_of(table) == want


@pytest.mark.parametrize("stop", ["store", "publish"])
def test_no_row_is_lost_when_a_change_stops_halfway(spark, tmp_path, monkeypatch, stop):
    table = LiveTable(spark, f"{tmp_path}/t", "d")
    table.replace(spark.createDataFrame([(f"k{i}", i, DAYS[i % 5]) for i in range(50)], SCHEMA))
    before = rows_of(table)
    batch = spark.createDataFrame([("k1", -1, DAYS[3]), ("new", -2, DAYS[1])], SCHEMA)
    whole = getattr(LiveTable, stop)

    def stopped(self, *args, **named):
        if stop == "store":
            whole(self, *args, **named)  # the files are there, but nothing names them
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(LiveTable, stop, stopped)
        with pytest.raises(KeyboardInterrupt):
            table.merge(batch, "k")
    assert rows_of(table) == before
    table.merge(batch, "k")
    assert rows_of(table) == sorted([r for r in before if r[0] != "k1"] + [("k1", -1, DAYS[3]), ("new", -2, DAYS[1])], key=str)


def test_a_reader_keeps_the_build_it_started_with(spark, tmp_path):
    table = LiveTable(spark, f"{tmp_path}/t", "d")
    table.replace(spark.createDataFrame([("a", 1, DAYS[0])], SCHEMA))
    reader = table.read()
    table.replace(spark.createDataFrame([], SCHEMA))
    assert reader.count() == 1 and table.read().count() == 0
    assert len(os.listdir(f"{tmp_path}/t/data")) >= 1


def test_revenue_jobs_on_empty_tables(spark, small_dir, tmp_path):
    for name in ("charge_loads", "contact_loads"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (revenue_tables.write_partitioned, revenue_tables.build_revenue_mart, revenue_tables.incremental_slice,
                revenue_tables.refresh_revenue_mart, revenue_tables.late_data_restatement):
        assert job(spark, str(tmp_path)).count() == 0, job.__name__


def test_an_empty_target_admits_every_payment(spark, small_dir):
    assert revenue_tables.incremental_slice(spark, small_dir, split="1999-01-01").count() == \
        revenue_tables.materialize(spark, small_dir).count()


def test_rows_are_split_by_keys_without_moving_the_others(spark):
    rows = spark.createDataFrame([(f"k{i % 40}" if i % 7 else None, i, DAYS[0]) for i in range(200)], SCHEMA)
    keys = spark.createDataFrame([("k1",), ("k1",), ("k39",), ("absent",), (None,)], "k string")
    wanted = {r for r in map(tuple, rows.collect()) if r[0] in ("k1", "k39", None)}
    assert set(map(tuple, tbl.among(rows, "k", keys).collect())) == wanted
    others = tbl.not_among(rows, "k", keys).collect()
    assert len(others) == 200 - len(wanted) and not wanted & set(map(tuple, others))
    # Only the summary of the keys is shuffled.
    plan = tbl.surely_not_among(rows, "k", keys)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan


def test_merges_leave_few_files_per_partition(spark, tmp_path):
    table = LiveTable(spark, f"{tmp_path}/t", "d")
    table.replace(spark.createDataFrame([(f"k{i}", i, DAYS[0]) for i in range(20)], SCHEMA))
    for i in range(12):
        table.merge(spark.createDataFrame([(f"k{i}", -i, DAYS[0])], SCHEMA), "k")
        assert len(table.read().inputFiles()) <= 2 * FILES_PER_PARTITION
    assert rows_of(table) == sorted([(f"k{i}", -i if i < 12 else i, DAYS[0]) for i in range(20)], key=str)


def test_sync_gives_old_rows_the_schema_of_the_batch(spark, tmp_path):
    table = LiveTable(spark, f"{tmp_path}/t", "d")
    table.replace(spark.createDataFrame([("a", 1.0, True, DAYS[0]), ("b", 2.0, True, DAYS[1]), (None, 3.0, True, None)],
                                        "k string, v double, old boolean, d date"))
    batch = spark.createDataFrame([("b", 20, "new", DAYS[2]), ("c", 30, "new", DAYS[0])], "k string, v int, note string, d date")
    table.sync(batch, "k")
    assert table.read().schema == batch.schema
    assert rows_of(table) == sorted([("a", 1, None, DAYS[0]), ("b", 20, "new", DAYS[2]), ("c", 30, "new", DAYS[0]),
                                     (None, 3, None, None)], key=str)
    with pytest.raises(tbl.DuplicateKeyError):
        table.sync(batch.union(batch), "k")


def test_derived_columns_are_made_after_rows_are_dealt_to_folders(spark, tmp_path):
    rows = spark.createDataFrame([("not moved", i, DAYS[i % 5]) for i in range(10)], SCHEMA)
    table = LiveTable(spark, f"{tmp_path}/t", "d", derived={"k": F.concat(F.lit("k"), "v")})
    table.replace(rows)
    assert table.read().schema == rows.schema
    assert rows_of(table) == sorted([(f"k{i}", i, DAYS[i % 5]) for i in range(10)], key=str)
