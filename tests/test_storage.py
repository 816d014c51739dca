"""Space, index and backup jobs against DuckDB statements and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import storage as ops
from fleetlens.plans import storage
from fleetlens.sources.schemas import schema_of
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("fn,sql", [
    (storage.table_space, storage.TABLE_SPACE_SQL),
    (storage.index_fragmentation, storage.INDEX_FRAGMENTATION_SQL),
    (storage.index_size, storage.INDEX_SIZE_SQL),
    (storage.index_usage, storage.INDEX_USAGE_SQL),
    (storage.index_maintenance_worklist, storage.INDEX_MAINTENANCE_WORKLIST_SQL),
    (storage.unused_indexes, storage.UNUSED_INDEXES_SQL),
    (storage.redundant_indexes, storage.REDUNDANT_INDEXES_SQL),
    (storage.unindexed_foreign_keys, storage.UNINDEXED_FOREIGN_KEYS_SQL),
    (storage.file_space, storage.FILE_SPACE_SQL),
    (storage.file_growth_by_day, storage.FILE_GROWTH_BY_DAY_SQL),
    (storage.drive_growth_headroom, storage.DRIVE_GROWTH_HEADROOM_SQL),
    (storage.backup_status, storage.BACKUP_STATUS_SQL),
    (storage.expired_backup_files, storage.EXPIRED_BACKUP_FILES_SQL),
])
def test_storage_matches_sql(spark, sf_mid, fn, sql):
    assert_matches_sql(fn(spark, sf_mid), sf_mid, sql)


def _index_rows(spark, rows):
    cols = schema_of("index_snapshots")
    full = []
    for r in rows:
        base = {f.name: None for f in cols}
        base.update(server="S", capture_ts=dt.datetime(2026, 9, 7), db_name="d", schema_name="dbo",
                    table_name="t", object_id=1, partition_number=1, is_ms_shipped=False,
                    index_type="X", lob_pages=0, overflow_pages=0, in_row_pages=0,
                    reserved_pages=0, used_pages=0, row_count=0, index_depth=1,
                    leaf_page_count=0, range_scans=0)
        for k in ("leaf_", "nonleaf_"):
            for m in ("inserts", "updates", "deletes", "allocations"):
                base[k + m] = 0
        base.update(r)
        full.append(tuple(base[f.name] for f in cols))
    return spark.createDataFrame(full, cols)


def test_table_space_example(spark):
    df = _index_rows(spark, [
        dict(index_id=1, row_count=100, reserved_pages=20, used_pages=15, in_row_pages=10,
             lob_pages=2, overflow_pages=1),
        dict(index_id=2, row_count=100, reserved_pages=8, used_pages=5, in_row_pages=4)])
    r = ops.table_space(df).first()
    assert (r.row_count, r.reserved_kb, r.data_kb, r.index_kb, r.unused_kb) == (100, 224, 104, 56, 64)


def test_maintenance_thresholds(spark):
    cases = [(9.9, 1000), (10.0, 1000), (30.0, 1000), (30.1, 1000), (90.0, 999), (None, 5000)]
    df = _index_rows(spark, [dict(index_id=i + 1, fragmentation_pct=f, leaf_page_count=p)
                             for i, (f, p) in enumerate(cases)])
    got = {r.index_id: r.action for r in ops.index_maintenance_worklist(df).collect()}
    assert got == {2: "REORGANIZE", 3: "REORGANIZE", 4: "REBUILD"}
    forced = {r.index_id: r.action for r in ops.index_maintenance_worklist(df, "IDX_REBUILD").collect()}
    assert forced[2] == "REORGANIZE" and forced[1] == "REBUILD" and forced[6] == "REBUILD"


def test_index_usage_example(spark):
    df = _index_rows(spark, [dict(index_id=3, leaf_inserts=5, range_scans=5)])
    r = ops.index_usage(df).first()
    assert (r.has_usage, r.expensive, r.user_reads) == (False, False, None)


def test_file_history_is_batch_independent_and_idempotent(spark, sf_mid):
    caps = ops.file_space(spark.read.parquet(sf_mid + "/file_samples.parquet"),
                          spark.read.parquet(sf_mid + "/db_snapshots.parquet")).cache()
    whole = ops.merge_file_history(caps)
    cut = caps.select(F.percentile_approx("capture_ts", 0.5)).first()[0]
    early = ops.merge_file_history(caps.where(F.col("capture_ts") <= cut))
    staged = ops.merge_file_history(caps.where(F.col("capture_ts") > cut), early)
    again = ops.merge_file_history(caps, staged)
    cols = whole.columns
    a = sorted(map(tuple, whole.select(cols).collect()), key=str)
    assert a == sorted(map(tuple, staged.select(cols).collect()), key=str)
    assert a == sorted(map(tuple, again.select(cols).collect()), key=str)
    keys = whole.groupBy("server", "db_name", "filegroup", "logical_name").count()
    assert keys.where("count > 1").count() == 0


def test_backup_worklist_paths(spark, sf_mid):
    out = storage.backup_worklist(spark, sf_mid, action="DIFF", directory="E:\\bk\\")
    r = out.first()
    assert r.path.startswith("E:\\bk\\") and r.path.endswith("_Diff.bak")
    assert "\\" not in r.path[len("E:\\bk\\"):]
    assert out.where(F.lower("db_name").contains("tempdb")).count() == 0


def _rows(spark, table, rows, **common):
    base = dict(server="S", capture_ts=dt.datetime(2026, 9, 7), db_name="d", schema_name="dbo", table_name="t", object_id=1,
                is_ms_shipped=False) | common
    schema = schema_of(table)
    return spark.createDataFrame([tuple({**base, **r}.get(f.name) for f in schema) for r in rows], schema)


def test_statistics_due_for_an_update(spark):
    day = dt.datetime(2026, 9, 1)
    df = _rows(spark, "statistics", [
        dict(stats_id=1, stats_name="PK_t", is_index_created=True, columns=["a"]),
        dict(stats_id=2, stats_name="never", columns=["a", "b"]),
        dict(stats_id=3, stats_name="fresh", columns=["a"], last_updated=day, row_count=1000, modifications=699),
        dict(stats_id=4, stats_name="stale", columns=["b"], last_updated=day, row_count=1000, modifications=700),
        dict(stats_id=5, stats_name="empty", columns=["b"], last_updated=day, row_count=0, modifications=0),
        dict(stats_id=6, stats_name="other", columns=["b"], db_name="e")], is_index_created=False)
    dbs = spark.createDataFrame([("S", "d")], "server string, db_name string")
    due = ops.statistics_worklist(df, dbs, full_scan=True).orderBy("stats_id").collect()
    assert [(r.stats_name, r.scan) for r in due] == [("never", "FULLSCAN"), ("stale", "FULLSCAN")]
    listed = ops.statistics_inventory(df).where("stats_id = 2").orderBy("position").collect()
    assert [(r.position, r.column_name) for r in listed] == [(1, "a"), (2, "b")]


def test_file_history_is_stored_and_merged_again(spark, sf_small, scratch_dir):
    first = sorted(map(str, storage.file_history_upsert(spark, sf_small, scratch_dir).collect()))
    assert first == sorted(map(str, storage.file_history_upsert(spark, sf_small, scratch_dir).collect()))
    assert spark.read.parquet(scratch_dir + "/file_history").count() == len(first) > 0


def test_growth_stops_at_the_maximum_and_counts_the_latest_run(spark):
    old, new = dt.datetime(2026, 9, 1), dt.datetime(2026, 9, 2)
    rows = [("H\\A", 1, old, 9, "c:\\gone.mdf", 100, -1, 5, False),  # not in the latest run
            ("H\\A", 2, old, 1, "c:\\a.mdf", 100, -1, 50, False),
            ("H\\A", 2, new, 1, "c:\\a.mdf", 155, -1, 10, True),
            ("H\\A", 2, new, 2, "C:\\b.ldf", 95, 100, 10, False),
            ("h", 7, new, 1, "C:\\full.mdf", 100, 100, 10, False),
            ("h", 7, new, 2, "\\\\share\\x.mdf", 100, -1, 10, False)]
    files = spark.createDataFrame([(*r[:3], 1, *r[3:]) for r in rows], "server string, run_id bigint, sample_ts timestamp_ntz, db_id int, "
                                  "file_id int, physical_path string, size_pages bigint, max_size_pages bigint, growth int, is_percent_growth boolean")
    assert [tuple(r) for r in ops.drive_growth_headroom(files).collect()] == [("H", "C:", 3, 1, (15 + 5) * 8192)]
