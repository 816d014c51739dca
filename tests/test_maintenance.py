"""Planning jobs against DuckDB statements and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetlens.operators import maintenance as ops
from fleetlens.plans import maintenance
from fleetlens.sources.schemas import schema_of
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("job,sql", [
    (maintenance.file_capacity_forecast, maintenance.FILE_CAPACITY_FORECAST_SQL),
    (maintenance.restore_plan, maintenance.RESTORE_PLAN_SQL),
    (maintenance.index_rebuild_history, maintenance.INDEX_REBUILD_HISTORY_SQL),
])
def test_jobs_match_sql(spark, sf_mid, job, sql):
    assert_matches_sql(job(spark, sf_mid), sf_mid, sql)


def _rows(spark, table, rows):
    schema = schema_of(table)
    return spark.createDataFrame([tuple({"server": "S", "db_name": "d", **r}.get(f.name) for f in schema) for r in rows], schema)


def _load_order(spark, tables, keys):
    at = dt.datetime(2026, 9, 7)
    catalog = _rows(spark, "catalog_columns", [
        {"capture_ts": at, "schema_name": "dbo", "object_name": t, "object_type": "U"} for t in tables])
    constraints = _rows(spark, "table_constraints", [
        {"capture_ts": at, "schema_name": "dbo", "table_name": a, "constraint_type": "FOREIGN KEY", "referenced_schema": "dbo",
         "referenced_table": b} for a, b in keys])
    return {r["table_name"]: (r["level"], r["parents"], r["in_cycle"])
            for r in ops.table_load_order(catalog, constraints).collect()}


def test_load_order_follows_foreign_keys(spark):
    got = _load_order(spark, ["a", "b", "c", "alone"], [("b", "a"), ("c", "b"), ("c", "a"), ("c", "a"), ("a", "a"), ("b", "gone")])
    assert got == {"a": (0, 0, False), "b": (1, 1, False), "c": (2, 2, False), "alone": (0, 0, False)}


def test_tables_between_and_behind_cycles_have_no_level(spark):
    got = _load_order(spark, list("abcdexy"), [
        ("a", "b"), ("b", "a"), ("c", "a"), ("d", "c"), ("d", "e"), ("e", "d"), ("x", "d"), ("a", "y")])
    assert got == {"a": (None, 2, True), "b": (None, 1, True), "c": (None, 1, False), "d": (None, 2, True),
                   "e": (None, 1, True), "x": (None, 1, False), "y": (0, 0, False)}


def test_long_chains_are_ordered(spark):
    names = [f"t{i}" for i in range(3000)]
    got = _load_order(spark, names, list(zip(names[1:], names[:-1], strict=True)))
    assert [got[n][0] for n in names] == list(range(3000))


def test_restore_chain_starts_at_the_newest_full_backup(spark):
    def backup(number, kind, hour, copy=False):
        at = dt.datetime(2026, 9, 7, hour)
        return {"backup_set_id": number, "backup_type": kind, "started": at, "finished": at + dt.timedelta(minutes=10),
                "is_copy_only": copy, "device_path": f"f{number}"}

    captured = {"capture_ts": dt.datetime(2026, 9, 8)}
    databases = _rows(spark, "db_snapshots", [captured, {**captured, "db_name": "bare"}, {**captured, "db_name": "TempDB"}])
    backups = _rows(spark, "backups", [
        backup(1, "D", 0), backup(2, "L", 1), backup(3, "D", 2), backup(4, "L", 3), backup(5, "I", 4), backup(6, "L", 5),
        backup(7, "L", 6), backup(7, "L", 6), backup(8, "D", 7, copy=True), {**backup(9, "L", 1), "db_name": "bare"}])
    plan = sorted((r["db_name"], r["step"], r["backup_set_id"]) for r in ops.restore_plan(databases, backups).collect())
    assert plan == [("bare", 0, None), ("d", 1, 3), ("d", 2, 5), ("d", 3, 6), ("d", 4, 7)]
    early = ops.restore_plan(databases, backups, dt.datetime(2026, 9, 7, 3, 30)).where("db_name = 'd'").collect()
    assert sorted((r["step"], r["backup_set_id"]) for r in early) == [(1, 3), (2, 4)]
