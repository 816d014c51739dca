"""Loading audit CSV files: odd values, header lines, empty files and reruns. All records are made up for the test."""

from __future__ import annotations

import os

from fleetlens.streaming import audit_csv
from fleetlens.streaming.audit_csv import ENTITIES, load_audit_csv


def _land(folder, entity, name, text):
    os.makedirs(f"{folder}/entity={entity}", exist_ok=True)
    with open(f"{folder}/entity={entity}/{name}.csv", "w", newline="") as file:
        file.write(text)


def test_files_load_once_with_their_values_intact(spark, scratch_dir):
    landing, store = f"{scratch_dir}/landing", f"{scratch_dir}/store"
    for entity in ENTITIES:
        _land(landing, entity, "empty", "")
    _land(landing, "Login", "one", 'capture_date,server,db_name,name,type\n2026-09-01,S\\A,,"a ""b"", c",""\n')
    _land(landing, "Login", "two", '2026-09-01,S,, x\\ ,"line\none\r\ntwo"\n2026-09-01,S,, x\\ ,"line\none\r\ntwo"\n')
    _land(landing, "ObjectPermission", "one", "2026-09-01,S,d,n,t,GRANT,SELECT,dbo,o,\n")
    twice = ("Login", "S", None, " x\\ ", "line\none\r\ntwo", None)
    expected = [("Login", "S\\A", None, 'a "b", c', "", None), twice, twice, ("ObjectPermission", "S", "d", "n", "t", "o")]

    def load():
        rows = load_audit_csv(spark, landing, store).select("entity", "server", "db_name", "name", "type", "object_name")
        return sorted(map(tuple, rows.collect()), key=repr)

    assert load() == sorted(expected, key=repr)
    _land(landing, "SqlUser", "late", "2026-09-02,S,d,u,SQL_USER\n")
    assert load() == sorted([*expected, ("SqlUser", "S", "d", "u", "SQL_USER", None)], key=repr)


def test_loaded_files_move_to_the_archive(spark, scratch_dir):
    landing, store, archive = (f"{scratch_dir}/{name}" for name in ("landing", "store", "archive"))

    def files(folder):
        return {name: os.path.getsize(f"{path}/{name}") for path, _, names in os.walk(folder) for name in names if name[0] not in "._"}

    for entity in ENTITIES:
        _land(landing, entity, f"first-{entity}", "")
    _land(landing, "Login", "one", "2026-09-01,S,,n,SQL_LOGIN\n")
    for late in (None, "two"):  # a rerun takes new files only, and archives them too
        if late:
            _land(landing, "Login", late, "2026-09-02,S,,n,SQL_LOGIN\n")
        rows = load_audit_csv(spark, landing, store, archive).collect()
        assert len(rows) == (2 if late else 1)
        assert not any(files(landing).values())
        assert {"one.csv", *([f"{late}.csv"] if late else [])} <= set(files(archive))


def test_landed_files_are_looked_up_by_few_tasks(spark, scratch_dir, monkeypatch):
    name, used, start = "spark.sql.sources.parallelPartitionDiscovery.parallelism", [], audit_csv.start_load
    before = spark.conf.get(name)
    monkeypatch.setattr(audit_csv, "start_load", lambda *args: used.append(int(spark.conf.get(name))) or start(*args))
    for entity in ENTITIES:
        _land(f"{scratch_dir}/landing", entity, "empty", "")
    assert load_audit_csv(spark, f"{scratch_dir}/landing", f"{scratch_dir}/store").count() == 0
    assert len(used) == len(ENTITIES) and max(used) <= 32 and spark.conf.get(name) == before
