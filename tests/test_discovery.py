"""Instance discovery, server registry and host records on hand-made rows."""

from __future__ import annotations

import datetime as dt
import json

from fleetlens.operators import fleet as ops

T = dt.datetime(2026, 9, 1, 8)


def test_instances_from_all_sources(spark):
    hosts = spark.createDataFrame([("h1",), ("",)], "host string")
    parsed = spark.createDataFrame([("H1",), ("h2\\x",)], "instance string")
    clusters = spark.createDataFrame([("SQL Network Name (c1)",), ("SQL IP Address 1 (c1)",)], "resource_name string")
    services = spark.createDataFrame([("h2", "MSSQL$X", "Running"), ("h3", "MSSQL$Y", "Stopped"), ("h4", "MSSQLSERVER", "Running")],
                                     "host string, name string, state string")
    got = {r.instance.lower(): r.sources for r in ops.discover_instances(hosts, parsed, clusters, services).collect()}
    assert got == {"h1": ["host", "listener"], "h2\\x": ["listener", "service"], "c1": ["cluster"]}


def test_coverage_ignores_case_and_other_categories(spark):
    counters = spark.createDataFrame(
        [("h1", "sqlserver:Locks", T), ("H1", "SQLServer:Locks", T + dt.timedelta(1)), ("h1", "MSSQL$New:Locks", T), ("h1", "MSSQL$:Locks", T),
         ("h2", "Processor", T), (None, "SQLServer:Locks", T)], "machine string, category string, sample_ts timestamp_ntz")
    snapshots = spark.createDataFrame([("H1", T), ("h9\\old", T), ("h9\\old", T)], "server string, capture_ts timestamp_ntz")
    got = sorted(tuple(r) for r in ops.instance_coverage(ops.counted_instances(counters), snapshots).collect())
    assert got == [("H1", T + dt.timedelta(1), T, "collected"), ("H1\\NEW", T, None, "unmonitored"), ("H9\\OLD", None, T, "missing")]


def test_registry_flags(spark):
    attempts = spark.createDataFrame(
        [(T, "a", "A", 15, True, None), (T, "b", "B", 15, True, "Login failed for user 'x'."), (T, "c", None, None, False, "No such host")],
        "attempt_ts timestamp_ntz, queried_name string, returned_name string, version int, ping_ok boolean, error string")
    assert sorted(tuple(r)[1:] for r in ops.server_registry(attempts).collect()) == [
        ("a", "A", "15", True, False), ("b", "", "", True, True), ("c", "", "", False, False)]


def test_host_records_by_kind(spark):
    rows = [("h", T, "os", json.dumps({"caption": "Server", "version": "10"})), ("h", T, "disk", json.dumps({"device_id": "0", "size_bytes": 5})),
            ("h", T, "disk_partition", json.dumps({"disk": "0", "partition": "0-1"}))]
    raw = spark.createDataFrame(rows, "host string, sample_ts timestamp_ntz, kind string, payload string")
    assert [tuple(r) for r in ops.host_inventory(raw, "os").collect()] == [("h", T, "Server", "10", None, None)]
    assert [tuple(r) for r in ops.host_inventory(raw, "disk").collect()] == [("h", T, "0", None, 5)]
    assert [tuple(r) for r in ops.host_inventory(raw, "disk_partition").collect()] == [("h", T, "0", "0-1")]
