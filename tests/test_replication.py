"""Mirroring, replication and linked servers on hand-made rows."""

from __future__ import annotations

import datetime as dt

from fleetlens.operators import replication as ops

T = [dt.datetime(2026, 9, 1, 0, 10 * k) for k in range(6)]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_reach_keeps_administrators_only_over_unbroken_chains(spark):
    links = spark.createDataFrame([("A", "b"), ("B", "C"), ("C", "A"), ("C", "D")], "server string, linked_server string")
    mappings = spark.createDataFrame(
        [("A", "B", "x", "SA", False), ("B", "C", "reader", "guest", False), ("B", "C", "own", None, True), ("C", "D", "x", "guest", False),
         ("C", "A", "x", None, False)],
        "server string, linked_server string, local_login string, remote_login string, uses_self_credential boolean")
    admins = spark.createDataFrame([("B", "sa"), ("C", "OWN"), ("D", "sa"), ("A", "sa")], "server string, login string")
    reach = {(a, b): keeps for a, b, keeps in _rows(ops.linked_server_reach(links, mappings, admins))}
    assert reach == {(a, b): (a, b) in {("A", "B"), ("A", "C"), ("B", "C")} for a in "ABC" for b in "ABCD" if a != b}


def test_failovers_and_the_lag_before_them(spark):
    readings = spark.createDataFrame(
        [("m", "d", T[0], "A", 5), ("m", "d", T[1], "A", 7), ("m", "d", T[1], "A", 7), ("m", "d", T[2], "A", None), ("m", "d", T[3], "B", None),
         ("m", "d", T[4], None, 99), ("m", "d", T[5], "A", 1), ("m", "calm", T[0], "A", 1), ("m", "calm", T[1], "A", 1)],
        "session string, db_name string, recorded_ts timestamp_ntz, principal string, behind_seconds bigint")
    assert _rows(ops.mirroring_failovers(readings)) == [("m", "d", "A", "B", T[2], T[3], 7), ("m", "d", "B", "A", T[3], T[5], None)]


def test_delays_last_until_a_reading_in_time(spark):
    readings = spark.createDataFrame(
        [("S", "a", T[0], 901, 5), ("S", "a", T[1], 2000, None), ("S", "a", T[2], None, 99), ("S", "a", T[3], 900, 1), ("S", "a", T[4], 1000, 3),
         ("S", "a", T[4], 1000, 3), ("S", "fast", T[0], 1, 0)],
        "server string, agent string, sample_ts timestamp_ntz, delay_seconds bigint, pending_commands bigint")
    assert _rows(ops.replication_delays(readings)) == [
        ("S", "a", T[0], T[1], T[3], 2, 2000, 5), ("S", "a", T[4], T[4], None, 1, 1000, 3)]


def test_mirroring_lag_is_read_at_the_principal(spark):
    mirrors = spark.createDataFrame(
        [("A", "d", "PRINCIPAL", "B", "FULL", ""), ("B", "d", "MIRROR", "A", "FULL", "W"), ("A", "e", "PRINCIPAL", "B", "OFF", None)],
        "server string, db_name string, role string, partner string, safety string, witness string")
    monitor = spark.createDataFrame(
        [("A", "d", T[0], T[0]), ("A", "d", T[3], T[1]), ("B", "d", T[5], T[0]), ("A", "e", T[1], None)],
        "server string, db_name string, recorded_ts timestamp_ntz, behind_ts timestamp_ntz")
    got = {(r.server, r.db_name): (r.witness, r.principal, r.lag_minutes, r.state) for r in ops.mirroring_status(mirrors, monitor).collect()}
    assert got == {("A", "d"): (ops.NO_WITNESS, "A", 20, "synchronizing"), ("B", "d"): ("W", "A", 20, "synchronizing"),
                   ("A", "e"): (ops.NO_WITNESS, "A", None, "suspended or disconnected")}


def test_topology_and_backlog(spark):
    key = "server string, db_name string, publication string, "
    pubs = spark.createDataFrame([("S", "d", "p", "Transactional"), ("S", "d", "empty", "merge"), ("S", "d", "other", "snapshot")], key + "pub_type string")
    arts = spark.createDataFrame([("S", "d", "p", "t2"), ("S", "d", "p", "t1"), ("S", "d", "p", "t1")], key + "article string")
    subs = spark.createDataFrame([("S", "d", "p", "R", "copy")], key + "subscriber string, subscriber_db string")
    assert _rows(ops.replication_topology(pubs, arts, subs)) == [
        ("S", "d", "empty", "merge", [], []), ("S", "d", "p", "Transactional", ["t1", "t2"], ["R.copy"])]
    pending = spark.createDataFrame([("S", "p", "R", T[0], 9), ("S", "p", "R", T[1], 4), ("S", "q", "R", T[0], 0)],
                                    "server string, publication string, subscriber string, sample_ts timestamp_ntz, pending_commands bigint")
    agents = spark.createDataFrame([("S", "p", "LogReader", "Idle", T[1]), ("S", "p", "LogReader", "Running", T[0]), ("S", "p", "Snapshot", "Stopped", T[0])],
                                   "server string, publication string, agent_type string, status string, sample_ts timestamp_ntz")
    assert _rows(ops.replication_backlog(pending, agents)) == [
        ("S", "p", "R", T[1], 4, "Idle", "Stopped"), ("S", "q", "R", T[0], 0, None, None)]


def test_linked_logins(spark):
    links = spark.createDataFrame([("S", "L", "SQLNCLI", "host,1433"), ("S", "bare", "SQLNCLI", "h")],
                                  "server string, linked_server string, product string, data_source string")
    mappings = spark.createDataFrame([("S", "L", "a", "b", False)],
                                     "server string, linked_server string, local_login string, remote_login string, uses_self_credential boolean")
    assert _rows(ops.linked_server_logins(links, mappings)) == [
        ("S", "L", "SQLNCLI", "host;1433", "a", "b", False), ("S", "bare", "SQLNCLI", "h", None, None, None)]
