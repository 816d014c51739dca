"""Blocking jobs against DuckDB statements and hand-worked samples."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import blocking as ops
from fleetlens.plans import blocking
from tests.conftest import assert_matches_sql

SESSION_DDL = ("server string, run_id bigint, sample_ts timestamp_ntz, spid int, ecid int, "
               "status string, blocked int, wait_code int, wait_ms bigint, db_id int, "
               "login string, nt_domain string, nt_user string, host string, program string, "
               "command string, cpu_ms bigint, physical_io bigint, memory_pages bigint, "
               "open_tran int, is_system boolean, sql_handle binary, sql_text string, "
               "input_buffer string, landed_ts timestamp_ntz")
T0 = dt.datetime(2026, 9, 2, 12, 0, 0)


def _session(spid, blocked, wait_ms, cpu_ms=0, ecid=0, text="select 1", ts=T0, program="app",
             host="h1", login="l1"):
    return ("S1", 7, ts, spid, ecid, "running", blocked, 3, wait_ms, 5, login, "", "", host,
            program, "SELECT", cpu_ms, 0, 0, 1, False, None, text, "buf", ts)


def _snapshots(spark):
    return spark.createDataFrame(
        [("S1", dt.datetime(2026, 9, 1, 3, 0), 5, "old_name"),
         ("S1", dt.datetime(2026, 9, 2, 3, 0), 5, "sales"),
         ("S1", dt.datetime(2026, 9, 3, 3, 0), 5, "later")],
        "server string, capture_ts timestamp_ntz, db_id int, db_name string")


def test_chain_example(spark):
    # 52 waits 30 s on unblocked 51 whose cpu_ms is 1999; 53 waits briefly; 51 repeated.
    rows = [_session(52, 51, 30000), _session(51, 0, 0, cpu_ms=1999),
            _session(51, 0, 0, cpu_ms=1999), _session(53, 52, 100)]
    sessions = spark.createDataFrame(rows, SESSION_DDL)
    chains = ops.blocking_chains(sessions, _snapshots(spark))
    got = sorted((r.spid, r.blocking_spid, r.is_head, r.cpu_seconds, r.db_name)
                 for r in chains.collect())
    assert got == [(51, 0, True, 1, "sales"), (52, 51, False, 0, "sales")]
    alerts = ops.blocking_alerts(chains).collect()
    assert len(alerts) == 1 and alerts[0].head_spid == 51 and alerts[0].chain_rows == 2
    assert alerts[0].max_wait_ms == 30000
    assert ops.blocking_alerts(chains, ignore_programs=["APP "]).count() == 0


def test_no_head_no_alert(spark):
    # 60 waits long on 61, which itself waits briefly on 62: chain rows 60 and 61, no head.
    rows = [_session(60, 61, 40000), _session(61, 62, 10), _session(62, 0, 0, text=None)]
    sessions = spark.createDataFrame(rows, SESSION_DDL)
    chains = ops.blocking_chains(sessions, _snapshots(spark))
    assert sorted(r.spid for r in chains.collect()) == [60, 61]
    assert ops.blocking_alerts(chains).count() == 0


def test_self_blocking_counts_as_blocked(spark):
    rows = [_session(70, 70, 50000)]
    sessions = spark.createDataFrame(rows, SESSION_DDL)
    assert ops.blocked_sessions(sessions).count() == 1
    assert ops.blocking_sessions(sessions).count() == 1


def test_episodes_split_on_gaps(spark):
    alerts = spark.createDataFrame(
        [("S1", 1, T0 + dt.timedelta(seconds=s), 51, w) for s, w in
         [(0, 100), (30, 300), (60, 200), (200, 50)]],
        "server string, run_id bigint, sample_ts timestamp_ntz, head_spid int, max_wait_ms bigint")
    eps = sorted((r.alerts, r.seconds, r.max_wait_ms) for r in ops.blocking_episodes(alerts).collect())
    assert eps == [(1, 0, 50), (3, 60, 300)]


def test_table_references_cases(spark):
    text = ("SELECT a FROM [Sales].[dbo].[Orders] o WHERE x\r\n"
            "  join dbo.Items AS i on i.id = o.id\n"
            "INSERT INTO #tmp (a) VALUES (1)\n"
            "DELETE FROM t\n"
            "select * from @tv\n"
            "select * from (select 1) q\n"
            "no keyword here\n"
            "update \"my.db\".s.t set a = 1\n"
            "select * from tempdb..orders")
    df = spark.createDataFrame([(text,)], "sql_text string")
    got = sorted(tuple(r)[1:] for r in ops.table_references(df).collect())
    assert got == [
        (1, "FROM", "Sales", "dbo", "Orders", "o"),
        (2, "JOIN", None, "dbo", "Items", "i"),
        (3, "INSERT", None, None, "#tmp", None),
        (4, "DELETE", None, None, "t", None),
        (8, "UPDATE", "my.db", "s", "t", None),
        (9, "FROM", "tempdb", None, "orders", None),
    ]


def test_decode_wait_type(spark):
    df = spark.createDataFrame([(1,), (0x13,), (0x8011,), (999,), (None,)], "wait_code int")
    got = [r.wait_label for r in ops.decode_wait_type(df).orderBy(F.col("wait_code").asc_nulls_last()).collect()]
    assert got == ["Exclusive table lock", "Buffer resource lock (exclusive) request",
                   "OLEDB/Miscellaneous", "Buffer resource lock (shared) request",
                   "OLEDB/Miscellaneous"]


def test_blocking_jobs_match_sql(spark, sf_mid):
    assert_matches_sql(blocking.blocked_sessions(spark, sf_mid), sf_mid, blocking.BLOCKED_SESSIONS_SQL)
    assert_matches_sql(blocking.blocking_sessions(spark, sf_mid), sf_mid, blocking.BLOCKING_SESSIONS_SQL)
    assert_matches_sql(blocking.blocking_chains(spark, sf_mid), sf_mid, blocking.BLOCKING_CHAINS_SQL)
    assert_matches_sql(blocking.blocking_episodes(spark, sf_mid), sf_mid, blocking.BLOCKING_EPISODES_SQL)
    assert_matches_sql(blocking.session_activity(spark, sf_mid), sf_mid, blocking.SESSION_ACTIVITY_SQL)


def test_alerts_store_once(spark, sf_small, scratch_dir):
    first = blocking.blocking_alerts(spark, sf_small, store_dir=scratch_dir).count()
    blocking.blocking_alerts(spark, sf_small, store_dir=scratch_dir)
    stored = spark.read.parquet(scratch_dir + "/blocking_alerts")
    assert stored.count() == first


def test_distinct_logins_close_to_exact(spark, sf_mid):
    approx = blocking.distinct_logins_approx(spark, sf_mid)
    s = spark.read.parquet(sf_mid + "/session_samples.parquet").where(~F.col("is_system"))
    exact = s.groupBy("server", F.to_date("sample_ts").alias("day")).agg(
        F.count_distinct(F.lower(F.trim("login"))).alias("exact"))
    j = approx.join(exact, ["server", "day"])
    bad = j.where(F.abs(F.col("logins") - F.col("exact")) > F.greatest(F.lit(1.0), F.col("exact") * 0.05))
    assert bad.count() == 0 and j.count() == approx.count()


def _plain_shape(text: str) -> str:
    """The shape of a statement, found character by character."""
    word = lambda c: c.isalnum() or c in "_@#$"
    out, i = "", 0
    while i < len(text):
        end = text.find("'", i + 1) if text[i] == "'" else -1
        while end >= 0 and text[end + 1 : end + 2] == "'" and text.find("'", end + 2) >= 0:
            end = text.find("'", end + 2)
        if end >= 0:
            if out[-1:] in ("n", "N") and not (len(out) > 1 and word(out[-2])) and text[i - 1] in "nN":
                out = out[:-1]
            out, i = out + "?", end + 1
        else:
            out, i = out + text[i], i + 1
    text, out, i = out, "", 0
    while i < len(text):
        end = i
        if text[i] in "0123456789" and not (i and word(text[i - 1])):
            while text[end : end + 1] and text[end] in "0123456789":
                end += 1
            if text[end : end + 1] == "." and text[end + 1 : end + 2] and text[end + 1] in "0123456789":
                end += 1
                while text[end : end + 1] and text[end] in "0123456789":
                    end += 1
        out, i = (out + "?", end) if end > i else (out + text[i], i + 1)
    parts = out.split(",")
    joined = parts[0]
    for part in parts[1:]:
        bare = part.lstrip(" \t\r\n")
        if joined.rstrip(" \t\r\n").endswith("?") and bare.startswith("?"):
            joined = joined.rstrip(" \t\r\n") + bare[1:]
        else:
            joined += "," + part
    for blank in "\t\r\n":
        joined = joined.replace(blank, " ")
    return " ".join(p for p in joined.split(" ") if p).lower()


def test_statement_shapes(spark):
    cases = {
        "SELECT  *\r\nFROM t1 WHERE a = N'it''s' AND b IN (1, 2.5,\n'x')": "select * from t1 where a = ? and b in (?)",
        "exec p @p1 = 5, @n=N'', @b=-3": "exec p @p1 = ?, @n=?, @b=-?",
        "select columN'x', 'a' 'b', #t5, 0x1F": "select column? ?, #t5, ?x1f",
        "open 'text": "open 'text", "a = 'x''": "a = ?'", " ": "",
        "in (" + "1," * 50_000 + "2) and x = '" + "it''s " * 50_000 + "'": "in (?) and x = ?"}
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", ops.statement_shape("t").alias("s")).collect()
    assert {r.t: r.s for r in rows} == cases
    assert all(_plain_shape(t) == s for t, s in cases.items())


def test_workload_equals_plain_counting(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/session_samples.parquet").where("not is_system and sql_text is not null").collect()
    seen = {}
    for r in rows:
        session = seen.setdefault((r.server, r.db_id, _plain_shape(r.sql_text)), {}).setdefault((r.run_id, r.sample_ts, r.spid), [False, 0])
        session[0] |= r.blocked not in (0, r.spid)
        session[1] = max(session[1], r.wait_ms or 0)
    want = {k: (len(v), sum(b for b, _ in v.values()), max(w for _, w in v.values()), min(t for _, t, _ in v), max(t for _, t, _ in v))
            for k, v in seen.items()}
    got = blocking.statement_workload(spark, sf_small).collect()
    assert {(r.server, r.db_id, r.shape): tuple(r)[3:8] for r in got} == want and len(got) == len(want)
    for server in {r.server for r in got}:
        assert sum(r.share for r in got if r.server == server) == pytest.approx(1)


def test_sessions_carry_no_login_sketch(spark, sf_small, capsys):
    blocking.distinct_logins_approx(spark, sf_small).explain()
    steps = capsys.readouterr().out.splitlines()
    assert any("approx_count_distinct" in s for s in steps)
    assert not any("approx_count_distinct" in s and "spid" in s for s in steps)
