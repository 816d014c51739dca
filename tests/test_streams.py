"""Streams over landed files: runs that pause, restarts, samples that come in pieces, archived files. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

from fleetlens.operators import blocking
from fleetlens.sources.schemas import schema_of
from fleetlens.streaming.blocking import start_blocking_alerts
from fleetlens.streaming.ingest import ingest, loaded_rows
from fleetlens.streaming.sinks import read_output
from fleetlens.streaming.waits import start_wait_deltas
from tests.conftest import assert_same_rows, rows_of

START = dt.datetime(2026, 9, 1)


def _land(spark, folder, table, rows):
    """Land one more file with some columns of a table; the others are null."""
    schema = schema_of(table)
    spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).coalesce(1).write.mode("append").parquet(folder)


def _waits(run, hours, types, value, server="A"):
    ts = START + dt.timedelta(hours=hours)
    return [{"server": server, "run_id": run, "sample_ts": ts, "landed_ts": ts, "wait_type": t, "wait_ms": value,
             "waiting_tasks": value * 2, "max_wait_ms": None, "signal_wait_ms": 1} for t in types]


def test_blocking_samples_in_pieces_alert_once(spark, scratch_dir):
    def session(spid, blocked, wait, minutes=0, **more):
        ts = START + dt.timedelta(minutes=minutes)
        return {"server": "A", "run_id": 1, "sample_ts": ts, "landed_ts": ts, "spid": spid, "ecid": 0, "blocked": blocked,
                "wait_ms": wait, "db_id": 5, "sql_text": f"s{spid}", "cpu_ms": 0} | more

    landing = f"{scratch_dir}/landing"
    databases = spark.createDataFrame([], schema_of("db_snapshots"))
    files = [[session(51, 0, 0), session(53, 0, 0)], [session(52, 51, 40_000)] * 2,  # blocker and waiter land apart
             [session(51, 0, 0, 600, server="end")], [session(51, 0, 0, 900, server="end")]]
    for rows in files:
        _land(spark, landing, "session_samples", rows)
        start_blocking_alerts(spark, landing, schema_of("session_samples"), lambda: databases, f"{scratch_dir}/chains",
                              f"{scratch_dir}/alerts", f"{scratch_dir}/cp", trigger={"availableNow": True}).awaitTermination()
    chains = blocking.blocking_chains(spark.read.parquet(landing), databases)
    assert_same_rows(read_output(spark, f"{scratch_dir}/chains").select(*chains.columns), rows_of(chains))
    assert [(r.head_spid, r.chain_rows) for r in read_output(spark, f"{scratch_dir}/alerts").collect()] == [(51, 2)]


def test_ingested_files_are_archived(spark, scratch_dir):
    landing, loaded, archive = (f"{scratch_dir}/{name}" for name in ("landing", "loaded", "archive"))
    for day in (1, 2):
        _land(spark, landing, "principals", [{"server": "A", "capture_date": dt.date(2026, 9, day)}] * day)
        ingest(spark, "principals", landing, loaded, f"{scratch_dir}/cp", archive)
        assert spark.read.schema(schema_of("principals")).parquet(landing).count() == 0
    assert sum(name.endswith(".parquet") for _, _, names in os.walk(archive) for name in names) == 3  # one of them is empty
    assert {(r.capture_date.day, r.rows) for r in loaded_rows(spark, {"principals": loaded}).collect()} == {(1, 1), (2, 2)}
