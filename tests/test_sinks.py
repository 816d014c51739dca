"""Stored history: a rerun replaces its own rows and no others."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from fleetlens.operators import access, jobs
from fleetlens.plans import blocking, policies, waits
from fleetlens.plans._common import store
from fleetlens.sources import sinks
from fleetlens.sources.sinks import append_new

SCHEMA = "server string, run_id long, sample_ts timestamp, v int"


def at(day, hour=0):
    return dt.datetime(2026, 9, day, hour)


def rows(frame):
    return sorted((r["server"], r["run_id"], r["sample_ts"].day, r["v"]) for r in frame.collect())


def test_rerun_leaves_other_runs(spark, scratch_dir):
    def put(data, covered=None):
        frame = spark.createDataFrame(data, SCHEMA)
        keys = None if covered is None else spark.createDataFrame(covered, "server string, run_id long")
        return store(frame, scratch_dir, "h", "sample_ts", ["server", "run_id"], keys)

    def stored():
        return rows(spark.read.parquet(scratch_dir + "/h"))

    # Run 1 crosses midnight; runs 2 and 3 share its two dates.
    first = [("a", 1, at(1, 23), 1), ("a", 1, at(2), 1), ("a", 2, at(1), 1), ("b", 3, at(2, 5), 1), ("b", 4, at(3), 1)]
    assert rows(put(first)) == stored() == sorted((s, r, t.day, v) for s, r, t, v in first)
    assert rows(put([("a", 1, at(2), 2)])) == [("a", 1, 2, 2)]
    assert stored() == [("a", 1, 2, 2), ("a", 2, 1, 1), ("b", 3, 2, 1), ("b", 4, 3, 1)]
    # A run without rows any more loses its old ones, here the only ones of their date.
    assert rows(put([], covered=[("b", 4)])) == []
    assert stored() == [("a", 1, 2, 2), ("a", 2, 1, 1), ("b", 3, 2, 1)]


def test_filtered_reruns_keep_the_rest(spark, sf_small, scratch_dir):
    policies.policy_evaluation(spark, sf_small, store_dir=scratch_dir)
    waits.file_io_deltas(spark, sf_small, store_dir=scratch_dir)
    before = [spark.read.parquet(f"{scratch_dir}/{t}").count() for t in ("policy_evaluations", "file_io_deltas")]
    policies.policy_evaluation(spark, sf_small, category="Test", store_dir=scratch_dir)
    waits.file_io_deltas(spark, sf_small, db_id=1, store_dir=scratch_dir)
    assert before == [spark.read.parquet(f"{scratch_dir}/{t}").count() for t in ("policy_evaluations", "file_io_deltas")]


def test_purge_of_a_cutoff_date_that_has_only_expired_rows(spark, scratch_dir):
    store(spark.createDataFrame([("a", 1, at(1), 1), ("a", 2, at(3, 2), 1), ("a", 3, at(5), 1)], SCHEMA),
          scratch_dir, "h", "sample_ts", ["server", "run_id"])
    waits.purge_stored_history(spark, scratch_dir + "/h", at(6, 12), 3)
    assert rows(spark.read.parquet(scratch_dir + "/h")) == [("a", 3, 5, 1)]


def test_append_offers_rows_once(spark, scratch_dir):
    frame = spark.createDataFrame([(1, at(1)), (2, at(1)), (3, at(2)), (4, None)], "id int, made timestamp")
    assert append_new(spark, frame.where("id = 1"), scratch_dir + "/t", ["id"], "made").count() == 1
    assert append_new(spark, frame, scratch_dir + "/t", ["id"], "made").count() == 3
    assert append_new(spark, frame, scratch_dir + "/t", ["id"], "made").count() == 0
    assert spark.read.parquet(scratch_dir + "/t").count() == 4


def read_dates(monkeypatch, store_one):
    """The partitions that a store reads of what was stored before, and the filters of those reads."""
    found, rows_of = [], sinks.rows_of

    def watched(stored, partition_col, values):
        kept = rows_of(stored, partition_col, values)
        plan = kept._jdf.queryExecution().executedPlan().toString()
        found.append((sorted(v.day for v in values), bool(re.search(r"PartitionFilters: \[[^\]]*sample_date", plan))))
        return kept

    monkeypatch.setattr(sinks, "rows_of", watched)
    store_one()
    return found


def test_rerun_reads_only_its_own_dates(spark, scratch_dir, monkeypatch):
    def put(data, table="h"):
        return store(spark.createDataFrame(data, SCHEMA), scratch_dir, table, "sample_ts", ["server", "run_id"])

    put([("a", day, at(day, 20), 1) for day in range(1, 21)] + [("a", 7, at(8), 1)])
    # Run 7 crosses midnight and its rerun doesn't: of 20 dates, both of the old run's are read.
    assert read_dates(monkeypatch, lambda: put([("a", 7, at(7, 20), 2)])) == [([7, 8], True)]
    assert rows(spark.read.parquet(scratch_dir + "/h").where("run_id = 7")) == [("a", 7, 7, 2)]
    # A new run reads its own date alone.
    assert read_dates(monkeypatch, lambda: put([("b", 99, at(3), 1)])) == [([3], True)]
    assert spark.read.parquet(scratch_dir + "/h").count() == 21


def test_history_without_an_index_gets_one(spark, scratch_dir):
    old = spark.createDataFrame([("a", 1, at(1), 1), ("a", 2, at(2), 1)], SCHEMA).selectExpr("*", "date(sample_ts) sample_date")
    sinks.overwrite_partitions(old, scratch_dir + "/h", "sample_date")
    store(spark.createDataFrame([("a", 2, at(3), 5)], SCHEMA), scratch_dir, "h", "sample_ts", ["server", "run_id"])
    assert rows(spark.read.parquet(scratch_dir + "/h")) == [("a", 1, 1, 1), ("a", 2, 3, 5)]


def test_chains_of_runs_that_sample_at_the_same_moments(spark, scratch_dir, sf_small, monkeypatch):
    """A second run with the sample times of the first leaves its rows."""
    samples = spark.read.parquet(sf_small + "/session_samples.parquet")
    load = blocking.load
    count = blocking.blocking_chains(spark, sf_small, store_dir=scratch_dir).count()
    monkeypatch.setattr(blocking, "load", lambda s, d, t: samples.withColumn("run_id", F.col("run_id") + 10**9)
                        if t == "session_samples" else load(s, d, t))
    blocking.blocking_chains(spark, sf_small, store_dir=scratch_dir)
    assert count and spark.read.parquet(scratch_dir + "/blocking_chains").count() == 2 * count


def test_groups_nested_deeply(spark):
    edges = spark.createDataFrame([("s", k, k + 1) for k in range(12)], "scope string, src int, dst int")
    reached = access.closure(spark.createDataFrame([("s", 0)], "scope string, root int"), edges, ["scope"])
    assert {r["node"] for r in reached.collect()} == set(range(13))


def test_members_with_line_breaks_and_inventory_by_name(spark, sf_small):
    packed = spark.createDataFrame([("l", "<member>a\nb</member><member>c</member>")], "login string, members_xml string")
    assert {r["member"] for r in access.unpack_members(packed, ["login"]).collect()} == {"a\nb", "c"}
    captured = spark.read.parquet(sf_small + "/agent_jobs.parquet")
    name = captured.where("job_name is not null").first()["job_name"]
    assert jobs.agent_inventory(captured, "job", name).count() <= jobs.agent_inventory(captured, "job").count()
