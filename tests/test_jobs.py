"""Job collections and reports against DuckDB statements and hand-worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.packed import (packed_date_text, packed_duration_seconds,
                                        packed_duration_text, packed_time_text)
from fleetlens.operators import jobs as ops
from fleetlens.plans import jobs
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("fn,sql", [
    (jobs.agent_job_status, jobs.AGENT_JOB_STATUS_SQL),
    (jobs.decode_weekdays, jobs.DECODE_WEEKDAYS_SQL),
    (jobs.decode_packed_times, jobs.DECODE_PACKED_TIMES_SQL),
    (jobs.agent_job_history, jobs.AGENT_JOB_HISTORY_SQL),
    (jobs.filter_job_history, jobs.FILTER_JOB_HISTORY_SQL),
    (jobs.job_failure_rates, jobs.JOB_FAILURE_RATES_SQL),
    (jobs.long_running_job_runs, jobs.LONG_RUNNING_JOB_RUNS_SQL),
])
def test_jobs_match_sql(spark, sf_mid, fn, sql):
    assert_matches_sql(fn(spark, sf_mid), sf_mid, sql)


def test_packed_examples(spark):
    df = spark.createDataFrame([(5, 20260914), (13005, 0), (1000000, 20261231)], "d int, day int")
    got = [tuple(r) for r in df.select(packed_duration_text("d"), packed_duration_seconds("d"),
                                        packed_time_text("d"), packed_date_text("day")).collect()]
    assert got == [("00:00:05", 5, "00:00:05", "2026-09-14"), ("01:30:05", 5405, "01:30:05", None),
                   ("00:00:00", 360000, "100:00:00", "2026-12-31")]


def test_weekday_examples(spark):
    df = spark.createDataFrame([(65,), (10,), (0,), (128 + 2,)], "m int")
    got = [r[0] for r in df.select(ops.weekday_list(F.col("m"))).collect()]
    assert got == ["sunday,saturday", "monday,wednesday", "", "monday"]


def test_schedules_cover_every_job(spark, sf_mid):
    out = jobs.agent_job_schedules(spark, sf_mid)
    keys = out.groupBy("server", "job_id", "schedule_id").count()
    assert keys.where("count > 1").count() == 0
    none = out.where(F.col("schedule_id").isNull())
    assert none.where("frequency <> 'No Schedule' OR days <> 'NA' OR start_date <> 'NA'").count() == 0
    weekly = out.where("frequency = 'Weekly'")
    assert weekly.where("days = 'NA'").count() == 0


def test_percentiles_within_rank_tolerance(spark, sf_mid):
    approx = jobs.job_duration_percentiles_approx(spark, sf_mid).collect()
    o = ops.job_outcomes(spark.read.parquet(sf_mid + "/job_history.parquet"))
    durations = {}
    for r in o.collect():
        durations.setdefault((r.server, r.job_id), []).append(r.duration_seconds)
    for r in approx:
        vals = sorted(durations[(r.server, r.job_id)])
        n = len(vals)
        assert r.runs == n
        for q, got in ((0.5, r.p50_seconds), (0.95, r.p95_seconds)):
            import math
            target = math.ceil(q * n)
            lo, hi = target - 0.01 * n - 1, target + 0.01 * n + 1
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert any(lo <= k <= hi for k in ranks), (q, got, n)


def test_history_append_is_idempotent(spark, sf_small, scratch_dir):
    n = jobs.agent_job_history(spark, sf_small, store_dir=scratch_dir).count()
    jobs.agent_job_history(spark, sf_small, store_dir=scratch_dir)
    assert spark.read.parquet(scratch_dir + "/job_history").count() == n
