"""Policies and compliance scorecards against DuckDB statements and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import policies as ops
from fleetlens.plans import policies
from fleetlens.sources.schemas import schema_of
from tests.conftest import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize("fn,sql", [
    (policies.policy_auto_close, policies.POLICY_AUTO_CLOSE_SQL),
    (policies.policy_compatibility, policies.POLICY_COMPATIBILITY_SQL),
    (policies.policy_owner_sa, policies.POLICY_OWNER_SA_SQL),
    (policies.policy_default_collation, policies.POLICY_DEFAULT_COLLATION_SQL),
    (policies.policy_nonprod_simple_recovery, policies.POLICY_NONPROD_SIMPLE_RECOVERY_SQL),
    (policies.policy_full_backup, policies.POLICY_FULL_BACKUP_SQL),
    (policies.policy_log_backup, policies.POLICY_LOG_BACKUP_SQL),
    (policies.policy_agent_running, policies.POLICY_AGENT_RUNNING_SQL),
    (policies.policy_builtin_admins, policies.POLICY_BUILTIN_ADMINS_SQL),
])
def test_policies_match_sql(spark, sf_mid, fn, sql):
    assert_matches_sql(fn(spark, sf_mid), sf_mid, sql)


def test_log_backup_counts_midnights(spark):
    t = dt.datetime
    dbs = spark.createDataFrame(
        [("S", t(2026, 1, 3, 0, 1), 5, "a", "ONLINE", "FULL", False, False),
         ("S", t(2026, 1, 3, 0, 1), 6, "b", "ONLINE", "FULL", False, False)],
        "server string, capture_ts timestamp_ntz, db_id int, db_name string, status string, "
        "recovery_model string, is_system boolean, is_read_only boolean")
    backups = spark.createDataFrame(
        [("S", "a", "L", t(2026, 1, 1, 23, 59)), ("S", "b", "L", t(2026, 1, 2, 0, 1))],
        "server string, db_name string, backup_type string, started timestamp_ntz")
    facts = ops.PolicyFacts(dbs, backups, None, None, None, None)
    runs = ops.runs_at(dbs, dt.datetime(2026, 1, 3, 0, 1))
    got = {r.target: r.passed for r in ops.log_backup(facts, runs).collect()}
    assert got == {"a": False, "b": True}


def test_gauge_threshold(spark):
    rows = [("S", dt.datetime(2026, 9, 1), "G", "C", "p", str(i), i >= 101) for i in range(1000)]
    evals = spark.createDataFrame(rows, "server string, run_ts timestamp_ntz, config_group string, "
                                        "category string, policy string, target string, passed boolean")
    g = ops.compliance_gauge(ops.policy_counts(evals)).first()
    assert (g.passed, g.failed, g.whole_pct, g.green) == (899, 101, 89, False)
    rows[100] = rows[100][:-1] + (True,)
    g = ops.compliance_gauge(ops.policy_counts(spark.createDataFrame(rows, evals.schema))).first()
    assert (g.passed, g.whole_pct, g.green) == (900, 90, True)


def test_evaluation_consistent_with_scorecards(spark, sf_mid):
    evals = policies.policy_evaluation(spark, sf_mid).cache()
    keys = evals.groupBy("server", "run_ts", "policy", "target").count()
    assert keys.where("count > 1").count() == 0
    by_group = policies.compliance_by_group(spark, sf_mid).collect()
    total = [r for r in by_group if r.config_group is None][0]
    gauge = policies.compliance_gauge(spark, sf_mid).first()
    assert (total.passed, total.failed) == (gauge.passed, gauge.failed)
    detail = policies.compliance_detail(spark, sf_mid)
    assert detail.agg(F.sum("passed")).first()[0] == gauge.passed
    cats = {r.category for r in evals.select("category").distinct().collect()}
    assert "Configuration" in cats


def test_single_policy_equals_evaluation_at_a_run(spark, sf_mid):
    evals = policies.policy_evaluation(spark, sf_mid)
    last = evals.agg(F.max("run_ts")).first()[0]
    server = evals.where(F.col("run_ts") == last).first().server
    at = evals.where((F.col("run_ts") == last) & (F.col("server") == server) & (F.col("policy") == "owner_sa"))
    single = policies.policy_owner_sa(spark, sf_mid, as_of=last).where(F.col("server") == server)
    assert sorted(map(tuple, at.select("target", "passed").collect())) == \
        sorted(map(tuple, single.select("target", "passed").collect()))


def test_errors_and_store(spark, sf_small, scratch_dir):
    out = policies.policy_evaluation(spark, sf_small, store_dir=scratch_dir).count()
    again = policies.policy_evaluation(spark, sf_small, store_dir=scratch_dir).count()
    assert out == again == spark.read.parquet(scratch_dir + "/policy_evaluations").count()
    errs = policies.policy_errors(spark, sf_small)
    assert set(errs.columns) == {"server", "run_ts", "policy", "message"}


def test_distributors_without_jobs_and_readings_after_the_run(spark):
    day = [dt.datetime(2026, 9, d) for d in range(1, 5)]
    dbs = spark.createDataFrame([("S", day[0], "Distribution")], "server string, capture_ts timestamp_ntz, db_name string")
    jobs = spark.createDataFrame([], schema_of("agent_jobs"))
    facts = ops.PolicyFacts(dbs, None, None, None, jobs, None)
    runs = spark.createDataFrame([("S", day[2])], "server string, run_ts timestamp_ntz")
    r = ops.replication_agents(facts, runs).first()
    assert (r.target, r.passed, r.failing_jobs) == ("master", True, "")
    readings = spark.createDataFrame(
        [("S", "a", day[1], 960_000), ("S", "a", day[3], 0), ("S", "b", day[3], 9_999_999)],
        "server string, agent string, sample_ts timestamp_ntz, latency_ms long")
    r = ops.replication_latency(facts, runs, readings).first()
    assert (r.passed, r.slow_agents) == (False, "a (16 min)")


def test_scorecards_of_stored_evaluations_evaluate_nothing(spark, sf_small, scratch_dir, monkeypatch):
    cards = (policies.compliance_gauge, policies.compliance_detail, policies.compliance_by_group)
    fresh = [[tuple(r) for r in card(spark, sf_small).collect()] for card in cards]
    policies.policy_evaluation(spark, sf_small, store_dir=scratch_dir)
    policies.policy_evaluation(spark, sf_small, category="Test", store_dir=scratch_dir)  # a rerun replaces its own counts only
    monkeypatch.setattr(ops, "evaluate_policies", None)
    for card, rows in zip(cards, fresh, strict=True):
        assert_same_rows(card(spark, sf_small, store_dir=scratch_dir), rows)
