"""Wait and file-I/O delta jobs against DuckDB statements and hand-worked cases."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from fleetlens.plans import waits
from tests.conftest import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize("name", ["sf_small", "sf_mid"])
def test_server_wait_deltas_matches_sql(spark, request, name):
    d = request.getfixturevalue(name)
    assert_matches_sql(waits.server_wait_deltas(spark, d), d, waits.SERVER_WAIT_DELTAS_SQL)


def test_wait_deltas_restart_matches_sql(spark, sf_mid):
    assert_matches_sql(waits.wait_deltas_restart(spark, sf_mid), sf_mid,
                       waits.WAIT_DELTAS_RESTART_SQL)


def test_file_io_deltas_matches_sql(spark, sf_mid):
    assert_matches_sql(waits.file_io_deltas(spark, sf_mid), sf_mid, waits.FILE_IO_DELTAS_SQL)


def test_wait_totals_and_top_waits_match_sql(spark, sf_mid):
    assert_matches_sql(waits.wait_totals_by_type(spark, sf_mid), sf_mid,
                       waits.WAIT_TOTALS_BY_TYPE_SQL)
    assert_matches_sql(waits.top_waits_per_server(spark, sf_mid), sf_mid,
                       waits.TOP_WAITS_PER_SERVER_SQL)


def test_wait_sample_quality_matches_sql(spark, sf_mid):
    assert_matches_sql(waits.wait_sample_quality(spark, sf_mid), sf_mid,
                       waits.WAIT_SAMPLE_QUALITY_SQL)


def _samples(spark, rows):
    t0 = dt.datetime(2026, 9, 1, 10, 0, 0)
    data = [("S", 1, t0 + dt.timedelta(seconds=120 * s), w, 1, v, v, None, t0)
            for s, w, v in rows]
    return spark.createDataFrame(
        data, "server string, run_id bigint, sample_ts timestamp_ntz, wait_type string, "
              "waiting_tasks bigint, wait_ms bigint, max_wait_ms bigint, signal_wait_ms bigint, "
              "landed_ts timestamp_ntz")


def test_deltas_sum_to_last_minus_first(spark, sf_mid):
    d = waits.server_wait_deltas(spark, sf_mid)
    agg = (d.groupBy("server", "run_id", "wait_type")
            .agg(F.sum("wait_ms_delta").alias("s"), F.max_by("wait_ms", "sample_ts").alias("last"),
                 F.min_by("wait_ms", "sample_ts").alias("first")))
    assert agg.where(F.col("s").isNotNull() & (F.col("s") != F.col("last") - F.col("first"))).count() == 0


def test_store_replaces_rerun(spark, sf_small, scratch_dir):
    first = [tuple(r) for r in waits.server_wait_deltas(spark, sf_small, store_dir=scratch_dir).collect()]
    n = len(first)
    again = waits.server_wait_deltas(spark, sf_small, store_dir=scratch_dir)
    assert again.count() == n
    runs = spark.read.parquet(sf_small + "/wait_samples.parquet").select("server", "run_id").limit(1)
    waits.server_wait_deltas(spark, sf_small, store_dir=scratch_dir, runs=runs)
    stored = spark.read.parquet(scratch_dir + "/wait_deltas")
    assert stored.count() == n
    assert_same_rows(stored.drop("sample_date"), first)


def test_purge_stored_history(spark, sf_small, scratch_dir):
    waits.server_wait_deltas(spark, sf_small, store_dir=scratch_dir)
    path = scratch_dir + "/wait_deltas"
    newest = spark.read.parquet(path).agg(F.max("sample_ts")).first()[0]
    expect = spark.read.parquet(path).where(F.col("sample_ts") >= newest - dt.timedelta(days=3)).count()
    waits.purge_stored_history(spark, path, newest, 3)
    after = spark.read.parquet(path)
    assert after.count() == expect
    assert after.where(F.col("sample_ts") < newest - dt.timedelta(days=3)).count() == 0
    waits.purge_stored_history(spark, path, newest, 3)
    assert spark.read.parquet(path).count() == expect
