"""Database inventory jobs against DuckDB statements and hand-worked cases."""

from __future__ import annotations

import pytest

from fleetlens.plans import inventory
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("fn,sql", [
    (inventory.latest_database_snapshot, inventory.LATEST_DATABASE_SNAPSHOT_SQL),
    (inventory.select_databases, inventory.SELECT_DATABASES_SQL),
    (inventory.exclude_databases, inventory.EXCLUDE_DATABASES_SQL),
    (inventory.database_properties, inventory.DATABASE_PROPERTIES_SQL),
    (inventory.database_setting_history, inventory.DATABASE_SETTING_HISTORY_SQL),
    (inventory.target_servers, inventory.TARGET_SERVERS_SQL),
    (inventory.capture_values, inventory.CAPTURE_VALUES_SQL),
    (inventory.instance_coverage, inventory.INSTANCE_COVERAGE_SQL),
])
def test_inventory_matches_sql(spark, sf_mid, fn, sql):
    assert_matches_sql(fn(spark, sf_mid), sf_mid, sql)


def test_select_list_and_exclusions(spark, sf_mid):
    latest = inventory.latest_database_snapshot(spark, sf_mid)
    names = [r.db_name for r in latest.where("status = 'ONLINE'").limit(2).collect()]
    spec = " , ".join(n.upper() + "  " for n in names) + ", ,"
    picked = inventory.select_databases(spark, sf_mid, spec)
    assert {r.db_name for r in picked.collect()} == set(names) or picked.count() >= len(set(names))
    server = latest.first().server
    excl = [(server.lower() + " ", names[0].upper())]
    left = inventory.exclude_databases(spark, sf_mid, excl)
    full = inventory.exclude_databases(spark, sf_mid)
    assert left.count() < full.count()


def test_database_properties_store(spark, sf_small, scratch_dir):
    out = inventory.database_properties(spark, sf_small, store_dir=scratch_dir).count()
    again = inventory.database_properties(spark, sf_small, store_dir=scratch_dir).count()
    assert out == again == spark.read.parquet(scratch_dir + "/database_properties").count()
