"""Planning jobs over recorded history: file capacity, restores, index maintenance and table load order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import maintenance
from fleetlens.plans._common import history_dir, load, store


def file_capacity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days left until each database file reaches its maximum size."""
    return maintenance.file_capacity_forecast(load(spark, data_dir, "file_samples"))


def restore_plan(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Backup files to restore, in order, to bring each database back to its latest state up to ``as_of``."""
    return maintenance.restore_plan(load(spark, data_dir, "db_snapshots"), load(spark, data_dir, "backups"), as_of)


def index_rebuild_history(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Fragmentation before and after each maintenance window, stored as history by the window's date."""
    log = load(spark, data_dir, "maintenance_log")
    windows = log.where("entry_type = 'WINDOW'").selectExpr("server", "entry_id as window_id")
    return store(maintenance.index_rebuild_history(log), store_dir or history_dir(spark, data_dir), "index_rebuild_history",
                 "started", ["server", "window_id"], windows)


def table_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order in which each database's tables can be loaded without breaking foreign keys."""
    return maintenance.table_load_order(load(spark, data_dir, "catalog_columns"), load(spark, data_dir, "table_constraints"))


FILE_CAPACITY_FORECAST_SQL = """
WITH d AS (SELECT server, db_id, file_id, sample_ts::DATE AS day, max(used_pages) * 8 AS used FROM file_samples
           WHERE used_pages IS NOT NULL GROUP BY ALL),
m AS (SELECT server, db_id, file_id, max(max_size_pages) * 8 AS max_kb FROM file_samples f
      WHERE sample_ts = (SELECT max(sample_ts) FROM file_samples g
                         WHERE g.server = f.server AND g.db_id = f.db_id AND g.file_id = f.file_id) GROUP BY ALL),
f AS (SELECT server, db_id, file_id, max(day) AS last_day, arg_max(used, day)::BIGINT AS used_kb,
             CASE WHEN count(*) > 1 THEN regr_slope(used, day - DATE '2026-01-01') END AS kb_per_day FROM d GROUP BY ALL)
SELECT server, db_id, file_id, last_day, used_kb, CASE WHEN max_kb > 0 THEN max_kb END::BIGINT AS max_kb, kb_per_day,
       CASE WHEN NOT max_kb > 0 OR max_kb IS NULL OR kb_per_day IS NULL OR kb_per_day < 1 THEN NULL
            WHEN used_kb > max_kb THEN 0 ELSE (max_kb - used_kb) / kb_per_day END AS days_left
FROM f JOIN m USING (server, db_id, file_id)
"""

RESTORE_PLAN_SQL = """
WITH db AS (SELECT DISTINCT server, db_name FROM db_snapshots s
            WHERE capture_ts = (SELECT max(capture_ts) FROM db_snapshots m WHERE m.server = s.server) AND lower(db_name) <> 'tempdb'),
b AS (SELECT DISTINCT * FROM backups WHERE finished IS NOT NULL AND NOT is_copy_only),
base AS (SELECT DISTINCT ON (server, db_name) * FROM b WHERE backup_type = 'D' ORDER BY server, db_name, started DESC, backup_set_id DESC),
diff AS (SELECT DISTINCT ON (server, db_name) b.* FROM b JOIN base f USING (server, db_name)
         WHERE b.backup_type = 'I' AND b.started > f.finished ORDER BY b.server, b.db_name, b.started DESC, b.backup_set_id DESC),
chain AS (SELECT 0 AS part, * FROM base UNION ALL SELECT 1, * FROM diff
          UNION ALL SELECT 2, b.* FROM b JOIN base f USING (server, db_name) LEFT JOIN diff d USING (server, db_name)
          WHERE b.backup_type = 'L' AND b.started >= coalesce(d.finished, f.finished))
SELECT db.server, db.db_name,
       CASE WHEN part IS NULL THEN 0 ELSE row_number() OVER (PARTITION BY db.server, db.db_name ORDER BY part, started, backup_set_id) END::INT AS step,
       backup_set_id, backup_type, started, finished, device_path
FROM db LEFT JOIN chain USING (server, db_name)
"""

INDEX_REBUILD_HISTORY_SQL = """
WITH l AS (SELECT DISTINCT * FROM maintenance_log),
r AS (SELECT * FROM l WHERE entry_type = 'READING' AND fragmentation_pct IS NOT NULL AND db_name IS NOT NULL
        AND object_id IS NOT NULL AND index_id IS NOT NULL AND partition_number IS NOT NULL),
w AS (SELECT server, entry_id AS wid, started AS ws, finished AS wf,
             (SELECT max(started) FROM l p WHERE p.entry_type = 'WINDOW' AND p.server = l.server AND p.started < l.started) AS prev,
             (SELECT min(started) FROM l n WHERE n.entry_type = 'WINDOW' AND n.server = l.server AND n.started > l.started) AS nxt
      FROM l WHERE entry_type = 'WINDOW'),
b AS (SELECT DISTINCT ON (wid, r.server, db_name, object_id, index_id, partition_number) wid, r.*
      FROM r JOIN w ON r.server = w.server AND started <= ws AND (prev IS NULL OR started > prev)
      ORDER BY wid, r.server, db_name, object_id, index_id, partition_number, started DESC, entry_id DESC),
a AS (SELECT DISTINCT ON (wid, r.server, db_name, object_id, index_id, partition_number) wid, r.*
      FROM r JOIN w ON r.server = w.server AND started >= wf AND (nxt IS NULL OR started <= nxt)
      ORDER BY wid, r.server, db_name, object_id, index_id, partition_number, started, entry_id DESC),
d AS (SELECT DISTINCT ON (window_id, server, db_name, object_id, index_id, partition_number) * FROM l
      WHERE entry_type IN ('REORGANIZE', 'REBUILD')
      ORDER BY window_id, server, db_name, object_id, index_id, partition_number, entry_id DESC),
k AS (SELECT wid, server, db_name, object_id, index_id, partition_number FROM b
      UNION SELECT wid, server, db_name, object_id, index_id, partition_number FROM a)
SELECT k.server, k.wid AS window_id, ws AS started, wf AS finished, k.db_name,
       CASE WHEN b.wid IS NULL THEN a.schema_name ELSE b.schema_name END AS schema_name,
       CASE WHEN b.wid IS NULL THEN a.table_name ELSE b.table_name END AS table_name,
       CASE WHEN b.wid IS NULL THEN a.index_name ELSE b.index_name END AS index_name,
       k.object_id, k.index_id, k.partition_number, b.fragmentation_pct AS before_pct, b.page_count AS before_pages,
       a.fragmentation_pct AS after_pct, a.page_count AS after_pages,
       CASE WHEN b.page_count >= 1000 AND b.fragmentation_pct > 30 THEN 'REBUILD'
            WHEN b.page_count >= 1000 AND b.fragmentation_pct >= 10 THEN 'REORGANIZE' ELSE 'NONE' END AS due,
       coalesce(d.entry_type, 'NONE') AS action, CASE WHEN d.entry_type IS NOT NULL THEN d.finished IS NOT NULL END AS completed
FROM k JOIN w ON w.wid = k.wid AND w.server = k.server
LEFT JOIN b ON (b.wid, b.server, b.db_name, b.object_id, b.index_id, b.partition_number) = (k.wid, k.server, k.db_name, k.object_id, k.index_id, k.partition_number)
LEFT JOIN a ON (a.wid, a.server, a.db_name, a.object_id, a.index_id, a.partition_number) = (k.wid, k.server, k.db_name, k.object_id, k.index_id, k.partition_number)
LEFT JOIN d ON (d.window_id, d.server, d.db_name, d.object_id, d.index_id, d.partition_number) = (k.wid, k.server, k.db_name, k.object_id, k.index_id, k.partition_number)
"""
