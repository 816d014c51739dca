"""Space, index, statistics and backup jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import fleet, storage
from fleetlens.plans._common import history_dir, load, store
from fleetlens.sources.sinks import overwrite_partitions, read_stored, staged

DEFAULT_BACKUP_DIR = "\\\\backupshare\\sql"


def table_space(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Whole table-statistics job: rows and space per user table and capture, as history."""
    out = storage.table_space(load(spark, data_dir, "index_snapshots"))
    return store(out, store_dir or history_dir(spark, data_dir), "table_space", "capture_ts", ["server", "capture_ts"], load(spark, data_dir, "index_snapshots"))


def index_fragmentation(spark: SparkSession, data_dir: str, min_pages: int = 8,
                        store_dir: str | None = None) -> DataFrame:
    """Whole fragmentation job: index partitions above ``min_pages`` leaf pages, as history."""
    out = storage.index_fragmentation(load(spark, data_dir, "index_snapshots"), min_pages)
    return store(out, store_dir or history_dir(spark, data_dir), "index_fragmentation", "capture_ts", ["server", "capture_ts"], load(spark, data_dir, "index_snapshots"))


def index_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per index and capture: records, pages, depth, MB and mean record size."""
    return storage.index_size(load(spark, data_dir, "index_snapshots"))


def index_usage(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Whole index-usage job: usage, reads, writes and splits per index, as history."""
    out = storage.index_usage(load(spark, data_dir, "index_snapshots"))
    return store(out, store_dir or history_dir(spark, data_dir), "index_usage", "capture_ts", ["server", "capture_ts"], load(spark, data_dir, "index_snapshots"))


def index_maintenance_worklist(spark: SparkSession, data_dir: str,
                               mode: str = "IDX_ALL") -> DataFrame:
    """Index partitions to reorganize or rebuild at each server's latest capture."""
    return storage.index_maintenance_worklist(load(spark, data_dir, "index_snapshots"), mode)


def unused_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nonclustered indexes never used in any capture: drop candidates."""
    return storage.unused_indexes(load(spark, data_dir, "index_snapshots"))


def statistics_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of user tables by column, with their last update time."""
    return storage.statistics_inventory(load(spark, data_dir, "statistics"))


def statistics_worklist(spark: SparkSession, data_dir: str, spec: str = "ALL",
                        full_scan: bool = False) -> DataFrame:
    """Statistics of no index that are due for an update, on the online databases named by ``spec``."""
    dbs = fleet.select_databases(fleet.latest_databases(load(spark, data_dir, "db_snapshots")), spec)
    return storage.statistics_worklist(load(spark, data_dir, "statistics"), dbs, full_scan=full_scan)


def redundant_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nonclustered indexes that another index of their table covers: candidates to drop."""
    return storage.redundant_indexes(load(spark, data_dir, "statistics"), load(spark, data_dir, "table_constraints"))


def unindexed_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign keys that no index supports, a common cause of slow deletes and blocking."""
    return storage.unindexed_foreign_keys(load(spark, data_dir, "table_constraints"), load(spark, data_dir, "statistics"))


def file_space(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Whole database-space job: size, used and free space of every file per capture."""
    out = storage.file_space(load(spark, data_dir, "file_samples"),
                             load(spark, data_dir, "db_snapshots")).drop("source_filegroup")
    return store(out, store_dir or history_dir(spark, data_dir), "file_space", "capture_ts", ["server", "capture_ts"], partition_col="capture_date")


def _file_history(spark: SparkSession, data_dir: str, state: DataFrame | None = None) -> DataFrame:
    caps = storage.file_space(load(spark, data_dir, "file_samples"), load(spark, data_dir, "db_snapshots"))
    return storage.merge_file_history(caps, state)


def file_history_upsert(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Last-known state of every database file: all captures merged into the stored file history.

    The merge doesn't depend on what was merged before, so a job that stopped halfway is run
    again as it is. The history is partitioned by server.
    """
    path = f"{store_dir or history_dir(spark, data_dir)}/file_history"
    fresh = _file_history(spark, data_dir)
    state = read_stored(spark, path, fresh.schema)
    merged = staged(fresh if state is None else _file_history(spark, data_dir, state), "file_history")
    overwrite_partitions(merged, path, "server")
    return merged


def database_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Databases of the file history with the dates first and last seen."""
    return storage.database_list(_file_history(spark, data_dir))


def file_growth_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily allocated size per file and growth since its previous day with data."""
    return storage.file_growth_by_day(load(spark, data_dir, "file_samples"))


def backup_worklist(spark: SparkSession, data_dir: str, scope: str = "ALL", action: str = "FULL",
                    directory: str = DEFAULT_BACKUP_DIR, as_of=None) -> DataFrame:
    """Backup files a backup taken at ``as_of`` (default: the newest capture) would write."""
    dbs = load(spark, data_dir, "db_snapshots")
    ref = as_of if as_of is not None else dbs.select(F.max("capture_ts")).scalar()
    return storage.backup_worklist(dbs, ref, directory, scope, action)


def expired_backup_files(spark: SparkSession, data_dir: str, as_of=None, backup_days: int = 14,
                         report_days: int = 30) -> DataFrame:
    """Backup files past retention at ``as_of`` (default: the newest finished backup)."""
    backups = load(spark, data_dir, "backups")
    ref = as_of if as_of is not None else backups.select(F.max("finished")).scalar()
    return storage.expired_backup_files(backups, ref, backup_days, report_days)


def backup_status(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Last backups per database of the latest capture and calendar days since each."""
    return storage.backup_status(load(spark, data_dir, "db_snapshots"),
                                 load(spark, data_dir, "backups"), as_of)


def drive_growth_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free space that each drive needs so that all its database files can grow once more."""
    return storage.drive_growth_headroom(load(spark, data_dir, "file_samples"))


TABLE_SPACE_SQL = """
SELECT server, capture_ts, db_name, object_id, max(schema_name) AS schema_name,
       max(table_name) AS table_name,
       coalesce(sum(row_count) FILTER (WHERE index_id < 2), 0) AS row_count,
       8 * sum(reserved_pages) AS reserved_kb,
       8 * (sum(lob_pages + overflow_pages) + coalesce(sum(in_row_pages) FILTER (WHERE index_id < 2), 0)) AS data_kb,
       8 * (sum(used_pages) - sum(lob_pages + overflow_pages)
            - coalesce(sum(in_row_pages) FILTER (WHERE index_id < 2), 0)) AS index_kb,
       8 * (sum(reserved_pages) - sum(used_pages)) AS unused_kb
FROM (SELECT DISTINCT * FROM index_snapshots WHERE NOT is_ms_shipped)
GROUP BY server, capture_ts, db_name, object_id
"""

INDEX_FRAGMENTATION_SQL = """
SELECT DISTINCT server, capture_ts, db_name, object_id, index_id, partition_number, schema_name,
       table_name, index_name, fragmentation_pct, leaf_page_count AS page_count, range_scans
FROM index_snapshots WHERE index_id > 0 AND leaf_page_count > 8
"""

INDEX_SIZE_SQL = """
SELECT server, capture_ts, db_name, object_id, index_id, sum(row_count) AS records,
       sum(used_pages) AS pages, sum(index_depth) AS depth,
       sum(used_pages) * 8192 / 1048576 AS size_mb, avg(avg_record_bytes) AS avg_record_bytes
FROM (SELECT DISTINCT * FROM index_snapshots)
GROUP BY server, capture_ts, db_name, object_id, index_id
"""

INDEX_USAGE_SQL = """
SELECT server, capture_ts, db_name, object_id, index_id, max(index_name) AS index_name,
       max(index_type) AS index_type, count(user_seeks) > 0 AS has_usage,
       CASE WHEN count(user_seeks) > 0 THEN sum(user_seeks + user_scans + user_lookups) END AS user_reads,
       CASE WHEN count(user_seeks) > 0 THEN sum(user_updates) END AS user_writes,
       sum(leaf_inserts + leaf_updates + leaf_deletes) AS leaf_writes,
       sum(nonleaf_inserts + nonleaf_updates + nonleaf_deletes) AS nonleaf_writes,
       sum(leaf_allocations) AS leaf_splits, sum(nonleaf_allocations) AS nonleaf_splits,
       sum(range_scans) AS range_scans,
       index_id > 0 AND sum(leaf_inserts + leaf_updates + leaf_deletes)
                        > sum(range_scans) + coalesce(sum(user_lookups), 0) AS expensive,
       sum(used_pages) * 8192 / 1048576 AS size_mb, sum(index_depth) AS depth
FROM (SELECT DISTINCT * FROM index_snapshots WHERE NOT is_ms_shipped)
GROUP BY server, capture_ts, db_name, object_id, index_id
"""

INDEX_MAINTENANCE_WORKLIST_SQL = """
SELECT * FROM (
  SELECT DISTINCT server, capture_ts, db_name, schema_name, table_name, index_name, object_id,
         index_id, partition_number, fragmentation_pct, leaf_page_count AS page_count,
         CASE WHEN fragmentation_pct BETWEEN 10 AND 30 AND leaf_page_count >= 1000 THEN 'REORGANIZE'
              WHEN fragmentation_pct > 30 AND leaf_page_count >= 1000 THEN 'REBUILD' END AS action
  FROM index_snapshots i
  WHERE index_id > 0 AND NOT is_ms_shipped
    AND capture_ts = (SELECT max(capture_ts) FROM index_snapshots x WHERE x.server = i.server))
WHERE action IS NOT NULL
"""

UNUSED_INDEXES_SQL = """
WITH d AS (SELECT DISTINCT * FROM index_snapshots WHERE NOT is_ms_shipped AND index_id >= 2),
k AS (SELECT server, db_name, object_id, index_id, count(DISTINCT capture_ts) AS captures,
             max(capture_ts) AS last_ts
      FROM d GROUP BY ALL HAVING count(user_seeks) = 0)
SELECT k.server, k.db_name, k.object_id, k.index_id, max(d.schema_name) AS schema_name,
       max(d.table_name) AS table_name, max(d.index_name) AS index_name, k.captures,
       sum(d.used_pages) * 8192 / 1048576 AS size_mb,
       sum(d.leaf_inserts + d.leaf_updates + d.leaf_deletes) AS leaf_writes
FROM k JOIN d ON d.server = k.server AND d.db_name = k.db_name AND d.object_id = k.object_id
             AND d.index_id = k.index_id AND d.capture_ts = k.last_ts
GROUP BY k.server, k.db_name, k.object_id, k.index_id, k.captures
"""

FILE_SPACE_SQL = """
WITH f AS (SELECT DISTINCT ON (server, run_id, db_id, file_id) * FROM file_samples s
           WHERE sample_ts = (SELECT min(sample_ts) FROM file_samples x
                              WHERE x.server = s.server AND x.run_id = s.run_id)),
j AS (SELECT f.*,
             (SELECT arg_max(d.status || '|' || d.user_access, d.capture_ts) FROM db_snapshots d
              WHERE d.server = f.server AND d.db_id = f.db_id AND d.capture_ts <= f.sample_ts) AS st
      FROM f),
k AS (SELECT *, coalesce(st = 'ONLINE|MULTI_USER' AND used_pages IS NOT NULL, false) AS known FROM j)
SELECT server, run_id, sample_ts AS capture_ts, CAST(sample_ts AS DATE) AS capture_date, db_id,
       db_name, file_id, logical_name, upper(substr(physical_path, 1, 1)) AS drive,
       size_pages * 8 AS size_kb, CASE WHEN known THEN used_pages * 8 END AS used_kb,
       CASE WHEN known THEN (size_pages - used_pages) * 8 END AS free_kb,
       CASE WHEN known THEN CASE file_type WHEN 'ROWS' THEN 'Data' WHEN 'LOG' THEN 'Log' END END AS file_type,
       CASE WHEN known THEN CASE WHEN file_type = 'LOG' THEN 'NA' ELSE filegroup END END AS filegroup
FROM k
"""

FILE_GROWTH_BY_DAY_SQL = """
WITH d AS (SELECT server, db_id, file_id, CAST(sample_ts AS DATE) AS day,
                  8 * max(size_pages) AS size_kb, arg_max(logical_name, sample_ts) AS logical_name
           FROM file_samples GROUP BY ALL)
SELECT server, db_id, file_id, day, logical_name, size_kb,
       size_kb - lag(size_kb) OVER (PARTITION BY server, db_id, file_id ORDER BY day) AS growth_kb
FROM d
"""

BACKUP_STATUS_SQL = """
WITH dbs AS (SELECT DISTINCT ON (server, db_name) server, db_name, recovery_model, capture_ts
             FROM db_snapshots d
             WHERE capture_ts = (SELECT max(capture_ts) FROM db_snapshots x WHERE x.server = d.server)
               AND lower(rtrim(db_name)) <> 'tempdb'),
b AS (SELECT dbs.server, dbs.db_name,
             max(started) FILTER (WHERE backup_type = 'D') AS last_full,
             max(started) FILTER (WHERE backup_type = 'I') AS last_diff,
             max(started) FILTER (WHERE backup_type = 'L') AS last_log
      FROM dbs JOIN backups k ON k.server = dbs.server AND k.db_name = dbs.db_name
                             AND k.started <= dbs.capture_ts
      GROUP BY ALL)
SELECT dbs.server, dbs.db_name, recovery_model, last_full, last_diff, last_log,
       CAST(date_diff('day', CAST(last_full AS DATE), CAST(capture_ts AS DATE)) AS INT) AS full_age_days,
       CAST(date_diff('day', CAST(last_diff AS DATE), CAST(capture_ts AS DATE)) AS INT) AS diff_age_days,
       CAST(date_diff('day', CAST(last_log AS DATE), CAST(capture_ts AS DATE)) AS INT) AS log_age_days
FROM dbs LEFT JOIN b USING (server, db_name)
"""

EXPIRED_BACKUP_FILES_SQL = """
WITH f AS (SELECT server, device_path, max(finished) AS last_write FROM backups
           WHERE finished IS NOT NULL GROUP BY ALL),
a AS (SELECT *, (epoch_us((SELECT max(finished) FROM backups)) - epoch_us(last_write)) // 86400000000 AS age_days,
             CASE WHEN lower(device_path) LIKE '%.log' THEN 'report' ELSE 'backup' END AS kind FROM f)
SELECT server, device_path, last_write, age_days, kind FROM a
WHERE age_days >= CASE WHEN kind = 'report' THEN 30 ELSE 14 END
"""

REDUNDANT_INDEXES_SQL = """
WITH i AS (SELECT DISTINCT ON (server, db_name, object_id, stats_id) * FROM statistics s
           WHERE capture_ts = (SELECT max(capture_ts) FROM statistics m WHERE m.server = s.server)
             AND is_index_created AND NOT is_ms_shipped AND stats_id >= 2 AND len(columns) > 0),
k AS (SELECT * FROM table_constraints c
      WHERE capture_ts = (SELECT max(capture_ts) FROM table_constraints m WHERE m.server = c.server)
        AND constraint_type IN ('PRIMARY KEY', 'UNIQUE'))
SELECT a.server, a.db_name, a.object_id, a.stats_id, b.stats_id AS covering_id, a.schema_name, a.table_name,
       a.stats_name AS index_name, a.columns, b.stats_name AS covering_index, b.columns AS covering_columns
FROM i a JOIN i b ON a.server = b.server AND a.db_name = b.db_name AND a.object_id = b.object_id AND a.stats_id <> b.stats_id
WHERE b.columns[1:len(a.columns)] = a.columns AND (a.columns <> b.columns OR a.stats_id > b.stats_id)
  AND NOT EXISTS (SELECT 1 FROM k WHERE k.server = a.server AND k.db_name = a.db_name AND k.object_id = a.object_id
                                    AND k.constraint_name = a.stats_name)
"""

UNINDEXED_FOREIGN_KEYS_SQL = """
WITH s AS (SELECT * FROM statistics s WHERE capture_ts = (SELECT max(capture_ts) FROM statistics m WHERE m.server = s.server)),
k AS (SELECT DISTINCT ON (server, db_name, object_id, constraint_name) * FROM table_constraints c
      WHERE capture_ts = (SELECT max(capture_ts) FROM table_constraints m WHERE m.server = c.server)
        AND constraint_type = 'FOREIGN KEY' AND len(columns) > 0)
SELECT server, db_name, object_id, constraint_name, schema_name, table_name, columns, referenced_schema, referenced_table,
       (SELECT max(row_count) FROM s WHERE s.server = k.server AND s.db_name = k.db_name AND s.object_id = k.object_id) AS row_count
FROM k WHERE NOT EXISTS (
  SELECT 1 FROM s WHERE s.server = k.server AND s.db_name = k.db_name AND s.object_id = k.object_id AND s.is_index_created
    AND list_sort(s.columns[1:len(list_distinct(k.columns))]) = list_sort(list_distinct(k.columns)))
"""


DRIVE_GROWTH_HEADROOM_SQL = r"""
WITH r AS (SELECT server, arg_max(run_id, (sample_ts, run_id)) AS run_id FROM file_samples GROUP BY server),
f AS (SELECT DISTINCT ON (server, db_id, file_id) * FROM file_samples SEMI JOIN r USING (server, run_id)
      ORDER BY server, db_id, file_id, sample_ts DESC),
g AS (SELECT upper(split_part(server, '\', 1)) AS host, upper(regexp_extract(physical_path, '^[A-Za-z]:')) AS drive,
             CASE WHEN is_percent_growth THEN size_pages * growth // 100 ELSE growth END AS step,
             CASE WHEN max_size_pages > 0 THEN max_size_pages - size_pages END AS room FROM f),
n AS (SELECT host, drive, greatest(0, least(step, coalesce(room, step))) AS pages FROM g WHERE drive <> '')
SELECT host, drive, count(*) AS files, count(*) FILTER (pages = 0) AS full_files, (sum(pages) * 8192)::BIGINT AS growth_bytes
FROM n GROUP BY host, drive
"""
