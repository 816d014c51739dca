"""Space, indexes, statistics and backups.

Index snapshots hold one row per index partition; every aggregate here groups by the
capture and object keys, so Spark aggregates partially before the shuffle and the shuffled
state is one row per index (or table), not per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.history import as_of_join, latest_rows
from fleetlens.operators.joins import bounded_broadcast

CAPTURE_OBJECT = ["server", "capture_ts", "db_name", "object_id"]
INDEX_KEY = CAPTURE_OBJECT + ["index_id"]
PAGE_BYTES = 8192


def _mb(pages: Column) -> Column:
    return pages * 8192.0 / 1048576.0


def user_indexes(index_snapshots: DataFrame) -> DataFrame:
    """Index partitions of user tables, exact repeats once."""
    return index_snapshots.where(~F.col("is_ms_shipped")).dropDuplicates()


def table_space(index_snapshots: DataFrame) -> DataFrame:
    """Rows and reserved, data, index and unused KB per user table and capture.

    Rows count the heap or clustered index (index_id < 2). Data pages are LOB and
    row-overflow pages of every index plus in-row pages of the heap or clustered index.
    Law: reserved = data + index + unused.
    """
    index_id_lt2 = F.col("index_id") < 2
    agg = user_indexes(index_snapshots).groupBy(*CAPTURE_OBJECT).agg(
        F.max("schema_name").alias("schema_name"), F.max("table_name").alias("table_name"),
        F.coalesce(F.sum(F.when(index_id_lt2, F.col("row_count"))), F.lit(0)).alias("row_count"),
        F.sum("reserved_pages").alias("_reserved"), F.sum("used_pages").alias("_used"),
        (F.sum(F.col("lob_pages") + F.col("overflow_pages"))
         + F.coalesce(F.sum(F.when(index_id_lt2, F.col("in_row_pages"))), F.lit(0))).alias("_data"))
    return agg.select(
        *CAPTURE_OBJECT, "schema_name", "table_name", F.col("row_count").cast("bigint"),
        (F.col("_reserved") * 8).alias("reserved_kb"), (F.col("_data") * 8).alias("data_kb"),
        ((F.col("_used") - F.col("_data")) * 8).alias("index_kb"),
        ((F.col("_reserved") - F.col("_used")) * 8).alias("unused_kb"))


def index_fragmentation(index_snapshots: DataFrame, min_pages: int = 8) -> DataFrame:
    """Fragmentation, leaf pages and range scans of index partitions above ``min_pages``."""
    df = index_snapshots.where((F.col("index_id") > 0) & (F.col("leaf_page_count") > min_pages))
    return df.dropDuplicates().select(
        *INDEX_KEY, "partition_number", "schema_name", "table_name", "index_name",
        "fragmentation_pct", F.col("leaf_page_count").alias("page_count"), "range_scans")


def index_size(index_snapshots: DataFrame) -> DataFrame:
    """Per index and capture: summed records, pages and depth; MB and mean record size."""
    agg = index_snapshots.dropDuplicates().groupBy(*INDEX_KEY).agg(
        F.sum("row_count").alias("records"), F.sum("used_pages").alias("pages"),
        F.sum("index_depth").cast("bigint").alias("depth"),
        F.avg("avg_record_bytes").alias("avg_record_bytes"))
    return agg.select(*INDEX_KEY, "records", "pages", "depth", _mb(F.col("pages")).alias("size_mb"),
                      "avg_record_bytes")


def index_usage(index_snapshots: DataFrame) -> DataFrame:
    """Per index of user tables: usage, reads, writes, page splits and whether it costs more
    than it serves (leaf writes above range scans plus lookups). Partitions are summed first.
    """
    agg = user_indexes(index_snapshots).groupBy(*INDEX_KEY).agg(
        F.max("index_name").alias("index_name"), F.max("index_type").alias("index_type"),
        (F.count("user_seeks") > 0).alias("has_usage"),
        F.sum(F.col("user_seeks") + F.col("user_scans") + F.col("user_lookups")).alias("_reads"),
        F.sum("user_updates").alias("_writes"),
        F.sum("user_lookups").alias("_lookups"),
        F.sum(F.col("leaf_inserts") + F.col("leaf_updates") + F.col("leaf_deletes")).alias("leaf_writes"),
        F.sum(F.col("nonleaf_inserts") + F.col("nonleaf_updates")
              + F.col("nonleaf_deletes")).alias("nonleaf_writes"),
        F.sum("leaf_allocations").alias("leaf_splits"),
        F.sum("nonleaf_allocations").alias("nonleaf_splits"),
        F.sum("range_scans").alias("range_scans"),
        F.sum("used_pages").alias("_pages"), F.sum("index_depth").cast("bigint").alias("depth"))
    expensive = (F.col("index_id") > 0) & (
        F.col("leaf_writes") > F.col("range_scans") + F.coalesce(F.col("_lookups"), F.lit(0)))
    return agg.select(
        *INDEX_KEY, "index_name", "index_type", "has_usage",
        F.when(F.col("has_usage"), F.col("_reads")).alias("user_reads"),
        F.when(F.col("has_usage"), F.col("_writes")).alias("user_writes"),
        "leaf_writes", "nonleaf_writes", "leaf_splits", "nonleaf_splits", "range_scans",
        expensive.alias("expensive"), _mb(F.col("_pages")).alias("size_mb"), "depth")


def index_maintenance_worklist(index_snapshots: DataFrame, mode: str = "IDX_ALL") -> DataFrame:
    """Partitions to reorganize or rebuild now.

    Reorganize when 10 <= fragmentation <= 30 on at least 1000 pages, or mode IDX_REORG;
    otherwise rebuild when fragmentation > 30 on at least 1000 pages, or mode IDX_REBUILD.
    """
    latest = latest_rows(index_snapshots, ["server"], "capture_ts")
    df = latest.where((F.col("index_id") > 0) & ~F.col("is_ms_shipped")).dropDuplicates()
    frag, pages = F.col("fragmentation_pct"), F.col("leaf_page_count")
    reorg = (frag.between(10, 30) & (pages >= 1000)) | F.lit(mode == "IDX_REORG")
    rebuild = ((frag > 30) & (pages >= 1000)) | F.lit(mode == "IDX_REBUILD")
    action = F.when(F.coalesce(reorg, F.lit(False)), "REORGANIZE").when(
        F.coalesce(rebuild, F.lit(False)), "REBUILD")
    return df.select(
        "server", "capture_ts", "db_name", "schema_name", "table_name", "index_name",
        "object_id", "index_id", "partition_number", "fragmentation_pct",
        F.col("leaf_page_count").alias("page_count"), action.alias("action")
    ).where(F.col("action").isNotNull())


def unused_indexes(index_snapshots: DataFrame) -> DataFrame:
    """Nonclustered indexes of user tables with no usage in any capture, with latest size and writes."""
    df = user_indexes(index_snapshots).where(F.col("index_id") >= 2)
    key = ["server", "db_name", "object_id", "index_id"]
    per_capture = df.groupBy(*key, "capture_ts").agg(
        F.count("user_seeks").alias("_used"),
        F.max("schema_name").alias("schema_name"), F.max("table_name").alias("table_name"),
        F.max("index_name").alias("index_name"),
        F.sum("used_pages").alias("_pages"),
        F.sum(F.col("leaf_inserts") + F.col("leaf_updates") + F.col("leaf_deletes")).alias("leaf_writes"))
    latest = F.struct("schema_name", "table_name", "index_name", "_pages", "leaf_writes")
    per_index = per_capture.groupBy(*key).agg(
        F.count(F.lit(1)).alias("captures"), F.sum("_used").alias("_used"),
        F.max_by(latest, "capture_ts").alias("l"))
    return per_index.where(F.col("_used") == 0).select(
        *key, "l.schema_name", "l.table_name", "l.index_name", "captures",
        _mb(F.col("l._pages")).alias("size_mb"), F.col("l.leaf_writes").alias("leaf_writes"))


STATISTIC_KEY = ["server", "capture_ts", "db_name", "object_id", "stats_id"]


def statistics_inventory(statistics: DataFrame) -> DataFrame:
    """A row per statistic and column of user tables and capture, with the last update time."""
    df = statistics.where(~F.col("is_ms_shipped")).dropDuplicates(STATISTIC_KEY)
    return df.select(*STATISTIC_KEY, "schema_name", "table_name", "stats_name", "last_updated",
                     F.posexplode("columns").alias("position", "column_name")).withColumn(
        "position", F.col("position") + 1)


def statistics_worklist(statistics: DataFrame, dbs: DataFrame, as_of=None, full_scan: bool = False) -> DataFrame:
    """Statistics not created by an index that are due for an update, on the databases in scope.

    Due are those never updated, and those whose table changed since by as many rows as let
    the engine itself call a statistic stale: 500 and a fifth of the rows, or the root of a
    thousand times the rows, whichever is less. ``scan`` says how to update them.
    """
    own = statistics.where(~F.col("is_ms_shipped")).join(
        dbs.select("server", "db_name").distinct(), ["server", "db_name"], "left_semi")
    latest = latest_rows(own, ["server"], "capture_ts", as_of).where(~F.col("is_index_created"))
    due = latest.where("""last_updated is null or modifications > 0
                          and modifications >= least(500 + 0.2d * row_count, sqrt(1000d * row_count))""")
    return due.dropDuplicates(STATISTIC_KEY).select(
        *STATISTIC_KEY, "schema_name", "table_name", "stats_name", "last_updated", "row_count", "modifications",
        F.lit("FULLSCAN" if full_scan else "DEFAULT").alias("scan"))


def redundant_indexes(statistics: DataFrame, constraints: DataFrame) -> DataFrame:
    """Nonclustered indexes whose key another one of the table begins with, at each server's latest capture.

    Of two indexes with the same key the later one is redundant. Indexes that back a primary
    key or unique constraint are never redundant, but may cover others.
    """
    table = ["server", "db_name", "object_id"]
    indexes = latest_rows(statistics, ["server"], "capture_ts").where(
        "is_index_created and not is_ms_shipped and stats_id >= 2 and size(columns) > 0").dropDuplicates(STATISTIC_KEY)
    backing = latest_rows(constraints, ["server"], "capture_ts").where(
        F.col("constraint_type").isin("PRIMARY KEY", "UNIQUE")).select(*table, F.col("constraint_name").alias("stats_name"))
    first = F.expr("columns[0]").alias("_first")
    others = indexes.select(*table, first, F.col("stats_id").alias("covering_id"), F.col("stats_name").alias("covering_index"),
                            F.col("columns").alias("covering_columns"))
    own = indexes.join(backing, table + ["stats_name"], "left_anti").select(
        *table, first, "stats_id", "schema_name", "table_name", F.col("stats_name").alias("index_name"), "columns")
    covered = own.join(others, table + ["_first"]).where("""
        stats_id != covering_id and slice(covering_columns, 1, size(columns)) = columns
        and (size(covering_columns) > size(columns) or stats_id > covering_id)""")
    return covered.select(*table, "stats_id", "covering_id", "schema_name", "table_name", "index_name", "columns",
                          "covering_index", "covering_columns")


def unindexed_foreign_keys(constraints: DataFrame, statistics: DataFrame) -> DataFrame:
    """Foreign keys whose columns no index of their table begins with (in any order), with the table's rows."""
    table = ["server", "db_name", "object_id"]
    keys = latest_rows(constraints, ["server"], "capture_ts").where(
        "constraint_type = 'FOREIGN KEY' and size(columns) > 0").dropDuplicates(table + ["constraint_name"])
    latest = latest_rows(statistics, ["server"], "capture_ts")
    indexes = latest.where("is_index_created").select(*table, F.col("columns").alias("_index"))
    wanted = keys.withColumn("_wanted", F.array_sort(F.array_distinct("columns")))
    same = [wanted[c] == indexes[c] for c in table]
    bare = wanted.join(indexes, [*same, F.expr("array_sort(slice(_index, 1, size(_wanted))) = _wanted")], "left_anti")
    rows = latest.groupBy(*table).agg(F.max("row_count").alias("row_count"))
    return bare.join(rows, table, "left").select(
        *table, "constraint_name", "schema_name", "table_name", "columns", "referenced_schema", "referenced_table", "row_count")


# ---------------------------------------------------------------------------------------
# Files
# ---------------------------------------------------------------------------------------

def file_captures(file_samples: DataFrame) -> DataFrame:
    """The first sample of each (server, run) of the file sampler, one row per file."""
    first = file_samples.groupBy("server", "run_id").agg(F.min("sample_ts").alias("sample_ts"))
    return (file_samples.join(first, ["server", "run_id", "sample_ts"], "left_semi")
            .dropDuplicates(["server", "run_id", "db_id", "file_id"]))


def file_space(file_samples: DataFrame, db_snapshots: DataFrame) -> DataFrame:
    """Size, used and free KB of every database file at each capture, with drive, type and filegroup.

    Usage is known when the database's latest state at the capture is ONLINE and MULTI_USER
    and the file reports used pages; otherwise usage, type and filegroup stay null.
    """
    caps = file_captures(file_samples)
    state = db_snapshots.select("server", "capture_ts", "db_id", "status", "user_access")
    caps = as_of_join(caps, state, ["server", "db_id"], "sample_ts", "capture_ts",
                      ["status", "user_access"], prefix="_db_")
    known = ((F.col("_db_status") == "ONLINE") & (F.col("_db_user_access") == "MULTI_USER")
             & F.col("used_pages").isNotNull())
    known = F.coalesce(known, F.lit(False))
    size_kb = F.col("size_pages") * 8
    used_kb = F.col("used_pages") * 8
    return caps.select(
        "server", "run_id", F.col("sample_ts").alias("capture_ts"),
        F.to_date("sample_ts").alias("capture_date"), "db_id", "db_name", "file_id",
        "logical_name", F.upper(F.substring("physical_path", 1, 1)).alias("drive"),
        size_kb.alias("size_kb"), F.when(known, used_kb).alias("used_kb"),
        F.when(known, size_kb - used_kb).alias("free_kb"),
        F.when(known, F.when(F.col("file_type") == "ROWS", "Data")
               .when(F.col("file_type") == "LOG", "Log")).alias("file_type"),
        F.when(known, F.when(F.col("file_type") == "LOG", "NA").otherwise(F.col("filegroup")))
         .alias("filegroup"),
        F.col("filegroup").alias("source_filegroup"))


FILE_HISTORY_KEY = ["server", "db_name", "filegroup", "logical_name"]


def merge_file_history(captures: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Last-known state per (server, db_name, filegroup, logical_name), merged in capture order.

    ``captures`` are file_space rows (with ``source_filegroup``); ``state`` a previous result
    of this function. Matched files take the values of their latest capture, even nulls;
    new files are inserted; vanished files keep their last values. Within one capture the
    greater file id wins. The merge is an aggregate by key (max by capture time), so it is
    the same however the captures are batched, and merging a capture again changes nothing.
    """
    rows = captures.select(
        "server", "db_name", F.col("source_filegroup").alias("filegroup"), "logical_name",
        "drive", "file_type", "size_kb", "used_kb",
        F.col("capture_date").alias("first_seen"), F.col("capture_date").alias("last_active"),
        F.col("capture_ts").alias("recorded_ts"), F.col("file_id").cast("int").alias("_file_id"))
    if state is not None:
        rows = rows.unionByName(state.withColumn("_file_id", F.lit(None).cast("int")))
    latest = F.struct("drive", "file_type", "size_kb", "used_kb", "last_active", "recorded_ts")
    order = F.struct("recorded_ts", F.coalesce("_file_id", F.lit(-1)))
    merged = rows.groupBy(*FILE_HISTORY_KEY).agg(
        F.min("first_seen").alias("first_seen"), F.max_by(latest, order).alias("l"))
    return merged.select(
        *FILE_HISTORY_KEY, "l.drive", "l.file_type", "l.size_kb", "l.used_kb", "first_seen",
        "l.last_active", "l.recorded_ts")


def database_list(file_history: DataFrame) -> DataFrame:
    """Distinct databases of the file history with the dates first and last seen."""
    return file_history.groupBy("server", "db_name").agg(
        F.min("first_seen").alias("created"), F.max("last_active").alias("last_active"))


def file_growth_by_day(file_samples: DataFrame) -> DataFrame:
    """Daily allocated size of each file and its growth since its previous day with data."""
    day = file_samples.groupBy("server", "db_id", "file_id", F.to_date("sample_ts").alias("day")).agg(
        (F.max("size_pages") * 8).alias("size_kb"),
        F.max_by("logical_name", "sample_ts").alias("logical_name"))
    w = Window.partitionBy("server", "db_id", "file_id").orderBy("day")
    return day.select("server", "db_id", "file_id", "day", "logical_name", "size_kb",
                      (F.col("size_kb") - F.lag("size_kb").over(w)).alias("growth_kb"))


# ---------------------------------------------------------------------------------------
# Backups
# ---------------------------------------------------------------------------------------

BACKUP_SUFFIX = {"FULL": ".bak", "DIFF": "_Diff.bak", "LOG": ".trn"}


def backup_worklist(db_snapshots: DataFrame, as_of, directory: str, scope: str = "ALL",
                    action: str = "FULL") -> DataFrame:
    """Per database in scope, the file a full, differential or log backup taken at ``as_of``
    would write: directory, server tag, database name, 24-hour stamp and suffix.
    """
    ref = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp_ntz")
    dbs = latest_rows(db_snapshots, ["server"], "capture_ts", ref).dropDuplicates()
    dbs = dbs.where(F.col("has_db_access") & ~F.lower("db_name").contains("tempdb"))
    if scope == "USER":
        dbs = dbs.where(~F.col("is_system"))
    elif scope == "SYSTEM":
        dbs = dbs.where(F.col("is_system"))
    elif scope != "ALL":
        raise ValueError(f"unknown scope {scope!r}")
    sep = "" if directory.endswith("\\") else "\\"
    tag = F.translate(F.replace(F.col("server"), F.lit("\\"), F.lit("_")), "[]", "")
    path = F.concat(F.lit(directory + sep), tag, F.col("db_name"),
                    F.date_format(ref, "yyyyMMddHHmmss"), F.lit(BACKUP_SUFFIX[action]))
    return (dbs.select("server", "db_name", F.lit(action).alias("action"), path.alias("path"))
            .dropDuplicates(["server", "db_name"]))


def expired_backup_files(backups: DataFrame, as_of, backup_days: int,
                         report_days: int) -> DataFrame:
    """Backup and report files whose age in whole elapsed days reaches the retention limit."""
    ref = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp_ntz")
    files = (backups.where(F.col("finished").isNotNull())
             .groupBy("server", "device_path").agg(F.max("finished").alias("last_write")))
    age = F.timestamp_diff("DAY", F.col("last_write"), ref)
    is_report = F.lower("device_path").endswith(".log")
    out = files.select("server", "device_path", "last_write", age.alias("age_days"),
                       F.when(is_report, "report").otherwise("backup").alias("kind"))
    limit = F.when(F.col("kind") == "report", report_days).otherwise(backup_days)
    return out.where(F.col("age_days") >= limit)


def backup_status(db_snapshots: DataFrame, backups: DataFrame, as_of=None) -> DataFrame:
    """Per database of the latest capture: last full, differential and log backup start and
    calendar days since each. Without ``as_of`` each server is judged at its latest capture.
    """
    dbs = latest_rows(db_snapshots, ["server"], "capture_ts", as_of).dropDuplicates(["server", "db_name"])
    dbs = dbs.where(F.lower(F.rtrim("db_name")) != "tempdb")
    if as_of is None:
        dbs = dbs.withColumn("_as_of", F.col("capture_ts"))
    else:
        dbs = dbs.withColumn("_as_of", F.lit(as_of).cast("timestamp_ntz"))
    cutoff = bounded_broadcast(dbs.select("server", "_as_of").distinct())
    b = (backups.select("server", "db_name", "backup_type", "started")
         .join(cutoff, "server").where(F.col("started") <= F.col("_as_of"))
         .groupBy("server", "db_name").agg(
             F.max(F.when(F.col("backup_type") == "D", F.col("started"))).alias("last_full"),
             F.max(F.when(F.col("backup_type") == "I", F.col("started"))).alias("last_diff"),
             F.max(F.when(F.col("backup_type") == "L", F.col("started"))).alias("last_log")))
    out = dbs.select("server", "db_name", "recovery_model", "_as_of").join(b, ["server", "db_name"], "left")

    def age(c):
        return F.datediff(F.to_date("_as_of"), F.to_date(c)).cast("int")

    return out.select("server", "db_name", "recovery_model", "last_full", "last_diff", "last_log",
                      age("last_full").alias("full_age_days"), age("last_diff").alias("diff_age_days"),
                      age("last_log").alias("log_age_days"))


def drive_growth_headroom(file_samples: DataFrame) -> DataFrame:
    """Free space that each drive needs for all its database files to grow once more: (host, drive, files, full_files, growth_bytes).

    Each server counts with its latest run, and each file there with its last sample; all instances of a host share its
    drives. A file's next growth stops at its maximum size; full_files can't grow at all. Files on a share or another path
    without a drive letter are left out.
    """
    latest = file_samples.groupBy("server").agg(F.max(F.struct("sample_ts", "run_id")).alias("_last")).select(
        "server", F.col("_last.run_id").alias("run_id"))
    fields = ["sample_ts", "physical_path", "size_pages", "max_size_pages", "growth", "is_percent_growth"]
    files = file_samples.join(latest, ["server", "run_id"], "left_semi").groupBy("server", "db_id", "file_id").agg(
        F.max(F.struct(*fields)).alias("f")).select("server", "f.*")
    step = F.expr("case when is_percent_growth then size_pages * growth div 100 else growth end")
    room = F.when(F.col("max_size_pages") > 0, F.col("max_size_pages") - F.col("size_pages"))
    growth = F.greatest(F.least(step, room), F.lit(0)).cast("bigint")  # least() passes over a missing limit
    placed = files.select(F.upper(F.substring_index("server", "\\", 1)).alias("host"),
                          F.upper(F.regexp_extract("physical_path", "^[A-Za-z]:", 0)).alias("drive"), growth.alias("_growth"))
    return placed.where("drive != ''").groupBy("host", "drive").agg(
        F.count(F.lit(1)).alias("files"), F.count_if(F.col("_growth") == 0).alias("full_files"),
        (F.sum("_growth") * PAGE_BYTES).alias("growth_bytes"))
