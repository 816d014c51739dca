"""Planning from recorded history: file capacity, restore chains, the effect of index maintenance, table load order."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.history import latest_rows

INDEX_PARTITION = ["server", "db_name", "object_id", "index_id", "partition_number"]


def file_capacity_forecast(file_samples: DataFrame) -> DataFrame:
    """Days left until each database file is full, from the straight line through its used space per day.

    Days without a reading of the used space don't count. A file without a maximum size, with
    fewer than two days or growing by less than 1 KB a day has no forecast; one that is over
    its maximum has 0 days left.
    """
    file = ["server", "db_id", "file_id"]
    days = file_samples.groupBy(*file, F.to_date("sample_ts").alias("day")).agg(
        (F.max("used_pages") * 8).alias("used"), F.max(F.struct("sample_ts", "max_size_pages")).alias("newest"))
    number = F.datediff("day", F.lit("2000-01-01").cast("date"))
    counted = F.expr("if(used is null, null, day)")
    files = days.groupBy(*file).agg(
        F.max(counted).alias("last_day"), F.max_by("used", counted).alias("used_kb"),
        (F.max("newest")["max_size_pages"] * 8).alias("max_kb"),
        F.when(F.count("used") > 1, F.regr_slope("used", number)).alias("kb_per_day"))
    return (files.where("last_day is not null")
            .withColumn("max_kb", F.expr("if(max_kb > 0, max_kb, null)"))
            .select(*file, "last_day", "used_kb", "max_kb", "kb_per_day",
                    F.expr("""case when max_kb is null or kb_per_day is null or kb_per_day < 1 then null
                                   when used_kb > max_kb then 0d
                                   else (max_kb - used_kb) / kb_per_day end""").alias("days_left")))


def restore_plan(db_snapshots: DataFrame, backups: DataFrame, as_of=None) -> DataFrame:
    """The backup files to restore, in order, for each database of its server's latest capture.

    The chain is the latest full backup, the latest differential that started after it, and
    all log backups from then on; copy-only, unfinished and later (``as_of``) backups are left
    out. A database without a full backup has one row with step 0.
    """
    key = ["server", "db_name"]
    databases = latest_rows(db_snapshots, ["server"], "capture_ts").select(*key).distinct().where("lower(db_name) != 'tempdb'")
    usable = backups.where("finished is not null and not is_copy_only")
    if as_of is not None:
        usable = usable.where(F.col("finished") <= F.lit(as_of).cast("timestamp_ntz"))
    usable = usable.select(*key, F.struct("started", "backup_set_id", "backup_type", "finished", "device_path").alias("b")).distinct()
    full = usable.where("b.backup_type = 'D'").groupBy(*key).agg(F.max("b").alias("base"))
    partial = (usable.where("b.backup_type = 'I'").join(full, key).where("b.started > base.finished")
               .groupBy(*key).agg(F.max("b").alias("differential")))
    chains = databases.join(full, key, "left").join(partial, key, "left")
    logs = (usable.where("b.backup_type = 'L'").join(chains, key)
            .where("b.started >= coalesce(differential.finished, base.finished)").select(*key, F.lit(2).alias("part"), "b"))
    heads = chains.select(*key, F.posexplode(F.array("base", "differential")).alias("part", "b")).where("part = 0 or b is not null")
    order = Window.partitionBy(*key).orderBy("part", "b.started", "b.backup_set_id")
    return heads.unionByName(logs).select(
        *key, F.when(F.col("b").isNull(), 0).otherwise(F.row_number().over(order)).alias("step"),
        "b.backup_set_id", "b.backup_type", "b.started", "b.finished", "b.device_path")


def index_rebuild_history(maintenance_log: DataFrame) -> DataFrame:
    """Fragmentation of each index partition before and after each maintenance window of its server.

    ``before`` is the last reading up to the window's start, ``after`` the first one from its
    end on, neither beyond the neighbouring windows. ``due`` is what the thresholds of the
    index work list ask for, ``action`` what was done. Windows meet readings by server and
    day, so that a server's long history is spread over many tasks.
    """
    log = maintenance_log.distinct()
    complete = " and ".join(f"{c} is not null" for c in INDEX_PARTITION)
    readings = log.where(f"entry_type = 'READING' and fragmentation_pct is not null and {complete}").select(
        *INDEX_PARTITION, F.to_date("started").alias("day"), F.col("started").alias("read_at"), "entry_id",
        F.struct("schema_name", "table_name", "index_name", F.col("fragmentation_pct").alias("pct"),
                 F.col("page_count").alias("pages")).alias("r"))
    windows = log.where("entry_type = 'WINDOW'").select("server", F.col("entry_id").alias("window_id"), "started", "finished")
    starts = windows.select("server", "started").distinct()
    in_order = Window.partitionBy("server").orderBy("started")
    starts = starts.select("server", "started", F.lag("started").over(in_order).alias("previous"),
                           F.lead("started").over(in_order).alias("next"))
    span = readings.groupBy("server").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    spans = windows.join(starts, ["server", "started"]).join(span, "server")

    def days(first: str, last: str) -> Column:
        return F.expr(f"explode(if({first} <= {last}, sequence({first}, {last}), array()))").alias("day")

    before = (spans.select("*", days("greatest(date(previous), first_day)", "least(date(started), last_day)"))
              .join(readings, ["server", "day"]).where("read_at <= started and (previous is null or read_at > previous)")
              .groupBy("window_id", *INDEX_PARTITION).agg(F.max_by("r", F.struct("read_at", "entry_id")).alias("b")))
    after = (spans.where("finished is not null")
             .select("*", days("greatest(date(finished), first_day)", "least(date(next), last_day)"))
             .join(readings, ["server", "day"]).where("read_at >= finished and (next is null or read_at <= next)")
             .groupBy("window_id", *INDEX_PARTITION).agg(F.min_by("r", F.struct("read_at", -F.col("entry_id"))).alias("a")))
    done = log.where("entry_type in ('REORGANIZE', 'REBUILD')").groupBy("window_id", *INDEX_PARTITION).agg(
        F.max_by(F.struct("entry_type", F.col("finished").isNotNull().alias("completed")), "entry_id").alias("d"))
    key = ["window_id", *INDEX_PARTITION]
    both = before.join(after, key, "full").join(done, key, "left").join(windows, ["server", "window_id"])
    names = [F.when(F.col("b").isNotNull(), F.col(f"b.{c}")).otherwise(F.col(f"a.{c}")).alias(c)
             for c in ("schema_name", "table_name", "index_name")]
    return both.select(
        "server", "window_id", "started", "finished", "db_name", *names, "object_id", "index_id", "partition_number",
        F.col("b.pct").alias("before_pct"), F.col("b.pages").alias("before_pages"),
        F.col("a.pct").alias("after_pct"), F.col("a.pages").alias("after_pages"),
        F.expr("case when b.pages >= 1000 and b.pct > 30 then 'REBUILD' when b.pages >= 1000 and b.pct >= 10 "
               "then 'REORGANIZE' else 'NONE' end").alias("due"),
        F.coalesce("d.entry_type", F.lit("NONE")).alias("action"), F.col("d.completed").alias("completed"))


def _cyclic(parents: dict, children: dict) -> set:
    """The nodes that can reach themselves: those in a strongly connected component of two or more."""
    order, seen = [], set()
    for root in parents:
        stack = [] if root in seen else [(root, iter(parents[root]))]
        seen.add(root)
        while stack:
            node, rest = stack[-1]
            step = next((p for p in rest if p not in seen), None)
            if step is None:
                order.append(node)
                stack.pop()
            else:
                seen.add(step)
                stack.append((step, iter(parents[step])))
    found, placed = set(), set()
    for root in reversed(order):
        if root in placed:
            continue
        group, todo = [], [root]
        placed.add(root)
        while todo:
            group.append(todo.pop())
            new = children[group[-1]] - placed
            placed |= new
            todo += new
        if len(group) > 1:
            found.update(group)
    return found


def _order_tables(tables: pa.Table, keys: pa.Table) -> pa.Table:
    """Levels of one database's tables."""
    names = list(zip(*(tables[c].to_pylist() for c in ("schema_name", "table_name")), strict=True))
    parents, children = {n: set() for n in names}, {n: set() for n in names}
    for schema, table, to_schema, to_table in zip(*(keys[c].to_pylist() for c in (
            "schema_name", "table_name", "referenced_schema", "referenced_table")), strict=True):
        child, parent = (schema, table), (to_schema, to_table)
        if child != parent and child in parents and parent in parents:
            parents[child].add(parent)
            children[parent].add(child)
    waiting = {n: len(p) for n, p in parents.items()}
    level, ready = {}, [n for n in names if not waiting[n]]
    for node in ready:  # grows while it is walked
        level[node] = max((level[p] + 1 for p in parents[node]), default=0)
        for child in children[node]:
            waiting[child] -= 1
            if not waiting[child]:
                ready.append(child)
    cyclic = _cyclic(parents, children)
    return pa.table({"server": tables["server"], "db_name": tables["db_name"],
                     "schema_name": tables["schema_name"], "table_name": tables["table_name"],
                     "level": pa.array([level.get(n) for n in names], pa.int32()),
                     "parents": pa.array([len(parents[n]) for n in names], pa.int64()),
                     "in_cycle": pa.array([n in cyclic for n in names], pa.bool_())})


def table_load_order(catalog_columns: DataFrame, table_constraints: DataFrame) -> DataFrame:
    """The level at which each table can be loaded: after all tables that its foreign keys refer to.

    Tables in a cycle of foreign keys, and those that depend on one, have no level. Each
    database is ordered in one task; its tables are as many as its catalog lists.
    """
    database = ["server", "db_name"]
    tables = latest_rows(catalog_columns, ["server"], "capture_ts").where("object_type = 'U'").select(
        *database, "schema_name", F.col("object_name").alias("table_name")).distinct()
    keys = latest_rows(table_constraints, ["server"], "capture_ts").where("constraint_type = 'FOREIGN KEY'").select(
        *database, "schema_name", "table_name", "referenced_schema", "referenced_table").distinct()
    return tables.groupBy(*database).cogroup(keys.groupBy(*database)).applyInArrow(
        _order_tables, "server string, db_name string, schema_name string, table_name string, level int, parents long, in_cycle boolean")
