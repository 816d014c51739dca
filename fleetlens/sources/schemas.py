"""Declared schemas of the landed collector tables.

Readers never infer: each table is read with the schema below, by column name, so a
collector that adds a column does not change what a job sees.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_DDL = {
    "wait_samples": """
        server STRING, run_id BIGINT, sample_ts TIMESTAMP_NTZ, wait_type STRING,
        waiting_tasks BIGINT, wait_ms BIGINT, max_wait_ms BIGINT, signal_wait_ms BIGINT,
        landed_ts TIMESTAMP_NTZ""",
    "session_samples": """
        server STRING, run_id BIGINT, sample_ts TIMESTAMP_NTZ, spid INT, ecid INT, status STRING,
        blocked INT, wait_code INT, wait_ms BIGINT, db_id INT, login STRING, nt_domain STRING,
        nt_user STRING, host STRING, program STRING, command STRING, cpu_ms BIGINT,
        physical_io BIGINT, memory_pages BIGINT, open_tran INT, is_system BOOLEAN,
        sql_handle BINARY, sql_text STRING, input_buffer STRING, landed_ts TIMESTAMP_NTZ""",
    "file_samples": """
        server STRING, run_id BIGINT, sample_ts TIMESTAMP_NTZ, db_id INT, db_name STRING,
        file_id INT, logical_name STRING, physical_path STRING, file_type STRING,
        filegroup STRING, size_pages BIGINT, used_pages BIGINT, max_size_pages BIGINT,
        growth INT, is_percent_growth BOOLEAN, num_reads BIGINT, num_writes BIGINT,
        bytes_read BIGINT, bytes_written BIGINT, io_stall_ms BIGINT, io_stall_read_ms BIGINT,
        io_stall_write_ms BIGINT""",
    "counter_samples": """
        server STRING, machine STRING, sample_ts TIMESTAMP_NTZ, category STRING,
        instance STRING, counter STRING, value DOUBLE, landed_ts TIMESTAMP_NTZ""",
    "db_snapshots": """
        server STRING, capture_ts TIMESTAMP_NTZ, db_id INT, db_name STRING, status STRING,
        user_access STRING, owner STRING, collation STRING, recovery_model STRING,
        compatibility_level INT, page_verify STRING, create_date TIMESTAMP_NTZ,
        is_system BOOLEAN, is_read_only BOOLEAN, is_auto_close_on BOOLEAN,
        is_auto_shrink_on BOOLEAN, has_db_access BOOLEAN, server_version INT,
        server_group STRING""",
    "backups": """
        backup_set_id BIGINT, server STRING, db_name STRING, backup_type STRING,
        started TIMESTAMP_NTZ, finished TIMESTAMP_NTZ, size_bytes BIGINT, device_path STRING,
        is_copy_only BOOLEAN""",
    "index_snapshots": """
        server STRING, capture_ts TIMESTAMP_NTZ, db_name STRING, schema_name STRING,
        table_name STRING, object_id INT, index_id INT, index_name STRING, index_type STRING,
        partition_number INT, row_count BIGINT, reserved_pages BIGINT, used_pages BIGINT,
        in_row_pages BIGINT, lob_pages BIGINT, overflow_pages BIGINT, leaf_page_count BIGINT,
        fragmentation_pct DOUBLE, avg_record_bytes DOUBLE, index_depth INT, range_scans BIGINT,
        leaf_inserts BIGINT, leaf_updates BIGINT, leaf_deletes BIGINT, leaf_allocations BIGINT,
        nonleaf_inserts BIGINT, nonleaf_updates BIGINT, nonleaf_deletes BIGINT,
        nonleaf_allocations BIGINT, user_seeks BIGINT, user_scans BIGINT, user_lookups BIGINT,
        user_updates BIGINT, last_user_seek TIMESTAMP_NTZ, last_user_scan TIMESTAMP_NTZ,
        last_user_lookup TIMESTAMP_NTZ, last_user_update TIMESTAMP_NTZ,
        stats_updated TIMESTAMP_NTZ, is_ms_shipped BOOLEAN""",
    "catalog_columns": """
        server STRING, capture_ts TIMESTAMP_NTZ, db_name STRING, schema_name STRING,
        object_name STRING, object_id INT, object_type STRING, is_ms_shipped BOOLEAN,
        column_id INT, column_name STRING, type_name STRING, max_length SMALLINT,
        is_nullable BOOLEAN, is_identity BOOLEAN, description STRING, definition STRING""",
    "agent_jobs": """
        server STRING, capture_ts TIMESTAMP_NTZ, job_id STRING, job_name STRING,
        job_enabled BOOLEAN, category STRING, description STRING, owner STRING,
        last_run_outcome INT, last_run_date INT, last_run_time INT, last_run_duration INT,
        last_outcome_message STRING, is_running BOOLEAN, schedule_id INT, schedule_name STRING,
        schedule_enabled BOOLEAN, freq_type INT, freq_interval INT, freq_subday_type INT,
        freq_subday_interval INT, freq_relative_interval INT, freq_recurrence_factor INT,
        active_start_date INT, active_end_date INT, active_start_time INT, active_end_time INT""",
    "job_history": """
        instance_id BIGINT, server STRING, job_id STRING, job_name STRING, step_id INT,
        step_name STRING, run_status INT, run_date INT, run_time INT, run_duration INT,
        retries_attempted INT, sql_message_id INT, sql_severity INT, message STRING""",
    "principals": """
        capture_date DATE, scope STRING, server STRING, db_name STRING, principal_name STRING,
        principal_type STRING, sid STRING, login_name STRING, has_access BOOLEAN,
        is_disabled BOOLEAN, is_fixed_role BOOLEAN, members ARRAY<STRING>""",
    "permissions": """
        capture_date DATE, server STRING, db_name STRING, class_desc STRING, state STRING,
        permission STRING, grantee STRING, grantee_type STRING, grantor STRING,
        schema_name STRING, object_name STRING, object_id INT, column_name STRING""",
    "statistics": """
        server STRING, capture_ts TIMESTAMP_NTZ, db_name STRING, schema_name STRING,
        table_name STRING, object_id INT, is_ms_shipped BOOLEAN, stats_id INT, stats_name STRING,
        is_auto_created BOOLEAN, is_index_created BOOLEAN, columns ARRAY<STRING>,
        last_updated TIMESTAMP_NTZ, row_count BIGINT, modifications BIGINT""",
    "table_constraints": """
        server STRING, capture_ts TIMESTAMP_NTZ, db_name STRING, schema_name STRING,
        table_name STRING, object_id INT, constraint_name STRING, constraint_type STRING,
        columns ARRAY<STRING>, referenced_schema STRING, referenced_table STRING,
        referenced_columns ARRAY<STRING>""",
    "table_triggers": """
        server STRING, capture_ts TIMESTAMP_NTZ, db_name STRING, trigger_schema STRING,
        trigger_name STRING, trigger_id INT, schema_name STRING, table_name STRING, object_id INT,
        is_disabled BOOLEAN""",
    "maintenance_log": """
        server STRING, entry_id BIGINT, entry_type STRING, window_id BIGINT, db_name STRING,
        schema_name STRING, table_name STRING, object_id INT, index_id INT, index_name STRING,
        partition_number INT, started TIMESTAMP_NTZ, finished TIMESTAMP_NTZ,
        fragmentation_pct DOUBLE, page_count BIGINT""",
}

TABLES = tuple(_DDL)


def schema_of(table: str) -> StructType:
    """The declared StructType of a landed table."""
    return StructType.fromDDL(" ".join(_DDL[table].split()))


def ddl_of(table: str) -> str:
    """The declared schema as a DDL string."""
    return " ".join(_DDL[table].split())
