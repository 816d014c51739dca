"""Load the access audit's CSV files into one stored table per entity, each file once.

Files lie in a folder per entity (``entity=Login/...``, at any depth below), with or without
a header line. A value is quoted where it needs it, with quotes doubled; an empty field is
null, a quoted empty one is empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.streaming.archive import archive_options, few_listing_tasks, load_and_archive

PRINCIPAL_COLUMNS = ("capture_date", "server", "db_name", "name", "type")
PERMISSION_COLUMNS = (*PRINCIPAL_COLUMNS, "state", "permission", "schema_name", "object_name", "column_name")
ENTITIES = {
    "ServerRole": PRINCIPAL_COLUMNS, "Login": PRINCIPAL_COLUMNS, "DatabaseRole": PRINCIPAL_COLUMNS,
    "SqlUser": PRINCIPAL_COLUMNS, "ServerPermission": PERMISSION_COLUMNS, "DatabasePermission": PERMISSION_COLUMNS,
    "ObjectPermission": PERMISSION_COLUMNS,
}
# The same options write and read such files; line breaks and outer blanks belong to the values.
CSV_FORMAT = {"escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
              "emptyValue": '""'}


def start_load(spark: SparkSession, entity: str, landing_dir: str, store_dir: str, archive_dir: str | None = None):
    """Start loading the new files of one entity; the query ends when all have been loaded.

    The stream's checkpoint beside the tables remembers loaded files, so a rerun takes new ones
    only. With ``archive_dir``, Spark moves the files of a finished batch there, by load date, once
    the next batch starts.
    """
    columns = ENTITIES[entity]
    reader = (spark.readStream.format("csv").schema(", ".join(f"{c} string" for c in columns)).options(**CSV_FORMAT)
              .option("emptyValue", "").option("nullValue", "\0")  # what an empty field reads as, apart from empty text
              .option("multiLine", True).option("recursiveFileLookup", True).options(**archive_options(archive_dir)))
    rows = reader.load(f"{landing_dir}/entity={entity}")
    # A header line holds the column's name where every record has a date.
    rows = rows.where("not capture_date <=> 'capture_date'").withColumn("capture_date", F.col("capture_date").cast("date"))
    return (rows.writeStream.format("parquet").option("checkpointLocation", f"{store_dir}/_loaded/{entity}")
            .trigger(availableNow=True).start(f"{store_dir}/{entity}"))


def load_audit_csv(spark: SparkSession, landing_dir: str, store_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Load all new files and return the rows of all stored tables, with null where an entity lacks a column.

    With ``archive_dir``, loaded files then lie in its folder of the load date; the landing folder keeps an empty one.
    """
    def start() -> list[StreamingQuery]:
        return [start_load(spark, entity, landing_dir, store_dir, archive_dir) for entity in ENTITIES]

    with few_listing_tasks(spark):
        if archive_dir:
            load_and_archive(start, {f"{landing_dir}/entity={e}": spark.createDataFrame([], "capture_date string") for e in ENTITIES}, "csv")
        else:
            for query in start():
                query.awaitTermination()
    loaded = None
    for entity, columns in ENTITIES.items():
        schema = "capture_date date, " + ", ".join(f"{c} string" for c in columns[1:])
        rows = spark.read.schema(schema).parquet(f"{store_dir}/{entity}").select(
            F.lit(entity).alias("entity"),
            *(F.col(c) if c in columns else F.lit(None).cast("string").alias(c) for c in PERMISSION_COLUMNS))
        loaded = rows if loaded is None else loaded.unionAll(rows)
    return loaded
