"""Schemas of the input tables and readers for a folder of Parquet tables.

Every raw box field is text, exactly as the boxes send it. The schemas are
declared, never inferred, so a scan costs no inference pass and column
pruning reaches the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from viewlens.session import spread

RAW_FIELDS = [
    "mac",
    "eventdate",
    "eventtime",
    "chname",
    "program_id",
    "geo_location",
    "code",
    "sat",
    "ts",
    "indextime",
]

TUNE_EVENTS_FIELDS = RAW_FIELDS + ["source_file"]

TUNE_EVENTS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TUNE_EVENTS_FIELDS])

PROGRAMS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("program_id", "program_name", "genre")]
)

EVENT_DOCUMENTS_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

GRID_FIELDS = [
    "MAC_ID",
    "datetime",
    "channel",
    "program_id",
    "latitude",
    "longitude",
    "code",
    "sat",
    "ts",
    "indextime",
    "program_name",
    "genre",
]

GRID_SCHEMA = T.StructType(
    [
        T.StructField("MAC_ID", T.StringType()),
        T.StructField("datetime", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("program_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("code", T.StringType()),
        T.StructField("sat", T.StringType()),
        T.StructField("ts", T.StringType()),
        T.StructField("indextime", T.StringType()),
        T.StructField("program_name", T.StringType()),
        T.StructField("genre", T.StringType()),
    ]
)

WAREHOUSE_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.TimestampNTZType() if f.name == "datetime" else f.dataType)
        for f in GRID_SCHEMA.fields
    ]
)

#: Bytes of files that one task reads. Event text shrinks ten times and more in Parquet, and a task
#: sorts all rows that it reads, so the usual 128 MB would take gigabytes of its memory.
SCAN_BYTES = 32 * 2**20
SCAN_SETTING, USUAL_SCAN = "spark.sql.files.maxPartitionBytes", "134217728b"

SCHEMAS = {
    "tune_events": TUNE_EVENTS_SCHEMA,
    "programs": PROGRAMS_SCHEMA,
    "event_documents": EVENT_DOCUMENTS_SCHEMA,
    "viewership_warehouse": WAREHOUSE_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet` with its declared schema, in tasks of bounded size.

    The session keeps that bound for later scans. One that the session was given stays.
    """
    if spark.conf.get(SCAN_SETTING) == USUAL_SCAN:
        spark.conf.set(SCAN_SETTING, SCAN_BYTES)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def tune_events(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "tune_events"))


def programs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "programs")


def event_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "event_documents"))


def viewership_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "viewership_warehouse")
