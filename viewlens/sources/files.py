"""File sources and sinks: tab-separated text, date-partitioned Parquet and daily drops.

Tab-separated files round-trip exactly: NULL is written as the marker `\\N`, an
empty string as a quoted empty field, outer spaces are kept and fields holding
tabs, quotes or line breaks are quoted (read back with `multiLine`). A text that
looks like the NULL marker gets one more backslash in the file. Files are compressed
with gzip, since lines of neighbouring minutes differ little. Such a file is read by one
task, so each holds a bounded number of rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARKER = "\\N"

TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "encoding": "UTF-8",
}

OPEN_FILES_SETTING, OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters", 20

TSV_WRITE_OPTIONS = {**TSV_OPTIONS, "compression": "gzip", "maxRecordsPerFile": "2000000"}
TSV_READ_OPTIONS = {**TSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "emptyValue": ""}


def _each_text(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    quoted = lambda name: F.col("`" + name.replace("`", "``") + "`")
    return df.select(*[F.regexp_replace(quoted(c), pattern, replacement).alias(c) if c in texts else quoted(c) for c in df.columns])


def write_tsv(df: DataFrame, path: str) -> None:
    """Replace the folder at `path` with `df` as tab-separated text with a header."""
    _each_text(df, r"\A(\\+N)\z", r"\\$1").write.mode("overwrite").options(**TSV_WRITE_OPTIONS).csv(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a tab-separated folder with a header.

    With a schema, columns are matched by header name and typed; without one,
    every column is text. A folder that does not exist reads as zero rows of
    `schema` when one is given.
    """
    reader = spark.read.options(**TSV_READ_OPTIONS)
    plain = lambda df: _each_text(df, r"\A\\(\\+N)\z", "$1")
    if schema is None:
        return plain(reader.option("inferSchema", "false").csv(path))
    try:
        return plain(reader.option("enforceSchema", "false").schema(schema).csv(path))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


@contextmanager
def unsorted_folders(spark: SparkSession) -> Iterator[None]:
    """Within this, writers with a folder per value keep a file open for each of up to OPEN_FILES
    values, in place of sorting all rows of a task by that value first."""
    before = spark.conf.get(OPEN_FILES_SETTING)
    spark.conf.set(OPEN_FILES_SETTING, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_SETTING, before)


def write_grid_parquet(grid: DataFrame, path: str, dealt: bool = False) -> None:
    """Save the minute grid as Parquet with one folder per date of `datetime`.

    Rows are dealt by date first, so that not every task writes to every folder. Adaptive
    execution splits large dates and joins small ones, so a date gets few files of even size.
    A grid whose spans were `dealt` by date before they became minutes is written as it lies.
    """
    by_date = grid.withColumn("date", F.to_date("datetime"))
    if not dealt:
        by_date = by_date.hint("rebalance", "date")
    with unsorted_folders(grid.sparkSession):
        by_date.write.mode("overwrite").partitionBy("date").parquet(path)


def daily_drop_names(first: dt.date, last: dt.date, pattern: str = "events_{:%Y%m%d}.json") -> list[str]:
    """Names of the daily drops from `first` to `last` inclusive."""
    days = (last - first).days
    return [pattern.format(first + dt.timedelta(days=i)) for i in range(days + 1)]


def select_drops(events: DataFrame, names: list[str]) -> DataFrame:
    """Rows that arrived in the named drops (an IN filter the Parquet scan can push down)."""
    return events.where(F.col("source_file").isin(names))
