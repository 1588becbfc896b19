"""Jobs over minute tables that earlier runs have left. Each takes (spark, folder of input tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlens.operators import minute_tables
from viewlens.session import pin_utc
from viewlens.sources import tables


def minute_table_metrics(spark: SparkSession, folder: str, table: DataFrame | None = None) -> DataFrame:
    """Hours, average viewing, reach and rating points of the warehouse, or of any `table` of that shape."""
    pin_utc(spark)
    return minute_tables.minute_table_metrics(tables.viewership_warehouse(spark, folder) if table is None else table)
