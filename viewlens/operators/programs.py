"""Program mapping: lookups, enrichment and mapping-quality reports.

The mapping is a small catalogue (a few thousand ids) that does not grow with
the event volume; lookups broadcast it after checking its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.session import bounded_broadcast

# Largest mapping we are willing to ship to every executor.
MAPPING_BROADCAST_ROWS = 2_000_000


def one_row_per_program(programs: DataFrame) -> DataFrame:
    """One deterministic mapping row per non-NULL id: the smallest program_name,
    then the smallest genre, in byte order with NULL last."""
    pick = F.struct(
        F.col("program_name").isNull(),
        F.col("program_name"),
        F.col("genre").isNull(),
        F.col("genre"),
    )
    return (
        programs.where(F.col("program_id").isNotNull())
        .groupBy("program_id")
        .agg(F.min(pick).alias("p"))
        .select("program_id", F.col("p.program_name").alias("program_name"), F.col("p.genre").alias("genre"))
    )


def lookup(df: DataFrame, mapping: DataFrame, columns=("program_name", "genre")) -> DataFrame:
    """Left-join mapping columns onto `df` by program_id; NULL ids never match.

    `mapping` may hold several rows per id, in which case rows multiply.
    """
    m = mapping.where(F.col("program_id").isNotNull()).select("program_id", *columns)
    return df.join(bounded_broadcast(m, MAPPING_BROADCAST_ROWS), "program_id", "left")


def enrich_programs(events: DataFrame, programs: DataFrame) -> DataFrame:
    """Every raw event with program name and genre by a plain left join."""
    cols = events.columns
    out = lookup(events, programs)
    return out.select(*cols, "program_name", "genre")


def unmatched_programs(events: DataFrame, programs: DataFrame) -> DataFrame:
    """Event program ids with no mapping row: how many events and boxes carry each."""
    known = programs.where(F.col("program_id").isNotNull()).select("program_id").distinct()
    return (
        events.where(F.col("program_id").isNotNull())
        .join(bounded_broadcast(known, MAPPING_BROADCAST_ROWS), "program_id", "left_anti")
        .groupBy("program_id")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("mac").alias("boxes"))
    )


def mapping_conflicts(programs: DataFrame) -> DataFrame:
    """Ids with two or more mapping rows: row count, distinct (name, genre)
    variants (NULL equal to NULL) and the distinct names in byte order."""
    variant = F.struct(F.col("program_name"), F.col("genre"))
    return (
        programs.where(F.col("program_id").isNotNull())
        .groupBy("program_id")
        .agg(
            F.count(F.lit(1)).alias("mapping_rows"),
            F.size(F.collect_set(variant)).cast("long").alias("variants"),
            F.array_sort(F.collect_set("program_name")).alias("names"),
        )
        .where(F.col("mapping_rows") >= 2)
    )
