"""Keep daily outputs equal to a full recompute while events arrive in batches.

A box's state lasts until its next event, so a late event can change days that
were already published: it ends the state that was running before it (however
old) and starts a new one that runs until the box's next kept minute. No date
is ever final, and no watermark can bound the state.

An output is therefore kept as sums over day spans. A batch adds the spans that
it brings about and takes off those that it ends, which are the ones next to its
events. To find them, it reads only the days on which it has events, and of all
other days the first and last event of each box:

    <root>/kept/batch=<id>/day=<d>/    kept events of one batch, reduced within it
    <root>/edges/batch=<id>/           first and last of them per box and day
    <root>/changes/<output>/batch=<id>/  what the batch changed in the output's sums
    <root>/<output>/date=<d>/          published outputs, one folder per date
    <root>/done/batch=<id>/            marker written after the batch was published

Only the dates whose sums changed are published anew (dynamic partition
overwrite). A batch looks at earlier batches only and writes its own folders
with overwrite, so running it again (after a stop) replaces its own rows
instead of adding them.

Every `compact_every` batches the edges and sums so far are saved as one folder
each (`<root>/merged/<name>/upto=<id>/`, complete once `<root>/compacted/upto=<id>/`
exists), so a long-running stream does not read every folder it ever wrote.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlens.functions.columns import SECONDS_PER_DAY
from viewlens.operators import metrics, timeline
from viewlens.settings import DEFAULT_RULES, GridRules
from viewlens.sources.files import unsorted_folders

#: What decides between events of one minute. `ts`, the last, is in no output.
EVENT_FIELDS = ["event_secs", "indextime", *[c for c in timeline.TIE_BREAK_FIELDS if c != "ts"]]
KEPT_SCHEMA = (
    f"mac string, minute_secs long, event struct<event_secs: long, {', '.join(f'{c}: string' for c in EVENT_FIELDS[1:])}>, day int, batch int"
)
BATCH = T.StructField("batch", T.IntegerType())
#: Up to this many boxes and days of a batch, a number each, are sent to all tasks.
TOUCHED_ROWS = 2_000_000


@dataclass(frozen=True)
class Output:
    """An output kept as sums.

    changes: adds up day spans, each times its `counts`, to columns `sums` per `keys` and date.
    publish: turns the sums of whole dates into rows with a `date`.
    """

    keys: tuple[str, ...]
    sums: tuple[str, ...]
    changes: Callable[[DataFrame], DataFrame]
    publish: Callable[[DataFrame], DataFrame]

    def total(self, changes: DataFrame) -> DataFrame:
        totals = changes.groupBy(*self.keys, "date").agg(*[F.sum(c).alias(c) for c in self.sums])
        return totals.where(" or ".join(f"{c} != 0" for c in self.sums))


HOURS = Output(
    ("channel",),
    ("total_minutes", "spans"),
    metrics.channel_minute_changes,
    lambda sums: metrics.hours_of(sums.where("spans > 0")),
)
RATINGS = Output(
    ("channel", "t"),
    ("dv", "dp"),
    metrics.audience_changes,
    lambda sums: metrics.ratings_of(metrics.segments_of(sums)).withColumnRenamed("view_date", "date"),
)


class TimelineStore:
    def __init__(
        self, spark: SparkSession, root: str, rules: GridRules = DEFAULT_RULES, compact_every: int = 8
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rules = rules
        self.compact_every = compact_every

    # --- progress ----------------------------------------------------------

    def done_batches(self) -> DataFrame:
        try:
            return self.spark.read.parquet(f"{self.root}/done")
        except AnalysisException:
            return self.spark.createDataFrame([], "batch long, label string")

    def is_done(self, batch_id: int) -> bool:
        return not self.done_batches().where(F.col("batch") == batch_id).isEmpty()

    def done_ids(self) -> set[int]:
        """Ids of the batches already published (one small row per batch)."""
        return {r.batch for r in self.done_batches().select("batch").collect()}

    def _mark_done(self, batch_id: int, label: str) -> None:
        marker = self.spark.createDataFrame([(label,)], "label string")
        marker.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/done/batch={batch_id}")

    def _compacted(self, before: int) -> int:
        """The newest batch before this one up to which edges and sums are merged, else -1."""
        try:
            marks = self.spark.read.parquet(f"{self.root}/compacted")
        except AnalysisException:
            return -1
        return marks.where(F.col("upto") < before).agg(F.coalesce(F.max("upto"), F.lit(-1))).first()[0]

    def _so_far(self, name: str, schema, end: int, compacted: int) -> DataFrame:
        """Rows of `edges` or of an output's changes from the batches before `end`."""
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        rows = rows.where((F.col("batch") > compacted) & (F.col("batch") < end)).drop("batch")
        if compacted < 0:
            return rows
        return rows.unionByName(self.spark.read.schema(rows.schema).parquet(f"{self.root}/merged/{name}/upto={compacted}"))

    # --- kept events -------------------------------------------------------

    def _keep(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Save the batch's kept events and their edges; returns the edges."""
        fresh = timeline.kept_events(events, self.rules).select(
            "mac", "minute_secs", F.struct(*EVENT_FIELDS).alias("event"), F.floor(F.col("minute_secs") / SECONDS_PER_DAY).cast("int").alias("day")
        )
        with unsorted_folders(self.spark):
            fresh.write.mode("overwrite").partitionBy("day").parquet(f"{self.root}/kept/batch={batch_id}")
        _edges(self._kept().where(F.col("batch") == batch_id)).write.mode("overwrite").parquet(f"{self.root}/edges/batch={batch_id}")
        return self.spark.read.schema(KEPT_SCHEMA).parquet(f"{self.root}/edges").where(F.col("batch") == batch_id)

    def _kept(self) -> DataFrame:
        return self.spark.read.schema(KEPT_SCHEMA).parquet(f"{self.root}/kept")

    def _changed_intervals(self, edges: DataFrame, batch_id: int, compacted: int) -> DataFrame:
        """Intervals that the batch brought about (`counts` = 1) or ended (-1).

        Between a box's first and last event of a day without new events nothing changes, so these
        two stand for the day: what lies between them is the same before and after the batch.
        """
        of_day = F.xxhash64("mac", "day").alias("of_day")  # equal ones of other boxes only add rows that do not change
        touched = edges.select(of_day.alias("of_day"), "day").distinct()
        size = touched.agg(F.count("*").alias("rows"), F.collect_set("day").alias("days")).first()
        earlier = self._kept().where((F.col("batch") < batch_id) & F.col("day").isin(size.days))
        if size.rows <= TOUCHED_ROWS:
            earlier = earlier.join(F.broadcast(touched.select("of_day")), of_day == F.col("of_day"), "left_semi")
        columns = ["mac", "minute_secs", "event"]
        known = earlier.select(columns).unionByName(self._so_far("edges", KEPT_SCHEMA, batch_id, compacted).select(columns))
        fresh = self._kept().where(F.col("batch") == batch_id).select(*columns, F.lit(True).alias("fresh"))
        minutes = (
            known.withColumn("fresh", F.lit(False))
            .unionByName(fresh)
            .repartition("mac")
            .groupBy("mac", "minute_secs")
            .agg(F.max(F.when(~F.col("fresh"), F.col("event"))).alias("old"), F.max("event").alias("new"))
            .withColumn("old_secs", F.when(F.col("old").isNotNull(), F.col("minute_secs")))
        )
        w = Window.partitionBy("mac").orderBy("minute_secs")
        old_next = F.expr("lead(old_secs) ignore nulls over (partition by mac order by minute_secs)")
        version = lambda counts, event, following, first: F.struct(
            F.lit(counts).alias("counts"), F.col(event).alias("event"), F.col(following).alias("following"), F.col(first).alias("is_first")
        )
        return (
            minutes.withColumns(
                {
                    "old_next": old_next,
                    "new_next": F.lead("minute_secs").over(w),
                    "old_first": F.min("old_secs").over(w) == F.col("minute_secs"),
                    "new_first": F.lag("minute_secs").over(w).isNull(),
                }
            )
            .where("not (old <=> new and old_next <=> new_next and old_first <=> new_first)")
            .select("mac", "minute_secs", F.explode(F.array(version(-1, "old", "old_next", "old_first"), version(1, "new", "new_next", "new_first"))).alias("v"))
            .where("v.event is not null")
            .select(
                F.col("mac").alias("MAC_ID"),
                F.col("minute_secs").alias("start_secs"),
                F.coalesce("v.following", F.col("minute_secs") + timeline.MINUTE).alias("end_secs"),
                F.col("v.following").isNull().alias("is_last"),
                "v.is_first",
                F.col("v.event.chname").alias("channel"),
                *[f"v.event.{c}" for c in ("program_id", "code", "sat")],
                "v.counts",
            )
        )

    # --- one batch ---------------------------------------------------------

    def apply(self, events: DataFrame, batch_id: int, outputs: dict[str, Output], label: str = "") -> None:
        """Add a batch of raw events and republish the dates it affects."""
        compacted = self._compacted(batch_id)
        edges = self._keep(events, batch_id)
        spans = timeline.day_spans(self._changed_intervals(edges, batch_id, compacted), self.rules)
        if len(outputs) > 1:
            spans = spans.persist()
        for name, output in outputs.items():
            changes = output.total(output.changes(spans))
            changes.write.mode("overwrite").parquet(f"{self.root}/changes/{name}/batch={batch_id}")
            self._publish(name, output, changes.schema, batch_id)
        spans.unpersist()
        self._mark_done(batch_id, label)
        if (batch_id + 1) % self.compact_every == 0:  # only what is done, as a stopped batch may come again with other events
            self._compact(outputs, batch_id, compacted)

    def _publish(self, name: str, output: Output, schema, batch_id: int) -> None:
        schema = T.StructType([*schema.fields, BATCH])
        changed = self.spark.read.schema(schema).parquet(f"{self.root}/changes/{name}").where(F.col("batch") == batch_id)
        dates = [r.date for r in changed.select("date").distinct().collect()]  # at most those of the span
        if not dates:
            return
        end = max(self.done_ids() | {batch_id}) + 1
        sums = self._so_far(f"changes/{name}", schema, end, self._compacted(end)).where(F.col("date").isin(dates))
        # A date is replaced only if rows are written for it, so each affected date gets a
        # marker row, which `published` leaves out: a date that lost all its rows ends up empty.
        markers = self.spark.createDataFrame([(d, True) for d in dates], "date date, _marker boolean")
        (
            output.publish(output.total(sums))
            .withColumn("_marker", F.lit(False))
            .unionByName(markers, allowMissingColumns=True)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date")
            .parquet(f"{self.root}/{name}")
        )

    def _compact(self, outputs: dict[str, Output], batch_id: int, compacted: int) -> None:
        merged = {"edges": _edges(self._so_far("edges", KEPT_SCHEMA, batch_id + 1, compacted))}
        for name, output in outputs.items():
            schema = self.spark.read.parquet(f"{self.root}/changes/{name}").schema
            merged[f"changes/{name}"] = output.total(self._so_far(f"changes/{name}", schema, batch_id + 1, compacted))
        for name, rows in merged.items():
            rows.write.mode("overwrite").parquet(f"{self.root}/merged/{name}/upto={batch_id}")
        self.spark.createDataFrame([(1,)], "ok int").write.mode("overwrite").parquet(f"{self.root}/compacted/upto={batch_id}")

    def published(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}").where(~F.col("_marker")).drop("_marker")


def _edges(kept: DataFrame) -> DataFrame:
    """The first and the last kept event of each box and day."""
    # Of several events in one minute the greatest is kept, so it has to win at either end.
    ends = [F.max(F.struct((sign * F.col("minute_secs")).alias("at"), "event")) for sign in (-1, 1)]
    return (
        kept.groupBy("mac", "day")
        .agg(F.array(*ends).alias("ends"))
        .select("mac", "day", F.explode(F.array_distinct("ends")).alias("e"))
        .select("mac", F.abs("e.at").alias("minute_secs"), "e.event", "day")
    )
