"""How boxes move between channels: switches, spells, transitions and flow rank.

A box's grid rows are consecutive minutes, and its channel changes only where
one tuning interval ends and the next begins. So every question about
consecutive grid rows is answered at interval boundaries, on the interval table
(one row per kept event), never on the minute grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.columns import epoch_timestamp
from viewlens.session import materialize


def _changed(prev, cur):
    """Channel differs from the previous one; NULL against NULL is no change."""
    return ~F.equal_null(prev, cur)


def channel_switches(spans: DataFrame) -> DataFrame:
    """Switches per non-NULL box and date: grid rows whose channel differs from
    the box's previous grid row. The box's first row is not a switch."""
    at_interval_start = F.col("span_start") == F.col("start_secs")
    switch = at_interval_start & ~F.col("is_first") & _changed(F.col("prev_channel"), F.col("channel"))
    return (
        spans.where(F.col("MAC_ID").isNotNull())
        .groupBy("MAC_ID", "date")
        .agg(F.count_if(switch).cast("long").alias("switches"))
    )


def channel_spells(intervals: DataFrame) -> DataFrame:
    """Maximal runs of a box's consecutive grid minutes on one channel text
    (NULL is one value), across midnight. The NULL box is one box."""
    w = Window.partitionBy("MAC_ID").orderBy("start_secs")
    new_spell = F.when(F.col("is_first") | _changed(F.col("prev_channel"), F.col("channel")), 1).otherwise(0)
    numbered = intervals.withColumn(
        "spell", F.sum(new_spell).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return (
        numbered.groupBy("MAC_ID", "spell")
        .agg(
            F.first("channel").alias("channel"),
            F.min("start_secs").alias("s"),
            F.max("end_secs").alias("e"),
        )
        .select(
            "MAC_ID",
            "channel",
            epoch_timestamp("s").alias("start"),
            epoch_timestamp("e").alias("end"),
            ((F.col("e") - F.col("s")) / 60).cast("long").alias("minutes"),
        )
    )


def channel_transition_matrix(intervals: DataFrame) -> DataFrame:
    """Moves between two different named channels on consecutive grid rows of a
    box (NULL box included), with each move's share of moves out of its channel."""
    moves = (
        intervals.where(
            ~F.col("is_first")
            & F.col("prev_channel").isNotNull()
            & F.col("channel").isNotNull()
            & (F.col("prev_channel") != F.col("channel"))
        )
        .groupBy(F.col("prev_channel").alias("from_channel"), F.col("channel").alias("to_channel"))
        .agg(F.count(F.lit(1)).alias("moves"))
    )
    out_of = Window.partitionBy("from_channel")
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(out_of))


def channel_flow_rank(
    matrix: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    max_iterations: int = 200,
    checkpoint_every: int = 5,
) -> DataFrame:
    """PageRank of the channel graph whose edges are weighted by moves.

    Power iteration as DataFrame joins: each step spreads every node's score
    along its out-edges (weights normalised per source), gives dangling nodes'
    mass to all nodes evenly, and adds the teleport term. Stops when the L1
    change falls below `tolerance`. The lineage is cut with `checkpoint()`
    every few steps, so a lost executor recomputes at most those steps.
    """
    edges = matrix.select(
        F.col("from_channel").alias("src"),
        F.col("to_channel").alias("dst"),
        F.col("share").alias("w"),
    ).cache()
    nodes = (
        edges.select(F.col("src").alias("channel"))
        .union(edges.select(F.col("dst").alias("channel")))
        .distinct()
        .cache()
    )
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("score", F.lit(None).cast("double"))
    has_out = edges.select(F.col("src").alias("channel")).distinct().withColumn("has_out", F.lit(True))
    nodes_flagged = nodes.join(has_out, "channel", "left").select(
        "channel", F.coalesce("has_out", F.lit(False)).alias("has_out")
    ).cache()
    scores = nodes_flagged.select("channel", "has_out", F.lit(1.0 / n).alias("score"))
    for step in range(1, max_iterations + 1):
        # One number per step: the score mass of nodes with no moves out.
        dangling = scores.where(~F.col("has_out")).select(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
        spread = (
            scores.join(edges, scores.channel == edges.src)
            .groupBy(F.col("dst").alias("channel"))
            .agg(F.sum(F.col("score") * F.col("w")).alias("inflow"))
        )
        new_scores = (
            nodes_flagged.join(spread, "channel", "left")
            .select(
                "channel",
                "has_out",
                (
                    F.lit((1.0 - damping) / n)
                    + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + F.lit(dangling / n))
                ).alias("score"),
            )
        )
        if step % checkpoint_every == 0:
            new_scores = new_scores.checkpoint()
        else:
            new_scores = new_scores.cache()
        change = (
            new_scores.alias("a")
            .join(scores.alias("b"), "channel")
            .select(F.sum(F.abs(F.col("a.score") - F.col("b.score"))))
            .first()[0]
        )
        scores = new_scores
        if change is not None and change < tolerance:
            break
    return scores.select("channel", "score")


def device_activity_profile(spans: DataFrame) -> DataFrame:
    """Per non-NULL box: active dates, viewing minutes, the channel with most grid
    rows (ties to the smallest name in byte order) and first/last grid minutes."""
    per_channel_day = materialize(
        spans.where(F.col("MAC_ID").isNotNull())
        .groupBy("MAC_ID", "channel", "date")
        .agg(
            F.sum("duration").alias("duration"),
            F.sum("minutes").alias("minutes"),
            F.min("span_start").alias("span_start"),
            F.max("span_end").alias("span_end"),
        )
    )
    boxed = per_channel_day
    totals = boxed.groupBy("MAC_ID").agg(
        F.count_distinct("date").alias("active_days"),
        F.sum("duration").cast("long").alias("total_minutes"),
        F.min("span_start").alias("first_s"),
        F.max("span_end").alias("last_e"),
    )
    per_channel = (
        boxed.where(F.col("channel").isNotNull())
        .groupBy("MAC_ID", "channel")
        .agg(F.sum("minutes").alias("m"))
        .groupBy("MAC_ID")
        .agg(F.min(F.struct((-F.col("m")).alias("neg"), F.col("channel").alias("c"))).alias("best"))
        .select("MAC_ID", F.col("best.c").alias("top_channel"))
    )
    return totals.join(per_channel, "MAC_ID", "left").select(
        "MAC_ID",
        "active_days",
        "total_minutes",
        "top_channel",
        epoch_timestamp("first_s").alias("first_minute"),
        epoch_timestamp(F.col("last_e") - 60).alias("last_minute"),
    )


def audience_overlap(spans: DataFrame) -> DataFrame:
    """Boxes shared by pairs of named channels on each date, with the Jaccard index.

    Pairs come from an equi-join of each date's (box, channel) memberships on
    (date, box); a box contributes one pair per two channels it watched that
    day, at most the channels a box can tune in 1440 minutes.
    """
    members = materialize(
        spans.where(F.col("MAC_ID").isNotNull() & F.col("channel").isNotNull())
        .select("date", "MAC_ID", "channel")
        .distinct()
    )
    sizes = members.groupBy("date", "channel").agg(F.count(F.lit(1)).alias("n"))
    a = members.select("date", "MAC_ID", F.col("channel").alias("channel_a"))
    b = members.select("date", "MAC_ID", F.col("channel").alias("channel_b"))
    shared = (
        a.join(b, ["date", "MAC_ID"])
        .where(F.col("channel_a") < F.col("channel_b"))
        .groupBy("date", "channel_a", "channel_b")
        .agg(F.count(F.lit(1)).alias("shared_viewers"))
    )
    sa = sizes.select("date", F.col("channel").alias("channel_a"), F.col("n").alias("na"))
    sb = sizes.select("date", F.col("channel").alias("channel_b"), F.col("n").alias("nb"))
    return (
        shared.join(sa, ["date", "channel_a"])
        .join(sb, ["date", "channel_b"])
        .select(
            F.col("date").alias("view_date"),
            "channel_a",
            "channel_b",
            "shared_viewers",
            (F.col("shared_viewers") / (F.col("na") + F.col("nb") - F.col("shared_viewers"))).alias("jaccard"),
        )
    )
