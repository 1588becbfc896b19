"""Models and flags built on the timeline: viewer segments, forecasts, next-channel
prediction, genre inference, anomaly flags and placeholder-id splitting.

All are aggregations and joins over spans or intervals, plus MLlib's
distributed KMeans for segments; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.columns import daypart, epoch_date, epoch_timestamp
from viewlens.session import materialize

PLACEHOLDER_MAC = "00:00:00:00:00:00"


# --- viewer segments ----------------------------------------------------------


def genre_shares(spans: DataFrame, genres: list[str]) -> DataFrame:
    """Per non-NULL box: share of its viewing minutes in each genre of `genres`
    (unmapped as 'unknown'), as columns share_0, share_1, ... in that order.

    Genre texts are matched exactly ('Drama' and 'drama' are two genres).
    """
    per = (
        spans.where(F.col("MAC_ID").isNotNull())
        .withColumn("g", F.coalesce(F.col("genre"), F.lit("unknown")))
        .groupBy("MAC_ID", "g")
        .agg(F.sum("duration").alias("m"))
    )
    boxes = per.groupBy("MAC_ID").agg(
        F.map_from_entries(F.collect_list(F.struct("g", "m"))).alias("mins"),
        F.sum("m").alias("minutes"),
    )
    total = F.col("minutes")
    return boxes.select(
        "MAC_ID",
        "minutes",
        *[
            F.when(total > 0, F.coalesce(F.try_element_at("mins", F.lit(g)), F.lit(0)) / total)
            .otherwise(0.0)
            .alias(f"share_{i}")
            for i, g in enumerate(genres)
        ],
    )


def taste_clusters(spans: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Segments of boxes by genre mix (KMeans on genre shares)."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    # Minutes per box and genre are saved, so that genres, fit and segments don't each build the timeline.
    spans = materialize(spans.groupBy("MAC_ID", "genre").agg(F.sum("duration").alias("duration")))
    genres = [
        r[0]
        for r in spans.select(F.coalesce("genre", F.lit("unknown")).alias("g")).distinct().orderBy("g").collect()
    ]  # the genre catalogue: a dozen or so names
    shares = genre_shares(spans, genres)
    cols = [f"share_{i}" for i in range(len(genres))]
    features = VectorAssembler(inputCols=cols, outputCol="features").transform(shares)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(features)
    scored = model.transform(features)
    top = F.array(*[F.struct(F.col(c).alias("s"), F.lit(g).alias("g")) for c, g in zip(cols, genres)])
    return scored.select(
        "MAC_ID",
        F.col("segment").cast("int"),
        F.array_max(top).getField("g").alias("top_genre"),
        F.array_max(top).getField("s").alias("top_genre_share"),
        F.col("minutes").cast("long"),
    )


# --- forecasts --------------------------------------------------------------------


def hours_forecast(hours: DataFrame) -> DataFrame:
    """Next-day hours per channel from a least-squares line through its daily hours.

    Channels seen on a single day get that day's hours. Forecasts are never negative.
    """
    x = F.datediff("date", F.lit("1970-01-01")).cast("double")
    fit = hours.groupBy("channel").agg(
        F.regr_slope("total_viewership_hours", x).alias("slope"),
        F.regr_intercept("total_viewership_hours", x).alias("intercept"),
        F.avg("total_viewership_hours").alias("mean"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("history_days"),
    )
    next_x = F.datediff(F.date_add("last_date", 1), F.lit("1970-01-01")).cast("double")
    line = F.col("intercept") + F.col("slope") * next_x
    return fit.select(
        "channel",
        F.date_add("last_date", 1).alias("forecast_date"),
        F.greatest(F.coalesce(line, F.col("mean")), F.lit(0.0)).alias("forecast_hours"),
        "history_days",
    )


# --- next channel ------------------------------------------------------------------


def channel_moves(intervals: DataFrame) -> DataFrame:
    """Every move between two different named channels, with when it happened."""
    hour = F.floor((F.col("start_secs") % 86400) / 3600)
    return intervals.where(
        ~F.col("is_first")
        & F.col("prev_channel").isNotNull()
        & F.col("channel").isNotNull()
        & (F.col("prev_channel") != F.col("channel"))
    ).select(
        "MAC_ID",
        F.col("prev_channel").alias("from_channel"),
        F.col("channel").alias("to_channel"),
        daypart(hour).alias("daypart"),
        epoch_date("start_secs").alias("date"),
    )


SHRINK = 20.0  # pseudo-moves pulling a sparse estimate toward its broader one


def next_channel_model(moves: DataFrame, shrink: float = SHRINK) -> DataFrame:
    """Most likely next channel per (current channel, daypart), with its probability.

    Estimates back off smoothly: P(to | from, daypart) is shrunk toward
    P(to | from), which is shrunk toward the overall popularity P(to), each by
    `shrink` pseudo-moves. Candidates for a (from, daypart) are the channels
    ever reached from `from`, plus the most popular channel overall.
    """
    # All counts are sums of these, which are saved so that the moves are found once.
    n_fdt = materialize(moves.groupBy("from_channel", "daypart", "to_channel").agg(F.count(F.lit(1)).alias("n_fdt")))
    total = n_fdt.agg(F.coalesce(F.sum("n_fdt"), F.lit(0))).first()[0]
    pop = n_fdt.groupBy("to_channel").agg((F.sum("n_fdt") / F.lit(total)).alias("p_to"))
    top = pop.orderBy(F.desc("p_to"), "to_channel").limit(1)
    n_f = n_fdt.groupBy("from_channel").agg(F.sum("n_fdt").alias("n_f"))
    n_fd = n_fdt.groupBy("from_channel", "daypart").agg(F.sum("n_fdt").alias("n_fd"))
    n_ft = n_fdt.groupBy("from_channel", "to_channel").agg(F.sum("n_fdt").alias("n_ft"))
    return _score(n_fd, n_f, n_ft, n_fdt, pop, top, shrink)


def _score(n_fd, n_f, n_ft, n_fdt, pop, top, shrink):
    top_channel = top.select(F.col("to_channel").alias("top_channel"))
    # Candidates per (from, daypart): channels reached from `from`, plus the top channel.
    cands = (
        n_fd.join(n_ft.select("from_channel", "to_channel"), "from_channel")
        .unionByName(
            n_fd.join(F.broadcast(top_channel), how="left").select(
                "from_channel", "daypart", "n_fd", F.col("top_channel").alias("to_channel")
            )
        )
        .distinct()
    )
    scored = (
        cands.join(n_f, "from_channel")
        .join(n_ft, ["from_channel", "to_channel"], "left")
        .join(n_fdt, ["from_channel", "daypart", "to_channel"], "left")
        .join(F.broadcast(pop), "to_channel", "left")
    )
    p_from = (F.coalesce("n_ft", F.lit(0)) + shrink * F.coalesce("p_to", F.lit(0.0))) / (F.col("n_f") + shrink)
    p = (F.coalesce("n_fdt", F.lit(0)) + shrink * p_from) / (F.col("n_fd") + shrink)
    pick = F.min(
        F.struct((-F.col("p")).alias("neg"), F.col("to_channel").alias("c"), F.col("n_fd").alias("support"))
    )
    return (
        scored.withColumn("p", p)
        .groupBy("from_channel", "daypart")
        .agg(pick.alias("b"))
        .select(
            "from_channel",
            "daypart",
            F.col("b.c").alias("next_channel"),
            (-F.col("b.neg")).alias("probability"),
            F.col("b.support").alias("support"),
        )
    )


def predict_next_channel(model: DataFrame, moves: DataFrame, fallback_channel: DataFrame) -> DataFrame:
    """Predictions for moves; unseen (from, daypart) pairs get the most popular channel."""
    return (
        moves.join(model, ["from_channel", "daypart"], "left")
        .join(F.broadcast(fallback_channel.select(F.col("to_channel").alias("fallback"))), how="left")
        .withColumn("predicted", F.coalesce("next_channel", "fallback"))
    )


def next_channel_accuracy(moves: DataFrame, cutoff) -> DataFrame:
    """Held-out accuracy: train on moves before `cutoff`, score moves on or after it."""
    train = moves.where(F.col("date") < F.lit(cutoff))
    test = moves.where(F.col("date") >= F.lit(cutoff))
    model = next_channel_model(train)
    top = train.groupBy("to_channel").count().orderBy(F.desc("count"), "to_channel").limit(1)
    scored = predict_next_channel(model, test, top)
    return scored.agg(
        F.count(F.lit(1)).alias("moves"),
        F.avg(F.when(F.col("predicted") == F.col("to_channel"), 1.0).otherwise(0.0)).alias("accuracy"),
    )


# --- genre inference ---------------------------------------------------------------


def infer_genres(spans: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Genre for program ids the mapping lacks, from the channels they air on.

    Each channel gets a genre profile (share of its mapped viewing minutes per
    genre). An unmapped program's score for a genre is the sum over channels
    of its minutes there times the channel's share of that genre.
    """
    watched = spans.where(F.col("program_id").isNotNull() & F.col("channel").isNotNull())
    mapped = watched.where(F.col("genre").isNotNull())
    profile = mapped.groupBy("channel", "genre").agg(F.sum("minutes").alias("m"))
    profile = profile.withColumn("share", F.col("m") / F.sum("m").over(Window.partitionBy("channel")))
    unknown = watched.join(known_ids, "program_id", "left_anti").groupBy("program_id", "channel").agg(
        F.sum("minutes").alias("pm")
    )
    scores = (
        unknown.join(profile.select("channel", "genre", "share"), "channel")
        .groupBy("program_id", "genre")
        .agg(F.sum(F.col("pm") * F.col("share")).alias("score"))
    )
    best = F.min(F.struct((-F.col("score")).alias("neg"), F.col("genre").alias("g")))
    totals = unknown.groupBy("program_id").agg(F.sum("pm").alias("minutes"))
    return (
        scores.groupBy("program_id")
        .agg(best.alias("b"), F.sum("score").alias("all"))
        .join(totals, "program_id")
        .select(
            "program_id",
            F.col("b.g").alias("inferred_genre"),
            (-F.col("b.neg") / F.col("all")).alias("confidence"),
            F.col("minutes").cast("long"),
        )
    )


# --- anomalies -----------------------------------------------------------------------


def viewing_anomalies(
    events: DataFrame,
    spans: DataFrame,
    spells: DataFrame,
    full_days: int = 3,
    stuck_minutes: int = 2 * 1440,
    max_cells: int = 3,
) -> DataFrame:
    """Flags per box: always_on (days with all 1440 minutes), stuck_tuner (one
    channel held without a change for days), shared_id (seen in many one-degree
    map cells), clock_fault (events dated on the clock-reset day 1970-01-01)."""
    boxed = spans.where(F.col("MAC_ID").isNotNull())
    per_day = boxed.groupBy("MAC_ID", "date").agg(F.sum("minutes").alias("m"))
    always_on = per_day.groupBy("MAC_ID").agg(F.count_if(F.col("m") == 1440).alias("e")).where(
        F.col("e") >= full_days
    ).select("MAC_ID", F.lit("always_on").alias("anomaly"), F.col("e").cast("double").alias("evidence"))
    stuck = (
        spells.where(F.col("MAC_ID").isNotNull() & (F.col("minutes") >= stuck_minutes))
        .groupBy("MAC_ID")
        .agg(F.max("minutes").alias("e"))
        .select("MAC_ID", F.lit("stuck_tuner").alias("anomaly"), F.col("e").cast("double").alias("evidence"))
    )
    cells = (
        boxed.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy("MAC_ID")
        .agg(F.count_distinct(F.floor("latitude"), F.floor("longitude")).alias("e"))
        .where(F.col("e") >= max_cells)
        .select("MAC_ID", F.lit("shared_id").alias("anomaly"), F.col("e").cast("double").alias("evidence"))
    )
    clock = (
        events.where(F.col("mac").isNotNull() & (F.col("eventdate") == "1970-01-01"))
        .groupBy(F.col("mac").alias("MAC_ID"))
        .agg(F.count(F.lit(1)).alias("e"))
        .select("MAC_ID", F.lit("clock_fault").alias("anomaly"), F.col("e").cast("double").alias("evidence"))
    )
    return always_on.unionByName(stuck).unionByName(cells).unionByName(clock)


# --- placeholder ids -----------------------------------------------------------------


def split_placeholder(events: DataFrame, placeholder: str = PLACEHOLDER_MAC, decimals: int = 2) -> DataFrame:
    """Give events sent under the shared placeholder id a box id of their own.

    Boxes behind the placeholder are told apart by where they are (location
    rounded to `decimals`, about a kilometre at 2) and which satellite feed
    they watch; the derived id is the placeholder plus a hash of that pair.
    Other events keep their id.
    """
    from viewlens.functions.columns import latitude, longitude

    lat = F.round(latitude("geo_location"), decimals)
    lon = F.round(longitude("geo_location"), decimals)
    key = F.concat_ws("|", lat.cast("string"), lon.cast("string"), F.coalesce("sat", F.lit("")))
    derived = F.concat(F.lit(placeholder + "/"), F.substring(F.sha2(key, 256), 1, 12))
    return events.withColumn("box_id", F.when(F.col("mac") == placeholder, derived).otherwise(F.col("mac")))


def placeholder_boxes(events: DataFrame, placeholder: str = PLACEHOLDER_MAC) -> DataFrame:
    """One row per box found behind the placeholder id: location, feed, activity."""
    from viewlens.functions.columns import event_time, latitude, longitude

    split = split_placeholder(events.where(F.col("mac") == placeholder), placeholder)
    t = F.unix_seconds(event_time())
    return split.groupBy("box_id").agg(
        F.round(F.avg(latitude("geo_location")), 4).alias("latitude"),
        F.round(F.avg(longitude("geo_location")), 4).alias("longitude"),
        F.max("sat").alias("sat"),
        F.count(F.lit(1)).alias("events"),
        epoch_timestamp(F.min(t)).alias("first_event"),
        epoch_timestamp(F.max(t)).alias("last_event"),
    )
