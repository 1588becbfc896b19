"""Queries without exact SQL: checked against brute force, held-out data or
their exact counterparts within the stated error."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewlens.operators import flow, models, timeline
from viewlens.plans import estimate_jobs, model_jobs, timeline_jobs
from viewlens.sources import tables


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_flow_rank_matches_power_iteration(spark, folder):
    matrix = timeline_jobs.channel_transition_matrix(spark, folder)
    edges = [(r.from_channel, r.to_channel, r.share) for r in matrix.collect()]
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {c: i for i, c in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[idx[b], idx[a]] = w
    dangling = np.array([m[:, j].sum() == 0 for j in range(n)])
    x = np.full(n, 1.0 / n)
    for _ in range(1000):
        x = 0.15 / n + 0.85 * (m @ x + x[dangling].sum() / n)
    got = {r.channel: r.score for r in flow.channel_flow_rank(matrix).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[c] - x[idx[c]]) for c in nodes) < 1e-9


def test_approx_counts_close_to_exact(spark, folder):
    exact = {r.view_date: r.total_viewers for r in timeline_jobs.daily_viewers(spark, folder).collect()}
    approx = {r.view_date: r.approx_viewers for r in estimate_jobs.approx_daily_viewers(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.02 * exact[d] for d in exact)
    reach = {(r.channel, r.view_date): r.reach for r in timeline_jobs.reach_and_trp(spark, folder).collect()}
    est = {(r.channel, r.view_date): r.reach for r in estimate_jobs.approx_channel_reach(spark, folder).collect()}
    assert reach.keys() == est.keys()
    assert all(abs(est[k] - reach[k]) <= 0.1 * reach[k] for k in reach)


def test_quantiles_rank_error(spark, folder):
    per_box = timeline_jobs.device_daily_minutes(spark, folder).where(F.col("MAC_ID").isNotNull())
    values = {}
    for r in per_box.collect():
        values.setdefault(r.date, []).append(r.total_viewing_minutes)
    for r in estimate_jobs.approx_viewing_quantiles(spark, folder).collect():
        v = sorted(values[r.date])
        n = len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_forecast_matches_least_squares(spark, folder):
    hours = timeline_jobs.viewership_hours(spark, folder)
    history = {}
    for r in hours.collect():
        history.setdefault(r.channel, []).append(((r.date - dt.date(1970, 1, 1)).days, r.total_viewership_hours))
    got = {r.channel: r for r in model_jobs.hours_forecast(spark, folder).collect()}
    for channel, pts in history.items():
        xs, ys = np.array([p[0] for p in pts], float), np.array([p[1] for p in pts])
        nxt = xs.max() + 1
        want = ys.mean() if len(pts) == 1 else max(np.polyval(np.polyfit(xs, ys, 1), nxt), 0.0)
        assert abs(got[channel].forecast_hours - want) < 1e-6 * max(1, abs(want))


def test_next_channel_beats_popularity_on_held_out_days(spark, folder):
    events = tables.tune_events(spark, folder)
    moves = models.channel_moves(timeline.state_intervals(events)).cache()
    cutoff = dt.date(2024, 1, 11)
    acc = models.next_channel_accuracy(moves, cutoff).first()
    train = moves.where(F.col("date") < F.lit(cutoff))
    popular = train.groupBy("to_channel").count().orderBy(F.desc("count"), "to_channel").first().to_channel
    test = moves.where(F.col("date") >= F.lit(cutoff))
    baseline = test.where(F.col("to_channel") == popular).count() / test.count()
    assert acc.moves == test.count() and acc.accuracy > baseline


def test_genre_inference_on_hidden_programs(spark, folder):
    spans = timeline_jobs.spans_for(spark, folder, with_programs=True)
    mapped = spans.where(F.col("genre").isNotNull()).select("program_id", "genre").distinct()
    hidden = mapped.where(F.abs(F.xxhash64("program_id")) % 5 == 0)
    known = mapped.join(hidden, "program_id", "left_anti").select("program_id")
    masked = spans.withColumn(
        "genre", F.when(F.col("program_id").isin([r.program_id for r in hidden.collect()]), None).otherwise(F.col("genre"))
    )
    guesses = models.infer_genres(masked, known).join(hidden, "program_id")
    total = guesses.count()
    right = guesses.where(F.col("inferred_genre") == F.col("genre")).count()
    top = mapped.groupBy("genre").count().orderBy(F.desc("count")).first()["count"] / mapped.count()
    assert total > 0 and right / total >= top


def test_segments_cover_every_box(spark, folder):
    seg = model_jobs.device_taste_clusters(spark, folder)
    boxes = timeline_jobs.device_daily_minutes(spark, folder).where(F.col("MAC_ID").isNotNull()).select("MAC_ID").distinct()
    assert seg.count() == boxes.count() == seg.select("MAC_ID").distinct().count()


def test_placeholder_split_keeps_every_event(spark, folder):
    events = tables.tune_events(spark, folder)
    boxes = model_jobs.placeholder_mac_split(spark, folder)
    placeholder_rows = events.where(F.col("mac") == models.PLACEHOLDER_MAC).count()
    assert boxes.agg(F.sum("events")).first()[0] == placeholder_rows
    assert boxes.count() > 1
