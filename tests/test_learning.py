from math import dist, log1p
from statistics import fmean

import pandas as pd
import pytest

from quayside import jobs
from quayside.jobs.learning import CLICKS_CUTOFF, SCORES_CUTOFF
from quayside.operators.clustering import with_clusters
from tests.support import (
    at,
    make_event,
    land,
    landed,
    make_listing,
    collect_records,
    sample_dir,
    table,
    tuples,
)


def test_score_model_beats_mean_baseline_without_label_leakage(spark, data):
    predictions_df = jobs.learn_match_score(spark, sample_dir("sf0.01"))
    predictions_pdf = pd.DataFrame(collect_records(predictions_df))
    train = predictions_pdf[predictions_pdf.split == "train"]
    test = predictions_pdf[predictions_pdf.split == "test"]
    baseline_mae = (test.match_score - train.match_score.mean()).abs().mean()
    assert (test.match_score - test.predicted_score).abs().mean() <= 0.75 * baseline_mae
    assert predictions_pdf.predicted_score.between(1, 10).all()
    test_ids = set(test.job_id)
    listings = landed(sample_dir("sf0.01"), "job_store")
    land(
        data,
        "job_store",
        [r | {"match_score": 1} if r["job_id"] in test_ids else r for r in listings],
    )
    rerun_df = jobs.learn_match_score(spark, data)
    assert tuples(rerun_df, "job_id", "predicted_score") == tuples(
        predictions_df, "job_id", "predicted_score"
    )


def test_score_model_fits_large_vocabulary_of_predictive_words(spark, data):
    scores = {f"skill{n}": 9 if n % 2 else 2 for n in range(800)}
    rows = [
        make_listing(
            f"{word}-{i}", description=word, match_score=score, created_at=at(days=-99)
        )
        for word, score in scores.items()
        for i in range(12)
    ]
    predictions_df = jobs.learn_match_score(spark, land(data, "job_store", rows))
    abs_errors = [
        abs(a - b) for a, b in tuples(predictions_df, "match_score", "predicted_score")
    ]
    # Allow for a few hash collisions between words with different scores.
    assert sum(error < 2.5 for error in abs_errors) > 0.98 * len(rows)


def test_score_model_falls_back_to_midpoint_or_mean_with_insufficient_training_data(
    spark, data
):
    rows = [
        make_listing("1", match_score=0),
        make_listing("2", match_score=3, created_at=None),
    ]
    land(data, "job_store", [*rows, make_listing("3", description="")])
    assert tuples(jobs.learn_match_score(spark, data)) == [
        ("1", "unlabelled", 0, 5.5),
        ("2", "test", 3, 5.5),
    ]
    land(
        data,
        "job_store",
        [make_listing("4", match_score=9, created_at=SCORES_CUTOFF.replace(month=1))],
    )
    assert tuples(jobs.learn_match_score(spark, data), "predicted_score") == [(9,)] * 3


def test_click_model_meets_auc_and_calibration_thresholds_on_holdout(spark):
    predictions_pdf = pd.DataFrame(
        collect_records(jobs.learn_click_propensity(spark, sample_dir("sf0.01")))
    )
    n_positive = predictions_pdf.clicked.sum()
    n_negative = (~predictions_pdf.clicked).sum()
    auc = (
        predictions_pdf.probability.rank()[predictions_pdf.clicked].mean()
        - (n_positive + 1) / 2
    ) / n_negative
    assert auc >= 0.64
    assert predictions_pdf.probability.mean() == pytest.approx(
        predictions_pdf.clicked.mean(), abs=0.04
    )


def test_click_labels_use_30_minute_window_and_do_not_leak_across_cutoff(spark, data):
    delays = {1: 0, 2: 30, 3: 30.001, 4: -1}
    rows = [make_event("view", user, at(days=60)) for user in delays]
    rows += [
        make_event("click", user, at(days=60, minutes=delay))
        for user, delay in delays.items()
    ]
    land(land(data, "site_users", []), "chart_events", rows * 2)
    predictions = tuples(
        jobs.learn_click_propensity(spark, data), "user_id", "clicked", "probability"
    )
    assert predictions == [
        (1, True, 0.5),
        (2, True, 0.5),
        (3, False, 0.5),
        (4, False, 0.5),
    ]
    before_cutoff = CLICKS_CUTOFF.replace(month=2, day=28, hour=23, minute=59)
    land(
        data,
        "chart_events",
        [make_event("view", 5, before_cutoff), make_event("click", 5, CLICKS_CUTOFF)],
    )
    assert tuples(jobs.learn_click_propensity(spark, data), "probability") == [(0,)] * 4


def test_user_clusters_are_converged_compact_and_independent_of_partitioning(
    spark, data
):
    clustered = tuples(jobs.cluster_users(spark, sample_dir("sf0.01")))
    assignments = [
        ((log1p(views), log1p(clicks)), label)
        for _, views, clicks, label, *_ in clustered
    ]
    cluster_ids, *coordinates = zip(*sorted({row[3:] for row in clustered}))
    centers = list(zip(*coordinates))
    assert cluster_ids == (0, 1, 2, 3) and centers == sorted(centers)

    def compute_centroid(points):
        return tuple(map(fmean, zip(*points)))

    for cluster_id, center in enumerate(centers):
        assert center == pytest.approx(
            compute_centroid(
                point for point, label in assignments if label == cluster_id
            )
        )
    for point, label in assignments:
        assert (
            dist(point, centers[label])
            <= min(dist(point, center) for center in centers) + 0.05
        )
    global_centroid = compute_centroid(point for point, _ in assignments)
    total_sum_of_squares = sum(
        dist(point, global_centroid) ** 2 for point, _ in assignments
    )
    assert (
        sum(dist(point, centers[label]) ** 2 for point, label in assignments)
        <= 0.3 * total_sum_of_squares
    )
    events = landed(sample_dir("sf0.01"), "chart_events")[::-1]
    for part in range(3):
        land(data, "chart_events", events[part::3])
    assert tuples(jobs.cluster_users(spark, data)) == clustered


@pytest.mark.parametrize("n_points", [0, 1, 3, 6])
def test_clusters_are_populated_when_points_share_a_seeding_grid_cell(n_points):
    points_df = table(
        "x DOUBLE, y DOUBLE", [(n / 1000, -1.0) for n in range(n_points)] * 2
    )
    clusters = {
        cluster for (cluster,) in tuples(with_clusters(points_df, 4), "cluster")
    }
    assert clusters == set(range(min(n_points, 4)))
