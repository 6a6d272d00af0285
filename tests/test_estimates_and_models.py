"""Tests that compare estimates with exact results and evaluate models on held-out data."""

from collections import Counter

import numpy as np
import pytest

from slotcast.models import class_types, failure_risk, room_clusters
from slotcast.models import jobs as models
from slotcast.reports import estimates
from tests.support import parse_time, collect_records, table, collect_tuples


def assert_close(estimate_exact_pairs: list[tuple[int, int]]) -> None:
    errors = [
        (abs(estimate - exact), exact) for estimate, exact in estimate_exact_pairs
    ]
    assert all(error <= max(3, 0.15 * exact) for error, exact in errors)
    assert sum(error <= max(2, 0.05 * exact) for error, exact in errors) >= 0.95 * len(
        errors
    )


@pytest.fixture(params=["data_dir", "sample_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    room_expr = "CASE WHEN id % 100 = 0 THEN 'in' WHEN id % 130 = 1 THEN 'out' ELSE string(id) END"
    entries_df = spark.range(200_000).selectExpr(
        f"{room_expr} room_id", "'' lecturer_id", "'' module_id"
    )
    ((value, estimate),) = collect_tuples(
        estimates.find_frequent_values(entries_df), "value", "estimate"
    )
    assert value == "in" and abs(estimate - 2000) <= 400


def test_failure_risk_model_ranks_held_out_sessions_and_is_saved(
    spark, sample_dir, tmp_path
):
    scored = collect_tuples(
        models.recording_failure_risk(spark, sample_dir, str(tmp_path))
    )

    failure_scores, success_scores = (
        np.array(
            [
                risk
                for _, split, failed, risk in scored
                if split == "test" and failed is label
            ]
        )
        for label in (True, False)
    )
    roc_auc = (np.sign(failure_scores[:, None] - success_scores).mean() + 1) / 2
    assert roc_auc >= 0.7
    risks = np.concatenate([failure_scores, success_scores])
    assert risks.mean() == pytest.approx(len(failure_scores) / len(risks), abs=0.04)
    rescored = collect_tuples(
        models.score_bookings(spark, sample_dir, str(tmp_path)), "session_id", "risk"
    )
    assert rescored == [
        (session_id, risk)
        for session_id, split, _, risk in scored
        if split == "upcoming"
    ]


def test_class_suggestions_beat_majority_class_baseline(spark, sample_dir):
    slots = collect_records(models.class_type_suggestions(spark, sample_dir))

    assert all(slot["suggestion"] and 0 <= slot["confidence"] <= 1 for slot in slots)
    held_out = [slot for slot in slots if slot["split"] == "test"]
    assert all(slot["slot_id"] % 5 == 0 for slot in held_out)
    n_correct = sum(slot["suggestion"] == slot["label"] for slot in held_out)
    n_majority_class = max(Counter(slot["label"] for slot in held_out).values())
    assert (n_correct - n_majority_class) / len(held_out) >= 0.25


def test_room_clusters_explain_at_least_half_of_variance(spark, sample_dir):
    rooms = collect_records(models.room_usage_clusters(spark, sample_dir))

    profiles = np.array([room["profile"] for room in rooms])
    clusters = np.array([room["cluster"] for room in rooms])
    assert set(clusters) == {0, 1, 2, 3} and np.allclose(profiles.sum(axis=1), 1)
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clusters).mean() >= 0.95
    total_sum_of_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert (
        squared_distances[np.arange(len(rooms)), clusters].sum()
        <= total_sum_of_squares / 2
    )


def test_models_handle_minimal_training_data(spark):
    booking = {
        "session_id": "s",
        "recorder_ids": ["unknown"],
        "start_utc": parse_time("04-09 09:00"),
    }
    features_df = failure_risk.build_session_features(
        table(spark, "sessions", [booking]), table(spark, "recorders")
    )
    assert collect_tuples(
        failure_risk.score(features_df, failure_risk.train(features_df)), "risk"
    ) == [(0.5,)]

    slot = {"set_id": "S", "slot_entry": 1}
    entries_df = table(
        spark,
        "timetable",
        [slot | {"slot_id": 1, "classif": "lec"}, slot | {"slot_id": 2}],
    )
    classes_df = table(spark, "classifications", [("S", "LEC", "TT_SLOT")])
    suggestions_df = class_types.suggest_for_unseen(entries_df, classes_df)
    assert collect_tuples(suggestions_df) == [("S", 2, "unlabelled", None, "LEC", 1.0)]
    assert (
        class_types.suggest_for_unseen(entries_df, classes_df.limit(0)).dtypes
        == suggestions_df.dtypes
    )

    events_df = table(
        spark,
        "room_id string, start_time timestamp_ntz",
        [("A", parse_time("04-09 09:00"))],
    )
    profiles_df = room_clusters.build_usage_profiles(events_df)
    assert collect_tuples(
        room_clusters.cluster_rooms(profiles_df), "room", "cluster"
    ) == [("a", 0)]
