"""Tests comparing the taste models and recommenders with brute-force reference results."""

import csv
from datetime import date
from pathlib import Path

import pytest

from tests import brute_force, made_up
from tests.brute_force import (
    TrackCatalog,
    squared_distances,
    group_by_key,
    feature_matrix,
)
from tests.comparison import assert_same_rows, query, records
from tracklake.jobs import recommendations as jobs
from tracklake.jobs.landing import LIBRARY_RECORDS_SQL
from tracklake.jobs.libraries import CURRENT_LIBRARIES_SQL
from tracklake.plans.taste import RECOMMENDATION_COLUMNS, TRACK_DETAILS
from tracklake.schemas import DURATION_INDEX


def load_current_libraries(data_dir: str) -> dict[int, set[str]]:
    return group_by_key(
        query(data_dir, CURRENT_LIBRARIES_SQL), "listener_id", "spotify_id"
    )


def expected_stream_recommendations(data_dir: str) -> list[tuple]:
    tracks = TrackCatalog(data_dir)
    valid_rows = query(data_dir, f"FROM ({LIBRARY_RECORDS_SQL}) WHERE NOT corrupt")
    ids_by_path = group_by_key(valid_rows, "path", "spotify_id")
    latest_files = query(data_dir, jobs.NEWEST_ADMITTED_FILES_SQL)
    return [
        (
            listener,
            row["rank"],
            path,
            row["id"],
            row["name"],
            row["artists"],
            row["min_dist"],
        )
        for listener, path in map(dict.values, latest_files)
        for row in tracks.recommend(ids_by_path.get(path, set()))
    ]


@pytest.mark.job("fit_taste")
def test_fit_taste_converges_and_reports_correct_cluster_stats(result, data_dir):
    points = feature_matrix(query(data_dir, jobs.SAVED_POINTS_SQL))
    clusters = sorted(result.collect())
    centroids = [row.centroid for row in clusters]
    assert centroids[0][DURATION_INDEX] < centroids[1][DURATION_INDEX]
    assert brute_force.centroid_update_gain(points, centroids) <= 0.002
    distances = squared_distances(points, centroids)
    costs = [
        distances[distances.argmin(axis=1) == cluster, cluster] for cluster in (0, 1)
    ]
    assert_same_rows(
        clusters, [(c, centroids[c], len(costs[c]), costs[c].sum()) for c in (0, 1)]
    )


@pytest.mark.parametrize("saved", [["a"], ["a", "a"], ["a", "b", "b"]])
def test_one_or_two_distinct_points_are_the_centroids(spark, tmp_path, saved):
    catalog = [made_up.track(name, duration_ms=ms) for ms, name in enumerate("abc")]
    tables = {
        "track_catalog": catalog,
        "saved_tracks": made_up.make_snapshot(1, 0, *saved),
    }
    data_dir = made_up.write_tables(tmp_path, **tables)
    expected = [
        (cluster, feature_matrix(catalog)[cluster].tolist(), saved.count(name), 0.0)
        for cluster, name in enumerate(sorted(set(saved)))
    ]
    assert_same_rows(jobs.fit_taste(spark, data_dir).collect(), expected)
    scored = records(jobs.score_candidates(spark, data_dir))
    assert_same_rows(scored, query(data_dir, jobs.SCORE_CANDIDATES_SQL))
    assert jobs.recommend_tracks(spark, data_dir).count() == len(scored) > 0


def test_recommend_tracks_exports_nearest_unsaved_tracks(spark, data_dir, out):
    actual = sorted(
        jobs.recommend_tracks(spark, data_dir, out, date(2026, 3, 4)).collect()
    )
    centroids = actual[0].centroids
    points = feature_matrix(query(data_dir, jobs.SAVED_POINTS_SQL))
    assert brute_force.centroid_update_gain(points, centroids) <= 0.002
    unsaved = query(data_dir, jobs.UNSAVED_TRACKS_SQL)
    min_distances = (
        squared_distances(feature_matrix(unsaved), centroids).min(axis=1).tolist()
    )
    nearest = sorted(
        zip(min_distances, ([row[name] for name in TRACK_DETAILS] for row in unsaved))
    )
    ranked = enumerate(nearest[:10], 1)
    assert_same_rows(
        actual, [(rank, *details, dist, centroids) for rank, (dist, details) in ranked]
    )

    with Path(out, "exports", "recommendations_2026-03-04.csv").open(
        newline=""
    ) as file:
        header, *lines = csv.reader(file)
    assert header == RECOMMENDATION_COLUMNS
    assert [(*line[:3], *map(float, line[3:])) for line in lines] == [
        row[1:-1] for row in actual
    ]


def test_standardization_prevents_duration_from_dominating_distance(spark, tmp_path):
    catalog = [
        made_up.track("saved", duration_ms=200_000),
        made_up.track("saved", id="same sound", duration_ms=210_000),
        made_up.track("same length", duration_ms=200_000),
    ]
    saved = made_up.make_snapshot(1, 0, "saved")
    data_dir = made_up.write_tables(tmp_path, track_catalog=catalog, saved_tracks=saved)
    assert jobs.recommend_tracks(spark, data_dir, n=1).first().id == "same length"
    assert (
        jobs.recommend_tracks(spark, data_dir, n=1, standardize=True).first().id
        == "same sound"
    )


@pytest.mark.job("fit_listener_tastes")
def test_fit_listener_tastes(result, data_dir):
    tracks = TrackCatalog(data_dir)
    expected = [
        (listener, *cluster)
        for listener, library in load_current_libraries(data_dir).items()
        if len(tracks.points_of(library))
        for cluster in brute_force.two_means(tracks.points_of(library))
    ]
    assert_same_rows(result.collect(), expected)


def test_recommend_per_listener_matches_brute_force_and_records_run_date(
    spark, data_dir, out
):
    tracks = TrackCatalog(data_dir)
    expected = [
        (listener, row["rank"], *(row[name] for name in RECOMMENDATION_COLUMNS))
        for listener, library in load_current_libraries(data_dir).items()
        for row in tracks.recommend(library)
    ]
    actual_df = jobs.recommend_per_listener(spark, data_dir, out, date(2026, 3, 4))
    assert_same_rows(actual_df.collect(), expected)
    run_date_counts = (
        spark.read.parquet(f"{out}/gold/recommendations").groupBy("run_date").count()
    )
    assert run_date_counts.collect() == [("2026-03-04", len(expected))]


@pytest.mark.job("recommend_standardized")
def test_recommend_standardized_finds_exact_nearest_neighbours(result, data_dir):
    tracks = TrackCatalog(data_dir, standardize=True)
    rows_by_listener = group_by_key(records(result), "listener_id")
    within_cutoff = []
    for listener, library in load_current_libraries(data_dir).items():
        expected, rows = tracks.recommend(library), rows_by_listener.pop(listener, [])
        rows.sort(key=lambda row: (row["min_dist"], row["id"]))
        assert [row["rank"] for row in rows] == [row["rank"] for row in expected]
        assert len({row["id"] for row in rows} - library) == len(expected)
        for row in rows:
            true_distance = tracks.distances_for(library)[tracks.place[row["id"]]]
            assert row["min_dist"] == pytest.approx(true_distance, abs=1e-9)
            within_cutoff.append(true_distance <= expected[-1]["min_dist"] + 1e-9)
    assert not rows_by_listener
    assert all(within_cutoff)


@pytest.mark.job("backtest_recommendations")
def test_backtest_recommendations(result, data_dir):
    tracks, expected = TrackCatalog(data_dir), []
    for listener, rows in group_by_key(
        query(data_dir, "FROM saved_tracks"), "listener_id"
    ).items():
        snapshots = group_by_key(rows, "exported_at", "spotify_id")
        train = snapshots[min(snapshots)] & tracks.place.keys()
        holdout = set().union(*snapshots.values()) & tracks.place.keys() - train
        if train and holdout:
            hits = [
                row["rank"] for row in tracks.recommend(train) if row["id"] in holdout
            ]
            mean_dist = tracks.distances_for(train)[
                [tracks.place[id_] for id_ in holdout]
            ].mean()
            metrics = (
                len(train),
                len(holdout),
                len(hits),
                min(hits, default=None),
                mean_dist,
            )
            expected.append((listener, *metrics))
    assert_same_rows(result.collect(), expected)


@pytest.mark.job("stream_recommendations")
def test_stream_recommendations(result, data_dir):
    actual = result.collect()
    assert_same_rows(actual, expected_stream_recommendations(data_dir))
