"""Test the invariants of the clustering, projection, approximation and prediction jobs."""

import os
from collections import Counter

import numpy as np
import pytest

from tests import brute_force, made_up
from tests.brute_force import (
    FEATURES,
    TrackCatalog,
    area_under_curve,
    squared_distances,
    group_by_key,
)
from tests.comparison import assert_same_rows, query, records
from tracklake.jobs import libraries, recommendations, sound, trends
from tracklake.operators import factors
from tracklake.scratch import checkpoint


def collect_sorted_by_id(df) -> list[dict]:
    return sorted(records(df), key=lambda row: row["id"])


def load_saved_track_ids(data_dir: str, condition: str) -> dict[int, set[str]]:
    saves = query(
        data_dir, f"FROM ({recommendations.KNOWN_SAVES_SQL}) WHERE {condition}"
    )
    return group_by_key(saves, "listener_id", "id")


@pytest.mark.job("similar_tracks")
def test_similar_tracks(result, data_dir):
    tracks = TrackCatalog(data_dir, standardize=True)
    neighbours_by_track = group_by_key(records(result), "id")
    assert neighbours_by_track.keys() == tracks.place.keys()
    within_top_k = []
    for track, rows in neighbours_by_track.items():
        distances = squared_distances(tracks.points, tracks.points_of([track]))[:, 0]
        rows.sort(key=lambda row: (row["dist"], row["other_id"]))
        neighbour_ids = [row["other_id"] for row in rows]
        assert [row["rank"] for row in rows] == [1, 2, 3, 4, 5]
        assert len(set(neighbour_ids) - {track}) == 5
        true_distances = distances[
            [tracks.place[other_id] for other_id in neighbour_ids]
        ]
        assert np.allclose([row["dist"] for row in rows], true_distances)
        within_top_k.extend(true_distances <= np.sort(distances)[5] + 1e-9)
    assert all(within_top_k)


@pytest.mark.job("cluster_catalog")
def test_cluster_catalog(result, data_dir):
    points = TrackCatalog(data_dir, standardize=True).points
    rows = collect_sorted_by_id(result)
    labels = np.array([row["cluster"] for row in rows])
    assert set(labels) == set(range(10))
    assert [row["n_tracks"] for row in rows] == np.bincount(labels)[labels].tolist()
    distances = squared_distances(
        points, [points[labels == label].mean(axis=0) for label in range(10)]
    )
    assigned_distances = distances[np.arange(len(points)), labels]
    assert np.allclose([row["dist"] for row in rows], assigned_distances)
    assert distances.min(axis=1).sum() >= 0.99 * assigned_distances.sum()

    baseline_distances = squared_distances(points, points[:10])
    for _ in range(20):
        nearest = baseline_distances.argmin(axis=1)
        baseline_distances = squared_distances(
            points, [points[nearest == c].mean(axis=0) for c in set(nearest)]
        )
    assert assigned_distances.sum() <= 1.25 * baseline_distances.min(axis=1).sum()


@pytest.mark.job("choose_cluster_count")
def test_choose_cluster_count(result, data_dir):
    saved_ids = [row["spotify_id"] for row in query(data_dir, "FROM saved_tracks")]
    points = TrackCatalog(data_dir, standardize=True).points_of(saved_ids)
    models = sorted(result.collect())
    assert [(model.k, len(model.centroids)) for model in models] == [
        (k, k) for k in range(2, 9)
    ]
    for model in models:
        nearest, second_nearest = np.sort(squared_distances(points, model.centroids)).T[
            :2
        ]
        assert model.cost == pytest.approx(nearest.sum())
        assert model.separation == pytest.approx(
            np.mean((second_nearest - nearest) / second_nearest)
        )
        assert brute_force.centroid_update_gain(points, model.centroids) <= 0.002
    assert [m for m in models if m.chosen] == [
        max(models, key=lambda model: model.separation)
    ]


def test_fewer_distinct_tracks_than_clusters(spark, tmp_path):
    catalog = [made_up.track("abc"[n % 3], id=f"t{n}", tempo=0.1) for n in range(12)]
    saved_rows = made_up.make_snapshot(1, 0, *(row["id"] for row in catalog))
    data_dir = made_up.write_tables(
        tmp_path, track_catalog=catalog, saved_tracks=saved_rows
    )
    clusters = sound.cluster_catalog(spark, data_dir).drop("id").distinct().collect()
    assert sorted(clusters) == [(0, 4, 0.0), (1, 4, 0.0), (2, 4, 0.0)]
    models = sound.choose_cluster_count(spark, data_dir).select("k", "chosen").collect()
    assert sorted(models) == [(2, False), (3, True)]
    correlations_df = trends.feature_correlations(spark, data_dir)
    tempo_df = correlations_df.filter("'tempo' IN (feature_a, feature_b)")
    assert {row.correlation for row in tempo_df.collect()} == {None}


@pytest.mark.job("map_catalog_2d")
def test_map_catalog_2d(result, data_dir):
    points = TrackCatalog(data_dir, standardize=True).points
    rows = collect_sorted_by_id(result)
    for name, component in zip("xy", np.linalg.svd(points, full_matrices=False).Vh):
        signed_component = component * np.sign(max(component, key=abs))
        assert np.allclose([row[name] for row in rows], points @ signed_component)


def test_predicted_popularity_error_is_close_to_full_data_fit(spark, sample_dir):
    tracks = TrackCatalog(sample_dir)
    rows = collect_sorted_by_id(sound.predict_popularity(spark, sample_dir))
    labels = np.array([row["popularity"] for row in tracks.rows])
    assert [row["popularity"] for row in rows] == labels.tolist()
    years = [int(row["release_year"]) for row in tracks.rows]
    features = np.column_stack([np.ones(len(labels)), tracks.points, years])
    best_error = np.linalg.norm(
        features @ np.linalg.lstsq(features, labels)[0] - labels
    )
    assert (
        np.linalg.norm([row["predicted"] for row in rows] - labels) <= 1.02 * best_error
    )
    assert np.allclose(
        np.bincount([row["fold"] for row in rows]), len(rows) / 5, rtol=0.15
    )


def test_popularity_predictions_are_out_of_fold(spark, tmp_path):
    def predict(name: str, tracks: list[dict]) -> list[dict]:
        data_dir = made_up.write_tables(tmp_path / name, track_catalog=tracks)
        return collect_sorted_by_id(sound.predict_popularity(spark, data_dir))

    catalog = [made_up.track(f"t{i:02}") for i in range(80)]
    before = predict("before", catalog)
    modified_catalog = [
        {**t, "popularity": 0} if r["fold"] == 0 else t for t, r in zip(catalog, before)
    ]
    after = predict("after", modified_catalog)
    pairs = zip(before, after)
    changed_folds = {
        old["fold"]
        for old, new in pairs
        if abs(old["predicted"] - new["predicted"]) > 1e-9
    }
    assert changed_folds == {1, 2, 3, 4}
    assert all(0 <= row["predicted"] <= 100 for row in after)


def test_predicted_popularity_defaults_to_midpoint_for_single_track(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path, track_catalog=[made_up.track("only")])
    assert sound.predict_popularity(spark, data_dir).first().predicted == 50


@pytest.mark.job("predict_saves")
def test_predict_saves_scores_all_candidates_and_beats_popularity_baseline(
    result, data_dir
):
    expected = query(data_dir, recommendations.SAVE_CANDIDATES_SQL)
    rows = records(result)
    scores = [row.pop("score") for row in rows]
    labels = [row["saved_later"] for row in rows]
    assert_same_rows(rows, expected)
    assert all(0 <= score <= 1 for score in scores)
    if sum(labels) >= 100:
        popularity = {
            row["id"]: row["popularity"] for row in TrackCatalog(data_dir).rows
        }
        baseline = area_under_curve([popularity[row["id"]] for row in rows], labels)
        assert area_under_curve(scores, labels) > baseline + 0.03


def test_listeners_later_saves_do_not_leak_into_their_scores(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path, **made_up.edge_case_tables())
    before = collect_sorted_by_id(
        recommendations.predict_saves(spark, data_dir).filter("listener_id = 1")
    )
    made_up.write_tables(
        tmp_path, saved_tracks=made_up.make_snapshot(1, 9, *(r["id"] for r in before))
    )
    after = collect_sorted_by_id(
        recommendations.predict_saves(spark, data_dir).filter("listener_id = 1")
    )
    assert all(row["saved_later"] for row in after)
    assert not all(row["saved_later"] for row in before)
    assert [row["score"] for row in after] == pytest.approx(
        [r["score"] for r in before], abs=1e-4
    )


@pytest.mark.job("recommend_collaborative")
def test_collaborative_recommendations_are_ten_tracks_saved_only_by_others(
    result, data_dir
):
    early_saves = load_saved_track_ids(data_dir, "is_early")
    ids = set().union(*early_saves.values())
    actual = group_by_key(records(result), "listener_id")
    assert actual.keys() == early_saves.keys()
    for listener, library in early_saves.items():
        rows = sorted(actual[listener], key=lambda row: (-row["score"], row["id"]))
        assert [row["rank"] for row in rows] == list(
            range(1, min(10, len(ids - library)) + 1)
        )
        assert len({row["id"] for row in rows} & ids - library) == len(rows)


def test_collaborative_recommendations_match_brute_force_top_k(spark, sample_dir):
    early_saves = load_saved_track_ids(sample_dir, "is_early")
    pairs = [
        (listener, track)
        for listener, library in early_saves.items()
        for track in library
    ]
    interactions_df = checkpoint(
        spark.createDataFrame(pairs, "owner bigint, id string")
    )
    model = factors.factorise(interactions_df)
    owner_factors, item_factors = (
        {row[0]: np.array(row.features) for row in df.collect()} for df in model
    )
    actual = group_by_key(
        records(
            factors.top_inner_products(*model, interactions_df, 10).orderBy("rank")
        ),
        "owner",
    )
    for listener, library in early_saves.items():
        scores = {
            track: owner_factors[listener] @ item_factors[track]
            for track in item_factors.keys() - library
        }
        actual_scores = pytest.approx(
            [row["score"] for row in actual[listener]], abs=1e-9
        )
        assert [scores[row["id"]] for row in actual[listener]] == actual_scores
        assert sorted(scores.values(), reverse=True)[:10] == actual_scores


def test_collaborative_recommendations_hit_later_saves_with_more_diversity_than_baseline(
    spark,
):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    early_saves = load_saved_track_ids(data_dir, "is_early")
    later_saves = load_saved_track_ids(data_dir, "NOT is_early")
    save_counts = Counter(
        track for library in early_saves.values() for track in library
    )
    popular_tracks = sorted(save_counts, key=lambda track: (-save_counts[track], track))
    baseline = [
        (listener, track)
        for listener, library in early_saves.items()
        for track in [
            track
            for track in popular_tracks[: len(library) + 10]
            if track not in library
        ][:10]
    ]
    ranked_df = recommendations.recommend_collaborative(spark, data_dir)
    recommended = ranked_df.select("listener_id", "id").collect()

    def count_hits(pairs) -> int:
        return sum(track in later_saves.get(listener, ()) for listener, track in pairs)

    assert count_hits(recommended) >= 0.9 * count_hits(baseline) > 90
    assert len({track for _, track in recommended}) >= 5 * len(
        {track for _, track in baseline}
    )


@pytest.mark.job("approx_feature_quantiles")
def test_approx_feature_quantiles(result, data_dir):
    eras = group_by_key(query(data_dir, trends.TRACK_ERAS_SQL), "era")
    rows = result.collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (e, f) for e in eras for f in FEATURES
    )
    for era, feature, n_tracks, *estimates in rows:
        values = np.sort([track[feature] for track in eras[era]])
        assert n_tracks == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            ranks = np.flatnonzero(values == estimate) + 1
            assert np.abs(ranks - quantile * n_tracks).min() <= 0.01 * n_tracks + 1


@pytest.mark.job("approx_artist_audience")
def test_artist_audience_is_exact_at_low_cardinality(result, data_dir):
    assert_same_rows(
        records(result), query(data_dir, libraries.EXACT_ARTIST_AUDIENCE_SQL)
    )


def test_large_artist_audience_is_within_tolerance_and_ignores_duplicates(
    spark, tmp_path
):
    saved_df = spark.range(200_000).selectExpr(
        "id listener_id", "'Ada' artist", "hex(id) spotify_id"
    )
    estimates = []
    for batch_df in (saved_df, saved_df.filter("listener_id % 3 = 0").repartition(5)):
        batch_df.write.parquet(str(tmp_path / "saved_tracks.parquet"), mode="append")
        estimates.append(
            libraries.approx_artist_audience(spark, str(tmp_path)).first()[2:]
        )
    assert estimates[0] == estimates[1] == pytest.approx((200_000, 200_000), rel=0.04)
