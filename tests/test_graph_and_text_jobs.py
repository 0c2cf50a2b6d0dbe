"""Compare the graph and fuzzy-matching jobs with brute-force reference implementations."""

import pytest

from tests import brute_force
from tests.brute_force import group_by_key
from tests.comparison import assert_same_rows, query
from tracklake.jobs import artists, matching


@pytest.mark.job("artist_circles")
def test_artist_circles(result, data_dir):
    artists_per_track = group_by_key(
        query(data_dir, artists.TRACK_ARTISTS_SQL), "id", "artist_key"
    ).values()
    expected = brute_force.connected_components(
        set().union(*artists_per_track), artists_per_track
    )
    assert_same_rows(result.collect(), expected)


@pytest.mark.job("artist_influence")
def test_artist_influence(result, data_dir):
    pairs = query(data_dir, artists.ARTIST_COLLABORATION_PAIRS_SQL)
    edges = [(pair["artist_a"], pair["artist_b"], pair["n_tracks"]) for pair in pairs]
    assert_same_rows(result.collect(), brute_force.page_rank(edges, iterations=20))


@pytest.mark.job("recording_groups")
def test_recording_groups(result, data_dir):
    join_keys = query(data_dir, matching.ID_LABELS_SQL)
    complete_keys = [
        {"id": row["id"], "label": (row["join_name"], row["join_artist"])}
        for row in join_keys
        if row["join_name"] and row["join_artist"]
    ]
    ids = {row["id"] for row in join_keys}
    expected = brute_force.connected_components(
        ids, group_by_key(complete_keys, "label", "id").values()
    )
    assert_same_rows(result.collect(), expected)


@pytest.mark.job("fuzzy_match_titles")
def test_fuzzy_match_titles(result, data_dir):
    tracks_by_artist = group_by_key(
        query(data_dir, matching.LABELLED_TRACKS_SQL), "join_artist"
    )
    saved_tracks = query(data_dir, matching.DEDUP_SAVED_TRACKS_SQL)
    expected = []
    for title, artist in (
        (row["join_name"], row["join_artist"]) for row in saved_tracks
    ):
        if not (title and artist):
            continue
        candidates = [
            (
                brute_force.edit_distance(title, t["join_name"]),
                -t["popularity"],
                t["id"],
                t["name"],
            )
            for t in tracks_by_artist.get(artist, [])
            if abs(len(title) - len(t["join_name"])) <= 2
        ]
        distance, _, track_id, name = min(candidates, default=(0, 0, None, None))
        if distance in (1, 2):
            expected.append((title, artist, track_id, name, distance))
    assert expected
    assert_same_rows(result.collect(), expected)
