"""Tests for streaming jobs with incremental and out-of-order input, restarts and batch replays."""

import os
import random
import time
from pathlib import Path

import numpy as np
import pytest

from tests import made_up
from tests.brute_force import group_by_key, feature_matrix
from tests.comparison import assert_same_rows, query, records
from tests.test_jobs import JOBS, REFERENCE_QUERIES
from tests.test_recommendation_jobs import expected_stream_recommendations
from tracklake.jobs.landing import INGEST_SAVED_TRACKS_SQL
from tracklake.jobs.songs import INSERT_NEW_SONGS_SQL
from tracklake.schemas import SAVED_TRACK_SCHEMA
from tracklake.sources.batches import read_batches
from tracklake.streaming import library_files
from tracklake.streaming.arrivals import DEFAULT_LISTENER_ID, stream_landing_files

# Maps each streaming job to its source table.
STREAMED_TABLES = {
    "ingest_saved_tracks": "saved_files",
    "ingest_saved_archive": "saved_files",
    "enrich_saved_stream": "saved_files",
    "stream_recommendations": "saved_files",
    "refine_saved_tracks": "saved_tracks",
    "stream_distinct_saves": "saved_tracks",
    "stream_song_table": "saved_tracks",
    "stream_current_libraries": "saved_tracks",
    "stream_artist_reach": "saved_tracks",
    "stream_trends_mart": "catalog_files",
    "ingest_transactions": "transaction_log",
    "ingest_transactions_raw": "transaction_log",
    "stream_latest_transactions": "transaction_log",
    "stream_hourly_transactions": "transaction_log",
}


def delete_last_commits(out: str) -> None:
    """Simulate each stream crashing after writing its last batch but before committing it."""
    for commits in Path(out).glob("**/_checkpoint/commits"):
        if latest := max(
            (file.name for file in commits.glob("[0-9]*")), key=int, default=None
        ):
            (commits / latest).unlink()
            (commits / f".{latest}.crc").unlink(missing_ok=True)


def run_in_pieces(job, spark, odd_dir: str):
    """Run a job on three chunks of shuffled edge-case rows, simulating a crash after the second."""
    tables = made_up.edge_case_tables()
    source_table = STREAMED_TABLES[job.__name__]
    rows = tables.pop(source_table)
    random.Random(job.__name__).shuffle(rows)
    data_dir = made_up.write_tables(f"{odd_dir}-{job.__name__}", **tables)
    for chunk_index in range(3):
        made_up.write_tables(data_dir, **{source_table: rows[chunk_index::3]})
        result = job(spark, data_dir, f"{data_dir}/lake a+b")
        if chunk_index == 1:
            delete_last_commits(data_dir)
    return result


edge_case_tables_only = pytest.mark.parametrize("data_dir", ["odd_dir"], indirect=True)


@edge_case_tables_only
@pytest.mark.job(how=run_in_pieces)
@pytest.mark.parametrize(
    "name", [name for name in STREAMED_TABLES if name in REFERENCE_QUERIES]
)
def test_incremental_runs_with_crash_match_reference_query(result, data_dir, name):
    assert_same_rows(records(result), query(data_dir, REFERENCE_QUERIES[name]))


@edge_case_tables_only
@pytest.mark.job("stream_recommendations", how=run_in_pieces)
def test_recommendations_use_latest_file_regardless_of_arrival_order(result, data_dir):
    assert_same_rows(result.collect(), expected_stream_recommendations(data_dir))


@edge_case_tables_only
@pytest.mark.job("stream_distinct_saves", how=run_in_pieces)
def test_each_save_is_emitted_once(result, odd_dir):
    sql = "SELECT listener_id, spotify_id, exported_at FROM saved_tracks WHERE spotify_id <> ''"
    source_rows = {tuple(row.values()) for row in query(odd_dir, sql)}
    emitted_rows = [tuple(row.values()) for row in records(result)]
    assert set(emitted_rows) <= source_rows
    assert sorted(row[:2] for row in emitted_rows) == sorted(
        {row[:2] for row in source_rows}
    )


@edge_case_tables_only
@pytest.mark.job("stream_song_table", how=run_in_pieces)
def test_each_new_song_is_inserted_once(result, odd_dir):
    songs = records(result)
    actual = group_by_key(songs, "is_new")
    expected = group_by_key(query(odd_dir, INSERT_NEW_SONGS_SQL), "is_new")
    assert_same_rows(actual[False], expected[False])
    assert_same_rows(
        *([song["spotify_id"] for song in rows[True]] for rows in (actual, expected))
    )
    assert len({song["id"] for song in songs}) == len(songs)
    source_rows = query(
        odd_dir, f"SELECT {', '.join(SAVED_TRACK_SCHEMA.names)} FROM saved_tracks"
    )
    for song in actual[True]:
        assert None not in song.values()
        assert {name: song[name] for name in SAVED_TRACK_SCHEMA.names} in source_rows


def test_late_snapshot_does_not_repopulate_an_emptied_library(spark, tmp_path, out):
    batches = [
        (made_up.make_snapshot(1, 1, "a", "b"), ["a", "b"]),
        (made_up.make_snapshot(1, 3, "b", "c"), ["b", "c"]),
        (made_up.make_snapshot(1, 5, ("No id", "Ada", "Album", None)), []),
        (made_up.make_snapshot(1, 4, "a", "d"), []),
    ]
    for rows, expected in batches:
        data_dir = made_up.write_tables(tmp_path, saved_tracks=rows)
        library = JOBS["stream_current_libraries"](spark, data_dir, out)
        assert sorted(row.spotify_id for row in library.collect()) == expected


def test_invalid_headers_and_corrupt_lines_are_quarantined(spark, odd_dir, out):
    def read_rejects(folder: str) -> list:
        df = read_batches(
            spark, f"{out}/rejects/{folder}", library_files.REJECTED_LINE_SCHEMA
        )
        return df["reason", "path"].collect()

    JOBS["ingest_saved_tracks"](spark, odd_dir, out)
    JOBS["enrich_saved_stream"](spark, odd_dir, out)
    bad_headers = [
        ("bad_header", f"{name}.csv") for name in ("shuffled", "late header", "marked")
    ]
    assert_same_rows(read_rejects("saved_files"), bad_headers)
    assert_same_rows(
        read_rejects("saved_lines"), bad_headers + [("corrupt", "ragged.csv")] * 2
    )


def test_files_split_across_tasks_are_fully_ingested(spark, settings, odd_dir, out):
    settings({"spark.sql.files.maxPartitionBytes": "97"})
    bronze_df = JOBS["ingest_saved_tracks"](spark, odd_dir, out)
    assert_same_rows(records(bronze_df), query(odd_dir, INGEST_SAVED_TRACKS_SQL))


def test_every_message_is_either_counted_or_quarantined(spark, odd_dir, out):
    states = JOBS["stream_latest_transactions"](spark, odd_dir, out).collect()
    quarantined = records(spark.read.parquet(f"{out}/rejects/transactions"))
    source_messages = made_up.edge_case_tables()["transaction_log"]
    assert all(message in source_messages for message in quarantined)
    assert sum(state.n_messages for state in states) + len(quarantined) == len(
        source_messages
    )


def test_running_stream_ingests_new_files_and_derives_listener_ids(
    spark, tmp_path, out
):
    folder = tmp_path / "dropped"
    (folder / "day=1").mkdir(parents=True)

    def upload_file(name: str) -> None:
        (tmp_path / "upload").write_text(
            made_up.make_library_file(name, 0, 0, "t0")["content"]
        )
        os.replace(tmp_path / "upload", folder / name)

    upload_file("saved_17_monday.csv")
    upload_file("day=1/ignored.csv")
    file_stream = stream_landing_files(spark, str(folder))
    with library_files.ingest(
        file_stream, out, f"{out}-rejects", "1 second"
    ) as ingestion:
        ingestion.queries[0].processAllAvailable()
        upload_file("saved_tracks.csv")
        deadline = time.monotonic() + 60
        while ingestion.read().count() < 2 and time.monotonic() < deadline:
            ingestion.queries[0].processAllAvailable()
    actual = sorted(ingestion.read()["path", "listener_id"].collect())
    assert actual == [
        ("saved_17_monday.csv", 17),
        ("saved_tracks.csv", DEFAULT_LISTENER_ID),
    ]


def test_taste_centroids_drift_towards_new_saves_and_survive_restarts(
    spark, tmp_path, out
):
    durations = {"short": 100_000, "shorter": 90_000, "long": 900_000}
    catalog = [
        made_up.track(name, duration_ms=duration)
        for name, duration in durations.items()
    ]
    short, shorter, long = feature_matrix(catalog)
    made_up.write_tables(tmp_path, track_catalog=catalog)
    batches = [
        made_up.make_snapshot(1, 0, "short", "short", "unknown"),
        made_up.make_snapshot(1, 7, "short", "long"),
        made_up.make_snapshot(2, 7, "shorter", late=7),
        [],
    ]
    for rows in batches:
        data_dir = made_up.write_tables(tmp_path, saved_tracks=rows)
        history = JOBS["stream_taste_drift"](
            spark, data_dir, out, half_life_days=7.0
        ).collect()
        delete_last_commits(out)
    centroid = (0.25 * short + 0.5 * shorter) / 0.75
    assert_same_rows(
        [row[1:] for row in history],
        [
            (0, made_up.at(0).date(), short.tolist(), 1.0, 1, 0.0),
            (1, made_up.at(7).date(), long.tolist(), 1.0, 1, 0.0),
            (
                0,
                made_up.at(14).date(),
                centroid.tolist(),
                0.75,
                1,
                np.linalg.norm(centroid - short),
            ),
        ],
    )


def test_taste_drift_ignores_row_order_and_has_no_lookahead(spark, tmp_path):
    rng = random.Random(0)
    names = [f"t{index}" for index in range(30)]
    saves = [
        row
        for day in range(4)
        for listener in range(3)
        for row in made_up.make_snapshot(listener, day, *rng.sample(names, 12))
    ]

    def run_taste_drift(label: str, rows: list) -> list:
        tables = {
            "track_catalog": list(map(made_up.track, names)),
            "saved_tracks": rows[::2],
        }
        made_up.write_tables(tmp_path / label, **tables)
        data_dir = made_up.write_tables(tmp_path / label, saved_tracks=rows[1::2])
        return JOBS["stream_taste_drift"](spark, data_dir).collect()

    history = run_taste_drift("reversed", saves[::-1])
    assert sum(row.n_saves for row in history) == len(
        {(s["listener_id"], s["title"]) for s in saves}
    )
    early_history = [row for row in history if row.day <= made_up.at(2).date()]
    assert_same_rows(run_taste_drift("early", saves[: 3 * 3 * 12]), early_history)
