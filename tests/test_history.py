"""Tests for the multi-layer jobs: history, momentum, deliveries and compaction."""

import os
import random
import shutil
import time
from pathlib import Path

import pytest

from tests import made_up
from tests.comparison import assert_same_rows, connect, query, records
from tests.made_up import (
    at,
    make_page_calls,
    make_catalog_file,
    make_library_file,
    page,
    make_snapshot,
    track,
)
from tests.test_jobs import JOBS, REFERENCE_QUERIES
from tests.test_streams import delete_last_commits
from tracklake import filesystem
from tracklake.jobs.recommendations import COVERAGE_SQL
from tracklake.operators.as_of import as_of_join
from tracklake.publishing import compaction
from tracklake.schemas import SNAPSHOT_LINE_SCHEMA
from tracklake.sources.batches import read_batches
from tracklake.sources.tables import create_empty_df, read_table
from tracklake.streaming.arrivals import stream_landing_files
from tracklake.streaming.momentum import run_momentum_pipeline

STREAMED_TABLES = {
    "sync_libraries": ["saved_tracks", "saved_files", "saved_pages"],
    "stream_track_momentum": ["saved_files"],
    "stream_match_deliveries": ["saved_files", "catalog_files"],
    "compact_saved_history": ["saved_tracks"],
}
with_empty_data_dir = pytest.mark.parametrize("data_dir", ["empty_dir"], indirect=True)


def tables_with_timestamp_ties() -> dict[str, list[dict]]:
    """Return the edge-case tables, plus snapshots whose timestamps tie across all sources."""
    rng = random.Random(7)
    tables = made_up.edge_case_tables()
    ids = ["t0", "t1", "t2", "u0", "u1", "u2"]
    for i in range(40):
        listener_id = rng.randrange(1, 4)
        days = [rng.randrange(12) / 2 for _ in range(4)]
        saved_ids = [rng.sample(ids, rng.randrange(5)) for _ in range(3)]
        call = (
            listener_id,
            days[2],
            rng.choice([0, 0, 1]),
            page(*saved_ids[2], last=rng.random() < 0.7),
        )
        updated_track = track(rng.choice(ids[1:-1]), popularity=i)
        tables["saved_tracks"] += make_snapshot(
            listener_id, days[0], *saved_ids[0], late=rng.randrange(3)
        )
        tables["saved_files"].append(
            make_library_file(f"{i}.csv", listener_id, days[1], *saved_ids[1])
        )
        tables["saved_pages"] += make_page_calls(call, first_id=1000 + i)
        tables["catalog_files"].append(
            make_catalog_file(f"{i}.csv", days[3] + 1, updated_track)
        )
    return tables


def run_in_pieces(job, spark, empty_dir: str):
    """Run a job on three batches of out-of-order input, simulating a crash after the second."""
    tables = tables_with_timestamp_ties()
    streamed = {name: tables.pop(name) for name in STREAMED_TABLES[job.__name__]}
    for name, rows in streamed.items():
        random.Random(name).shuffle(rows)
    data_dir = made_up.write_tables(f"{empty_dir}-{job.__name__}", **tables)
    for batch in range(3):
        made_up.write_tables(
            data_dir, **{name: rows[batch::3] for name, rows in streamed.items()}
        )
        result = job(spark, data_dir, f"{data_dir}/lake a+b")
        if batch == 1:
            delete_last_commits(data_dir)
    return result


def run_on(**tables: list[dict]):
    """Return a job runner that writes these tables to ``example`` and outputs to ``example/lake``."""

    def run(job, spark, empty_dir: str):
        data_dir = made_up.write_tables(f"{empty_dir}-{job.__name__}/example", **tables)
        return job(spark, data_dir, f"{data_dir}/lake")

    return run


def values(df) -> list[tuple]:
    return [tuple(row.values()) for row in records(df)]


def land_file(folder: Path, name: str, day: float, content: str) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    temp_file = folder / f".{name}"
    temp_file.write_text(content)
    os.utime(temp_file, (at(day).timestamp(),) * 2)
    temp_file.rename(folder / name)


def land_library_file(folder: Path, listener_id: int, day: float, *ids: str) -> None:
    name = f"saved_{listener_id}_{day}.csv"
    land_file(
        folder, name, day, make_library_file(name, listener_id, day, *ids)["content"]
    )


@with_empty_data_dir
@pytest.mark.job(how=run_in_pieces)
@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_result_is_unaffected_by_arrival_order_batching_and_crash(
    result, data_dir, name
):
    assert_same_rows(
        records(result), query(f"{data_dir}-{name}", REFERENCE_QUERIES[name])
    )


MULTI_SOURCE_TABLES = {
    "saved_tracks": [*make_snapshot(1, 0, "a", "b"), *make_snapshot(1, 1, "outranked")],
    "saved_files": [
        make_library_file("1.csv", 1, 1, "loses the tie"),
        make_library_file("2.csv", 1, 1, "b"),
        make_library_file("wrong.csv", 1, 1.5, content="Spotify ID\n"),
        make_library_file("emptied.csv", 1, 4),
    ],
    "saved_pages": make_page_calls(
        (1, 2, 0, page(last=False)), (1, 3, 0, page("b", "a")), (1, 5, 0, page("c"))
    ),
}


@with_empty_data_dir
@pytest.mark.job("sync_libraries", how=run_on(**MULTI_SOURCE_TABLES))
def test_rejected_files_and_incomplete_fetches_are_reported_without_removing_tracks(
    spark, result, data_dir
):
    periods = [
        (1, "a", at(0), "history", at(1), "file"),
        (1, "a", at(3), "fetch", at(4), "file"),
        (1, "b", at(0), "history", at(4), "file"),
        (1, "c", at(5), "fetch", None, None),
    ]
    assert_same_rows(values(result), periods)
    lake = f"{data_dir}-sync_libraries/example/lake"
    files_df = read_batches(
        spark, f"{lake}/rejects/snapshot_files", "path string, reason string"
    )
    assert values(files_df) == [("wrong.csv", "bad_header")]
    fetches_df = read_batches(
        spark, f"{lake}/rejects/snapshot_fetches", "fetched_at timestamp"
    )
    assert values(fetches_df) == [(at(2),)]
    lines_df = read_batches(
        spark, f"{lake}/bronze/snapshot_lines", SNAPSHOT_LINE_SCHEMA
    )
    lineage_df = lines_df.filter("spotify_id = 'a'").select(
        "origin", "arrived_at", "line_no"
    )
    assert_same_rows(values(lineage_df), [("history", at(0), 1), ("fetch", at(3), 2)])


def sync_real_folders(job, spark, empty_dir: str):
    root = Path(f"{empty_dir}-folders")
    land_library_file(root / "files", 7, 1, "a", "b")
    land_file(root / "pages", f"page_7_{int(at(2).timestamp())}_0.json", 2, page("b"))
    return job(spark, str(root), f"{root}/lake", f"{root}/files", f"{root}/pages")


@with_empty_data_dir
@pytest.mark.job("sync_libraries", how=sync_real_folders)
def test_sync_reads_landing_folders_without_source_tables(result):
    periods = [
        (7, "a", at(1), "file", at(2), "fetch"),
        (7, "b", at(1), "file", None, None),
    ]
    assert_same_rows(values(result), periods)


def test_initial_sync_does_not_materialize_intermediate_members_or_changes(
    spark, tmp_path, rows_stored
):
    ids = [f"t{i}" for i in range(30)]
    saved_rows = [*make_snapshot(1, 0, *ids[:20]), *make_snapshot(1, 1, *ids[10:])]
    periods_df = JOBS["sync_libraries"](
        spark, made_up.write_tables(tmp_path, saved_tracks=saved_rows)
    )
    assert periods_df.count() == len(ids)
    assert max(rows_stored) == len({row["exported_at"] for row in saved_rows})


@pytest.mark.parametrize(
    "earlier", [[], make_snapshot(2, 0, "")], ids=["first sync", "later sync"]
)
def test_sync_ignores_duplicates_and_missing_keys(spark, tmp_path, out, earlier):
    # Synthetic rows with a null listener ID, export timestamp or track ID.
    (row,) = make_snapshot(1, 1, "x")
    null_key_rows = [
        row | {name: None} for name in ("listener_id", "exported_at", "spotify_id")
    ]
    saved_rows = [
        *make_snapshot(1, 0, "a", "a", "") * 2,
        *null_key_rows,
        *make_snapshot(1, 2, "a"),
    ]
    for rows in filter(None, [earlier, saved_rows]):
        data_dir = made_up.write_tables(tmp_path / "tables", saved_tracks=rows)
        result = JOBS["sync_libraries"](spark, data_dir, out)
    periods = [
        (1, "a", at(0), "history", at(1), "history"),
        (1, "a", at(2), "history", None, None),
    ]
    assert_same_rows(values(result), periods)


CATALOG_DELIVERY_TABLES = {
    "track_catalog": [track("old", popularity=1)],
    "catalog_files": [
        make_catalog_file(
            "a.csv", 2, track("old", popularity=2), track("new", popularity=3)
        ),
        make_catalog_file(
            "b.csv", 2, track("new", popularity=4), track("never", tempo=None)
        ),
    ],
    "saved_files": [
        make_library_file("before.csv", 1, 1, "old", "new", "never"),
        make_library_file("then.csv", 1, 2, "old", "new", "new"),
    ],
}


@with_empty_data_dir
@pytest.mark.job("stream_match_deliveries", how=run_on(**CATALOG_DELIVERY_TABLES))
def test_save_matches_as_of_catalog_version_or_falls_back_to_earliest(result):
    expected = [
        ("before.csv", "old", "known", None, 1),
        ("before.csv", "new", "late", "a.csv", 3),
        ("before.csv", "never", "waiting", None, None),
        ("then.csv", "old", "known", "a.csv", 2),
        ("then.csv", "new", "known", "b.csv", 4),
    ]
    actual_df = result["path", "spotify_id", "status", "catalog_path", "popularity"]
    assert_same_rows(actual_df.collect(), expected)


def test_late_file_reaches_gold_while_pipeline_is_running(spark, tmp_path, out):
    def wait_for(*expected: tuple) -> None:
        deadline = time.monotonic() + 240
        while sorted(values(pipeline.read())) != sorted(expected):
            assert time.monotonic() < deadline and all(
                q.isActive for q in pipeline.queries
            )
            time.sleep(1)

    folder = tmp_path / "dropped"
    empty_df = create_empty_df(spark, "listener_id long, spotify_id string")
    day_1, day_2 = at(1).date(), at(2).date()
    land_library_file(folder, 1, 2, "a")
    file_stream = stream_landing_files(spark, str(folder))
    with run_momentum_pipeline(
        file_stream, lambda: empty_df, out, "1 second"
    ) as pipeline:
        wait_for((day_2, "a", 1, 0, 1))
        land_library_file(folder, 1, 1, "a", "b")
        wait_for((day_1, "a", 1, 0, 1), (day_1, "b", 1, 0, 1), (day_2, "b", 0, 1, 0))
    assert not any(query.isActive for query in pipeline.queries)


def test_as_of_join_matches_brute_force_when_key_spans_partitions(spark, scattered):
    rng = random.Random(3)
    keys = [0] * 30 + list(range(12))
    events, versions = (
        [
            (rng.choice(keys), rng.randrange(30), tiebreaker)
            for tiebreaker in range(size)
        ]
        for size in (400, 60)
    )
    schema = "key int, at int, tie int"
    versions_df = spark.createDataFrame(versions, schema).selectExpr(
        "*", "tie AS chosen"
    )
    actual_df = as_of_join(
        spark.createDataFrame(events, schema), versions_df, "key", "at", "tie"
    )

    def get_version_as_of(key: int, event_time: int) -> int | None:
        candidates = [row for row in versions if row[0] == key and row[1] <= event_time]
        return max(candidates)[-1] if candidates else None

    assert_same_rows(
        actual_df.collect(),
        [(*event, get_version_as_of(*event[:2])) for event in events],
    )


def test_compaction_overwrites_only_changed_partitions_that_pass_validation(
    spark, tmp_path, out, monkeypatch
):
    def compact(rows: list[dict], data_dir: Path = tmp_path / "tables") -> set[Path]:
        made_up.write_tables(data_dir, saved_tracks=rows)
        result = JOBS["compact_saved_history"](spark, str(data_dir), out)
        assert_same_rows(
            records(result), query(data_dir, REFERENCE_QUERIES["compact_saved_history"])
        )
        return set(Path(out).glob("**/export_day=*/*.parquet"))

    first_files = compact(
        [
            *make_snapshot(1, 0, "a"),
            *make_snapshot(2, 0.5, "a"),
            *make_snapshot(1, 1, "a", "b"),
        ]
    )
    second_files = compact(make_snapshot(1, 1, "a", "b", late=3))
    (unchanged_file,) = first_files & second_files
    assert (
        len(first_files) == len(second_files) == 2
        and unchanged_file.parent.name == "export_day=2026-01-01"
    )

    # Simulate a crash during an overwrite, which leaves a partition missing.
    shutil.rmtree(unchanged_file.parent)
    recovered_files = compact([])
    with monkeypatch.context() as patch, pytest.raises(compaction.RowsUnaccountedFor):
        patch.setattr(
            compaction, "merge_deliveries", lambda df: df.filter("spotify_id <> 'b'")
        )
        compact(make_snapshot(3, 1, "c"))
    assert all(file.exists() for file in recovered_files)
    assert len(compact(make_snapshot(1, 9, "z"), tmp_path / "other tables")) == 1
    assert not compact([], tmp_path / "no rows")


def create_saved_tracks_table(spark, folder: Path, rows: list[dict]):
    data_dir = made_up.write_tables(folder / "tables", saved_tracks=rows)
    return read_table(spark, data_dir, "saved_tracks")


def test_compaction_publishes_validated_files_for_new_partitions(
    spark, tmp_path, out, monkeypatch
):
    validated_files = []
    original_ledger = compaction._ledger

    def ledger_spy(df):
        validated_files.append({Path(file).name for file in df.inputFiles()})
        return original_ledger(df)

    monkeypatch.setattr(compaction, "_ledger", ledger_spy)
    lines = ["a", "a", (None,) * 4, ("",) * 4]
    published_files = set()
    for day in (0, 1):
        rows = [
            *make_snapshot(1, day, *lines, late=2) * 2,
            *make_snapshot(1, day, *lines),
        ]
        result = compaction.compact(
            create_saved_tracks_table(spark, tmp_path, rows), out
        )
        expected = query(
            tmp_path / "tables", REFERENCE_QUERIES["compact_saved_history"]
        )
        assert_same_rows(records(result), expected)
        published_files |= validated_files[-1]
        assert {Path(file).name for file in result.inputFiles()} == published_files
    assert sorted(os.listdir(out)) == ["export_day=2026-01-01", "export_day=2026-01-02"]


@pytest.mark.parametrize("empty_folder", [False, True])
def test_compaction_resumes_after_crash_while_publishing_new_partitions(
    spark, tmp_path, out, monkeypatch, empty_folder
):
    def rename_and_crash(*args):
        original_rename(*args)
        raise InterruptedError

    original_rename = filesystem.rename
    saved_df = create_saved_tracks_table(
        spark, tmp_path, [*make_snapshot(1, 0, "a"), *make_snapshot(1, 1, "a", "b") * 2]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "rename", rename_and_crash)
        patch.setattr(compaction, "discard", lambda *_: None)
        compaction.compact(saved_df, out)
    if empty_folder:
        Path(out, "export_day=2026-01-02").mkdir()
    expected = query(tmp_path / "tables", REFERENCE_QUERIES["compact_saved_history"])
    assert_same_rows(records(compaction.compact(saved_df, out)), expected)


@pytest.mark.parametrize(
    "fault",
    [
        lambda df: df.filter("spotify_id <> 'b'"),
        lambda df: df.filter("spotify_id IS NULL").distinct(),
        lambda df: df.distinct(),
        lambda df: df.replace("b", "c"),
        lambda df: df.withColumn("export_day", df.export_day + 1),
    ],
    ids=["line lost", "all lost", "delivery lost", "text altered", "wrong day"],
)
def test_initial_compaction_writes_nothing_when_validation_fails(
    spark, tmp_path, out, monkeypatch, fault
):
    monkeypatch.setattr(compaction, "merge_deliveries", fault)
    with pytest.raises(compaction.RowsUnaccountedFor):
        compaction.compact(
            create_saved_tracks_table(
                spark, tmp_path, make_snapshot(1, 0, "a", "b") * 2
            ),
            out,
        )
    assert not os.listdir(out)


def test_compaction_fails_on_null_export_timestamp(spark, tmp_path, out):
    # Synthetic row with a null export timestamp.
    invalid_rows = [row | {"exported_at": None} for row in make_snapshot(1, 0, "a")]
    with pytest.raises(compaction.RowsUnaccountedFor):
        compaction.compact(
            create_saved_tracks_table(spark, tmp_path, invalid_rows), out
        )
    assert not os.listdir(out)


def test_initial_compaction_of_empty_input_produces_empty_dataset(spark, tmp_path, out):
    saved_df = create_saved_tracks_table(spark, tmp_path, [])
    for empty_df in (saved_df, create_empty_df(spark, saved_df.schema)):
        assert compaction.compact(empty_df, out).isEmpty() and not os.listdir(out)


def cover_stored_recommendations(job, spark, data_dir: str):
    lake = f"{spark.conf.get('spark.sql.warehouse.dir')}/coverage-{Path(data_dir).name}"
    recommendations_df = JOBS["recommend_per_listener"](spark, data_dir, lake, n=3)
    connection = connect(data_dir)
    connection.register("recommendations", recommendations_df.toArrow())
    # Use another database to simulate a later session with no catalog entry for the stored table.
    mart_df = job(
        spark, data_dir, lake, refresh=False, database=f"later_{abs(hash(lake))}"
    )
    assert_same_rows(mart_df.collect(), connection.sql(COVERAGE_SQL).fetchall())
    return mart_df


@pytest.mark.job("recommendation_coverage", how=cover_stored_recommendations)
def test_coverage_is_computed_from_stored_recommendations(result):
    *eras, total = result.orderBy("n_tracks").collect()
    assert (
        total.periode_30_ans == "all"
        and total.n_recommendations == 3 * total.n_listeners > 0
    )
    assert sum(era.n_holdings for era in eras) == total.n_holdings


def test_features_are_cast_independently_and_blank_lines_are_skipped(spark, tmp_path):
    rows = [
        track("a", duration_ms=" 41.5 ", tempo="+1e2"),
        [],
        track("", duration_ms=7, tempo="0,5"),
        track("c", duration_ms=2**32 - 1, tempo="NaN"),
    ]
    catalog_file = make_catalog_file("f.csv", 1, *rows)
    cast_df = JOBS["cast_features"](
        spark, made_up.write_tables(tmp_path, catalog_files=[catalog_file])
    )
    assert_same_rows(
        cast_df["record_no", "id", "duration_ms", "tempo", "usable"].collect(),
        [
            (1, "a", 41.5, 100.0, True),
            (2, None, 7.0, None, False),
            (3, "c", 4294967295.0, made_up.NAN, False),
        ],
    )
