"""Tests for batch job outputs and rerun behaviour."""

import csv
import io
from datetime import date
from pathlib import Path

import pytest

from tests import made_up
from tests.comparison import assert_same_rows, query, records
from tests.made_up import make_page_calls, page
from tests.test_jobs import JOBS, REFERENCE_QUERIES
from tracklake import cli
from tracklake.publishing import layers
from tracklake.schemas import CATALOG_SCHEMA, LIBRARY_HEADER
from tracklake.sources.text_formats import read_csv_export
from tracklake.streaming.arrivals import stream_landing_files
from tracklake.streaming.library_files import ingest


def read_library_file_ids(folder: Path) -> dict[str, list[str]]:
    """Map each library CSV's relative path to its track IDs, in file order."""
    ids_by_file = {}
    for file in folder.rglob("*.csv"):
        with file.open(newline="") as lines:
            header, *rows = csv.reader(lines)
        assert ",".join(header) == LIBRARY_HEADER
        ids_by_file[str(file.relative_to(folder))] = [
            track_id for _, _, _, track_id in rows
        ]
    return ids_by_file


def test_schema_inference_preserves_all_values(spark, data_dir):
    bronze_df = JOBS["land_catalog_inferred"](spark, data_dir)
    parsers = [
        {"string": str, "double": float}.get(dtype, int)
        for _, dtype in bronze_df.dtypes
    ]
    expected = [
        [
            parse(field) if field else None
            for parse, field in zip(parsers, fields + [""] * 19)
        ]
        for file in query(data_dir, "FROM catalog_files")
        for fields in list(csv.reader(io.StringIO(file["content"])))[1:]
        if fields
    ]
    assert bronze_df.columns == CATALOG_SCHEMA.names and {int, float} < set(parsers)
    assert_same_rows(bronze_df.collect(), expected)


def test_era_filter_prunes_partitions(spark, odd_dir, out):
    era_df = JOBS["land_catalog_by_era"](spark, odd_dir, out).filter(
        "periode_30_ans = '1920-1950'"
    )
    for file in Path(out, "bronze/catalog_by_era").glob(
        "periode_30_ans=inconnue/*.parquet"
    ):
        file.write_bytes(b"made unreadable for the test")
    assert {row.annee for row in era_df.collect()} == {1921}


def test_quarantine_keeps_all_columns_and_row_counts_reconcile(spark, odd_dir, out):
    JOBS["catalog_rejects"](spark, odd_dir, out)
    quarantine_df = spark.read.parquet(f"{out}/rejects/catalog")
    assert quarantine_df.columns == [*CATALOG_SCHEMA.names, "reason", "bad_columns"]
    valid_count = JOBS["clean_catalog"](spark, odd_dir, out).count()
    assert quarantine_df.count() + valid_count == len(
        made_up.edge_case_tables()["track_catalog"]
    )


def test_refresh_snapshot_publishes_only_complete_changed_fetches_once(
    spark, odd_dir, out
):
    folder = Path(out, "exports/snapshots")
    JOBS["refresh_snapshot"](spark, odd_dir, out)
    mtimes = {file: file.stat().st_mtime_ns for file in folder.iterdir()}
    JOBS["refresh_snapshot"](spark, odd_dir, out)
    assert {file: file.stat().st_mtime_ns for file in folder.iterdir()} == mtimes
    assert read_library_file_ids(folder) == {
        "saved_1_2026-01-02_02-24-00_000000.csv": ["t0", "t1", "t2", "t2", "", "", ""],
        "saved_1_2026-01-02_09-36-00_000000.csv": ["t0", "t3"],
        "saved_1_2026-01-03_02-24-00_000000.csv": ["t0", "t3"],
        "saved_1_2026-01-03_04-48-00_000000.csv": [],
        "saved_4_2026-01-02_21-36-00_000000.csv": ["t5", "", ""],
    }


def test_published_snapshots_feed_the_bronze_stream(spark, tmp_path, out):
    data_dir = made_up.write_tables(
        tmp_path, saved_pages=make_page_calls((42, 1, 0, page("a", "b")))
    )
    JOBS["refresh_snapshot"](spark, data_dir, out)
    file_stream = stream_landing_files(spark, f"{out}/exports/snapshots")
    bronze_df = ingest(file_stream, f"{out}/bronze", f"{out}/rejects").result()
    assert sorted(bronze_df["listener_id", "spotify_id"].collect()) == [
        (42, "a"),
        (42, "b"),
    ]


def test_refresh_snapshot_reads_pages_from_folder_within_date_range(
    spark, tmp_path, out
):
    folder = tmp_path / "pages"
    folder.mkdir()
    for day, track_id in enumerate("abc"):
        (folder / f"page_7_{made_up.at(day).timestamp():.0f}_0.json").write_text(
            page(track_id)
        )
    day = made_up.at(1).date()
    JOBS["refresh_snapshot"](
        spark, "unused", out, str(folder), first_day=day, last_day=day
    )
    assert list(read_library_file_ids(Path(out)).values()) == [["b"]]


def test_daily_export_overwrites_only_its_own_partition(spark, tmp_path, out):
    morning = make_page_calls(
        (1, 0.1, 0, page("a")), (1, 1.1, 0, page("b")), (2, 1.1, 0, page("c"))
    )
    evening = make_page_calls(
        (1, 1.9, 0, page("e", "d")), (2, 1.9, 0, page()), (1, 0.9, 0, None)
    )
    for run, pages in enumerate([morning, evening]):
        data_dir = made_up.write_tables(tmp_path / str(run), saved_pages=pages)
        JOBS["export_daily_snapshot"](spark, data_dir, out)
    assert read_library_file_ids(Path(out, "exports/daily")) == {
        "snapshot_day=2026-01-01/saved_1_tracks.csv": ["a"],
        "snapshot_day=2026-01-02/saved_1_tracks.csv": ["e", "d"],
        "snapshot_day=2026-01-02/saved_2_tracks.csv": [],
    }


def test_audio_features_are_exported_only_when_non_empty(spark, odd_dir, tmp_path, out):
    responses_path = "feature_responses.parquet"
    (tmp_path / responses_path).symlink_to(Path(odd_dir, responses_path))
    assert JOBS["export_audio_features"](spark, str(tmp_path), out).isEmpty()
    assert not Path(out).exists()
    features_df = JOBS["export_audio_features"](spark, odd_dir, out)
    exported_df = read_csv_export(
        spark, f"{out}/exports/audio_features", features_df.schema
    )
    assert_same_rows(exported_df.collect(), features_df.collect())


def test_cli_passes_typed_options(spark, odd_dir, out, capsys):
    cli.main(["tracks_of_year", odd_dir, "--year", "1950", "--save", out], spark)
    assert "release_year" in capsys.readouterr().out
    expected = query(
        odd_dir, REFERENCE_QUERIES["tracks_of_year"].replace("1921", "1950")
    )
    assert_same_rows(records(spark.read.parquet(out)), expected)


def test_cli_runs_all_layers_from_raw_folders(spark, tmp_path, out):
    files = {
        "catalog": made_up.make_catalog_file("", 0, *map(made_up.track, "abc")),
        "saved": made_up.make_library_file("", 0, 0, "a"),
    }
    for name, file in files.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "data.csv").write_text(file["content"], newline="")
    folders = [str(tmp_path / name) for name in files]
    cli.main(["layers", *folders, out, "--run-date", "2026-03-04"], spark)
    with Path(out, "exports/recommendations_2026-03-04.csv").open() as export_file:
        assert {row["id"] for row in csv.DictReader(export_file)} == {"b", "c"}

    # Downstream jobs read their input directly from the lake.
    assert [
        row.spotify_id for row in JOBS["library_history"](spark, out).collect()
    ] == ["a"]
    assert JOBS["refine_saved_tracks"](spark, out, out).first().line_no == 1
    tracks = JOBS["canonical_tracks"](spark, out)
    assert tracks.count() == 3 and all(
        "/silver/catalog/" in file for file in tracks.inputFiles()
    )


def test_cli_requires_out_for_jobs_that_write_output():
    with pytest.raises(SystemExit):
        cli.build_parser(JOBS).parse_args(["clean_catalog", "tables"])


def test_land_catalog_rerun_reflects_changed_and_removed_files(spark, tmp_path, out):
    for run, files in enumerate(
        [{"data.csv": "old", "gone.csv": "gone"}, {"data.csv": "new"}]
    ):
        rows = [
            made_up.make_catalog_file(path, 0, made_up.track(id_))
            for path, id_ in files.items()
        ]
        data_dir = made_up.write_tables(tmp_path / str(run), catalog_files=rows)
        bronze_df = JOBS["land_catalog"](spark, data_dir, out)
        assert {row.id for row in bronze_df.collect()} == set(files.values())


def test_merge_classifies_changes_against_the_initial_catalog(spark, tmp_path, out):
    original = made_up.track("a")
    revised = made_up.track("a", name="Revised")
    made_up.write_tables(tmp_path, track_catalog=[original])
    deliveries = [(revised, made_up.track("b")), (original, made_up.track("c", id="b"))]
    for day, rows in enumerate(deliveries):
        file = made_up.make_catalog_file(f"{day}.csv", day, *rows)
        data_dir = made_up.write_tables(tmp_path, catalog_files=[file])
        merged_df = JOBS["merge_catalog_delivery"](spark, data_dir, out)
    assert dict(merged_df["id", "change"].collect()) == {
        "a": "unchanged",
        "b": "inserted",
    }


def test_every_job_has_help():
    assert all(name in cli.build_parser(JOBS).format_help() for name in JOBS)
