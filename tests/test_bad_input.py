"""Tests for subtly malformed input. All values are synthetic."""

import pytest

from tests import made_up
from tests.test_jobs import JOBS
from tracklake.functions.payloads import with_parsed_json
from tracklake.plans.catalog import feature_rows
from tracklake.schemas import INT, STRING, build_schema


def test_json_object_with_trailing_members_parses_to_null(spark):
    payloads = {
        '{"id":"t1"},"x":1': None,
        '{"id":"t2"},"_body":{"id":"t3"}': None,
        '{"id":"t4"},"_seal":0} and more': None,
        ' {"id":"t5","n":"five"} ': ("t5", None),
    }
    df = spark.createDataFrame([(text,) for text in payloads], "text string")
    assert (
        dict(
            with_parsed_json(
                df, "text", build_schema(id=STRING, n=INT), "body"
            ).collect()
        )
        == payloads
    )


def test_non_numeric_feature_drops_only_its_row_with_inferred_schema(spark, tmp_path):
    file = made_up.make_catalog_file(
        "data.csv", 0, made_up.track("a", tempo="fast"), made_up.track("b")
    )
    data_dir = made_up.write_tables(tmp_path, catalog_files=[file])
    catalog_df = JOBS["land_catalog_inferred"](spark, data_dir)
    assert [row.id for row in feature_rows(catalog_df).collect()] == ["b"]


def stage_input_files(
    tmp_path, table_name: str, files: list[dict], in_folder: bool
) -> dict:
    """Write the files to a table or a directory and return the job arguments to read them."""
    if not in_folder:
        return {"data_dir": made_up.write_tables(tmp_path, **{table_name: files})}
    for file in files:
        (tmp_path / file["path"]).write_bytes(file["content"].encode())
    return {"data_dir": "unused", "folder": str(tmp_path)}


@pytest.mark.parametrize("in_folder", [False, True])
def test_suffixed_numbers_are_null_and_bare_cr_does_not_split_records(
    spark, tmp_path, in_folder
):
    rows = [
        made_up.track("a", tempo="120f", name="x\ry"),
        made_up.track("b", tempo="3d", name='say "hi", twice'),
        made_up.track("#c", tempo="1e2", name=" \\ "),
    ]
    files = [made_up.make_catalog_file("data.csv", 0, *rows)]
    job_kwargs = stage_input_files(tmp_path, "catalog_files", files, in_folder)
    actual = JOBS["land_catalog"](spark, **job_kwargs)["id", "name", "tempo"].collect()
    assert actual == [
        ("a", "x\ry", None),
        ("b", 'say "hi", twice', None),
        ("#c", " \\ ", 100),
    ]
    assert JOBS["stream_trends_mart"](spark, **job_kwargs).first().avg_tempo == 100


@pytest.mark.parametrize("in_folder", [False, True])
def test_library_files_are_ingested_regardless_of_extension(spark, tmp_path, in_folder):
    names = ["b.csv.gz", "b.csv.bz2"] + ["b.csv._COPYING_"] * (not in_folder)
    files = [made_up.make_library_file(name, 0, 0, "t0") for name in names]
    files.append(files[0] | {"path": "noise.gz", "content": "\x1f\x8b\x00"})
    job_kwargs = stage_input_files(tmp_path, "saved_files", files, in_folder)
    ingested_df = JOBS["ingest_saved_tracks"](spark, **job_kwargs)
    assert sorted(row.path for row in ingested_df.collect()) == sorted(names)
