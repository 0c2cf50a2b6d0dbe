"""Tests for readers, writers and the scratch folder."""

import os
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from tests import made_up
from tests.comparison import assert_same_rows, records
from tracklake import filesystem, scratch
from tracklake.plans import audio_features, pages
from tracklake.schemas import BIGINT, DOUBLE, INT, STRING, build_schema
from tracklake.session import default_settings
from tracklake.sources import archive, parquet, text_formats
from tracklake.sources.batches import publish_once, read_batches
from tracklake.sources.buckets import BucketedCopy
from tracklake.sources.keyed_table import DELETED_COLUMN, KeyedTable
from tracklake.sources.named_files import write_files
from tracklake.sources.tables import read_table, stream_table
from tracklake.streaming import transactions
from tracklake.streaming.runner import append_parquet

TEXTS = [
    *made_up.EDGE_CASE_TITLES,
    "",
    None,
    "two\nlines",
    "\n",
    "cr\rand\r\nlf\r",
    "long" * 20_000,
]
NUMBERS = [0.1 + 0.2, 2.5e-05, -1e300, None]


@pytest.fixture
def awkward(spark):
    rows = [(text, NUMBERS[index % 4], text) for index, text in enumerate(TEXTS)]
    return spark.createDataFrame(
        rows, build_schema(first=STRING, number=DOUBLE, last=STRING)
    )


def mock_cluster_session(settings: dict):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_csv_export_round_trips(spark, awkward, out):
    for _ in range(2):
        text_formats.write_csv(awkward, out)
    restored_df = text_formats.read_csv_export(spark, out, awkward.schema)
    assert_same_rows(restored_df.collect(), awkward.collect())


def test_read_csv_export_rejects_reordered_header(spark, awkward, out):
    text_formats.write_csv(awkward["last", "number", "first"], out)
    with pytest.raises(Exception, match="header does not conform"):
        text_formats.read_csv_export(spark, out, awkward.schema).collect()


def test_csv_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "tracks.csv").write_text('name,year,tempo\n"a ""b"", c",1921,2.5e-05\n')
    df = text_formats.read_csv(spark, str(tmp_path))
    assert df.schema == build_schema(name=STRING, year=INT, tempo=DOUBLE)
    assert df.collect() == [('a "b", c', 1921, 2.5e-05)]


def test_json_keys_are_mapped_to_columns(spark, tmp_path):
    (tmp_path / "records.json").write_text(
        '{"Track ID": "x", "Title": ""}\n{"Title": "y"}\n'
    )
    schema = build_schema(title=STRING, id=STRING)
    keys = {"title": "Title", "id": "Track ID"}
    df = text_formats.read_json_records(spark, str(tmp_path), schema, keys)
    assert records(df) == [{"title": "", "id": "x"}, {"title": "y", "id": None}]


def test_replacing_a_partitioned_dataset_drops_old_partitions(spark, settings, out):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for era in ("old", "007"):
        stored_df = parquet.replace_parquet(
            spark.sql(f"SELECT '{era}' era, 1 n"), out, ["era"]
        )
    assert stored_df.collect() == [("007", 1)]


@pytest.mark.parametrize("replace", [parquet.replace_parquet, text_formats.write_csv])
def test_folder_with_non_spark_files_is_not_overwritten(spark, tmp_path, replace):
    (tmp_path / "thesis.txt").write_text("precious")
    with pytest.raises(FileExistsError):
        replace(spark.range(1), str(tmp_path))
    assert os.listdir(tmp_path) == ["thesis.txt"]


def test_commit_log_comparison_detects_uncommitted_files(spark, odd_dir, out):
    committed_df = append_parquet(
        stream_table(spark, odd_dir, "songs"), out, None
    ).result()
    read_table(spark, odd_dir, "songs").filter("id = 3").write.parquet(
        out, mode="append"
    )
    Path(out, "notes.txt").write_text("no data")
    counts = parquet.compare_with_commit_log(spark, out, committed_df.schema, "id")
    assert sorted(counts.collect()) == [(3, 1, 2), (40, 1, 1)]


def test_read_as_archive_preserves_paths_and_content(spark, out):
    files = {"old/a.csv": "1\r\n", "b c+d%20.csv.gz": "é"}
    for name, content in files.items():
        Path(out, name).parent.mkdir(parents=True, exist_ok=True)
        Path(out, name).write_bytes(content.encode())
    assert (
        dict(archive.read_as_archive(spark, out)["path", "content"].collect()) == files
    )


def test_responses_landed_as_json_files_can_be_flattened(spark, tmp_path):
    (tmp_path / "page.json").write_text(made_up.page("a", "b"))
    response = '{"audio_features": [\nnull,\n{"id": "a", "tempo": 90}]}'
    (tmp_path / "features.json").write_text(response)
    bodies = archive.read_as_archive(spark, str(tmp_path)).withColumnRenamed(
        "content", "body"
    )
    items = pages.items(pages.decode(bodies))["path", "artist", "spotify_id"]
    assert items.collect() == [("page.json", "Ada", "a"), ("page.json", "Ada", "b")]
    assert audio_features.flatten(bodies)["element_no", "id", "tempo"].collect() == [
        (2, "a", 90.0)
    ]


def test_write_files_rejects_path_traversal(spark, out):
    with pytest.raises(Exception, match="outside the target folder"):
        write_files(spark.sql("SELECT '../x' AS file, '' AS text"), out)


def test_publish_once_is_atomic_and_idempotent(spark, out):
    def write_then_fail(df, folder):
        df.write.parquet(folder)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        publish_once(spark.range(1), out, "first", write_then_fail)
    assert read_batches(spark, out, "id bigint").count() == 0
    for size in (2, 3):
        publish_once(spark.range(size), out, "first")
    assert read_batches(spark, out, "id bigint").count() == 2


def test_keyed_table_upserts_and_deletes_survive_replays_and_compaction(spark, out):
    table = KeyedTable(
        spark, out, ["k"], build_schema(k=STRING, v=BIGINT), max_batches=3
    )
    batches = [
        {"a": 1, None: 1, "x": None},
        {"a": 2, "b": 2},
        {None: 3},
        {"a": None},
        {"a": 5},
        {None: None},
    ]
    expected = {}
    for batch_id, batch in enumerate(batches):
        assert table.next_batch_id() == batch_id
        changes = spark.createDataFrame(list(batch.items()), table.schema)
        table.merge(batch_id, changes.withColumn(DELETED_COLUMN, changes.v.isNull()))
        table.merge(batch_id, changes.fillna(-1))
        expected = {key: value for key, value in (expected | batch).items() if value}
        assert_same_rows(table.read().collect(), expected.items())
    assert table.read(matching=spark.sql("SELECT 'b' AS k")).collect() == [("b", 2)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_bucketed_table_reads_one_bucket_per_key_and_deletes_old_snapshots(spark, out):
    table = KeyedTable(
        spark, out, ["k"], build_schema(k=BIGINT, v=INT), max_batches=1, bucketed=True
    )
    for batch_id, size in enumerate([100, 50, 10]):
        table.merge(
            batch_id, spark.range(size).selectExpr("id AS k", f"{batch_id} AS v")
        )
    matched_df = table.read(matching=spark.sql("SELECT 20L AS k"))
    assert matched_df.collect() == [(20, 1)] and table.read().count() == 100
    assert len(matched_df.inputFiles()) == 1 and len(table.read().inputFiles()) == 8
    assert (
        not list(Path(out).glob("batch-*0-full"))
        and len(list(Path(out).glob("batch-*"))) == 3
    )


def test_bucketed_copy_refreshes_when_source_changes(spark, out):
    bucketed_copy = BucketedCopy(lambda: spark.read.parquet(out), "id")
    for version in (1, 2):
        parquet.replace_parquet(
            spark.range(400).selectExpr("id", f"{version} AS v"), out
        )
        bucket_df = bucketed_copy.around(spark.range(7, 8))
        assert (7, version) in bucket_df.collect() and bucket_df.count() < 100
        assert (
            bucketed_copy.around(spark.range(7, 8)).inputFiles()
            == bucket_df.inputFiles()
        )


def test_rolling_checkpoint_deletes_previous_checkpoint(spark):
    checkpoint = scratch.RollingCheckpoint()
    old_df = checkpoint(spark.range(3))
    assert checkpoint(old_df).count() == 3 and not filesystem.exists(
        spark, old_df.inputFiles()[0]
    )


def test_consume_topic_subscribes_and_ingests_exactly_once(spark, tmp_path, out):
    ddl = "key binary, value binary, topic string, partition int, offset long, "
    ddl += "timestamp timestamp"
    source_df = spark.createDataFrame(
        [(None, made_up.make_transaction_payload("a"), "t", 3, 9, made_up.at(0))], ddl
    )
    source_df.write.parquet(str(tmp_path / "topic"))
    stream = parquet.stream_parquet(spark, str(tmp_path / "topic"), source_df.schema)
    reader = Mock(
        **{"format.return_value.options.return_value.load.return_value": stream}
    )
    session = SimpleNamespace(readStream=reader, sparkContext=spark.sparkContext)
    for _ in range(2):
        ingested_df = transactions.consume_topic(session, "host:9092", out).result()
    message_df = ingested_df.select(
        "log_shard", "log_offset", "transaction_id", "annee"
    )
    assert message_df.collect() == [(3, 9, "a", 2026)]
    reader.format.assert_called_with("kafka")
    options = reader.format.return_value.options.call_args.kwargs
    actual = [
        options[name]
        for name in ("kafka.bootstrap.servers", "subscribe", "startingOffsets")
    ]
    assert actual == ["host:9092", "transaction_log", "earliest"]


def test_checkpoints_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_df = scratch.checkpoint(spark.range(3))
    with scratch.working_scope():
        file = scratch.checkpoint(outer_df).inputFiles()[0]
        checkpoint_dir = filesystem.qualify_path(
            spark, scratch.get_checkpoint_dir(spark)
        )
        assert filesystem.qualify_path(spark, file).startswith(checkpoint_dir)
    assert not filesystem.exists(spark, file)
    assert outer_df.count() == 3


def test_default_settings_respect_session_config_and_are_unset_on_exit(spark):
    defaults = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.minPartitionNum": "3",
    }
    with default_settings(spark, defaults):
        with default_settings(spark, defaults):
            pass
        assert [spark.conf.get(name) for name in defaults] == ["8", "3"]
    assert [spark.conf.get(name, None) for name in defaults] == ["8", None]
