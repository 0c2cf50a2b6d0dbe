"""Edge-case and property-based tests for column expressions. Malformed payloads are synthetic."""

import csv
import io
import json
from datetime import UTC, date, datetime

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import records
from tracklake.functions import artists, payloads, text, times
from tracklake.schemas import DOUBLE, INT, SAVED_TRACK_SCHEMA, STRING, build_schema

batch_test_settings = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
edge_case_characters = st.one_of(
    st.sampled_from("\\'\",[] \txuU#"), st.characters(codec="utf-8")
)


def make_string_df(spark, values, column_name="value"):
    return spark.createDataFrame(pa.table({column_name: pa.array(values, pa.string())}))


def assert_expression_results(spark, expression, cases: dict) -> None:
    results = records(
        make_string_df(spark, list(cases)).select("value", expression.alias("result"))
    )
    assert {row["value"]: row["result"] for row in results} == cases


def test_match_key_strips_spaces_only(spark):
    cases = {"  Éva B ": "éva b", "\tA\xa0": "\ta\xa0", " ": "", None: None}
    assert_expression_results(spark, text.match_key("value"), cases)


def test_release_year_requires_valid_date(spark):
    valid = dict.fromkeys(["1933", "1933-04", "1933-04-05"], "1933")
    invalid = dict.fromkeys(
        ["1999-02-30", "1999-13", "14/07/1999", "c. 1933", "1933\n", "", None]
    )
    assert_expression_results(spark, times.release_year("value"), valid | invalid)


def test_era_includes_start_year_and_excludes_end_year(spark):
    known = {
        "1920": "1920-1950",
        "1949": "1920-1950",
        "1950": "1950-1980",
        "2039": "2010-2040",
    }
    unknown = dict.fromkeys(["1919", "2040", None], "inconnue")
    assert_expression_results(
        spark, times.era(F.col("value").cast("int")), known | unknown
    )


def test_timestamps_default_to_utc(spark):
    timestamps = [
        "2025-12-31T23:30:00",
        "2025-12-31 23:30:00.000Z",
        "2026-01-01T05:00:00+05:30",
    ]
    invalid = dict.fromkeys(
        ["2026-02-30T10:00:00", "23:30:00", "now", "31/12/2025 23:30", ""]
    )
    timestamp_col = times.parse_timestamp("value")
    for expression, expected in [
        (timestamp_col, datetime(2025, 12, 31, 23, 30, tzinfo=UTC)),
        (times.utc_hour(timestamp_col), datetime(2025, 12, 31, 23, tzinfo=UTC)),
        (times.utc_day(timestamp_col), date(2025, 12, 31)),
    ]:
        assert_expression_results(
            spark, expression, dict.fromkeys(timestamps, expected) | invalid
        )


def test_format_file_timestamp_before_and_after_epoch(spark):
    cases = {
        "1919-05-06T07:08:09.25": "1919-05-06_07-08-09_250000",
        "2026-02-06T23:59:59": "2026-02-06_23-59-59_000000",
    }
    assert_expression_results(
        spark, times.format_file_timestamp(times.parse_timestamp("value")), cases
    )


def test_non_list_text_parses_as_single_artist(spark):
    non_lists = [
        "Ada",
        r"A\xa0B",
        "['Ada', 'B",
        "['Ada',]",
        "[Ada]",
        "('a', 'b')",
        "",
        None,
    ]
    assert_expression_results(
        spark,
        artists.parse_artist_names("value"),
        {value: [value] for value in non_lists},
    )
    assert_expression_results(
        spark, artists.artist_count("value"), dict.fromkeys(non_lists, 1)
    )
    assert_expression_results(
        spark, artists.lead_artist("value"), {value: value for value in non_lists}
    )


def test_invalid_escape_sequences_are_preserved(spark):
    names = [r"\q", r"\ud800", r"\U00110000", r"\xZZ"]
    assert_expression_results(
        spark,
        artists.parse_artist_names("value"),
        {f"['{name}']": [name] for name in names},
    )


def test_long_artist_list_is_parsed_without_truncation(spark):
    names = ["\\'" * 5000, *(f"Artist {i}" for i in range(20_000))]
    assert_expression_results(
        spark, artists.parse_artist_names("value"), {repr(names): names}
    )


@batch_test_settings
@given(
    st.lists(
        st.lists(st.text(edge_case_characters), max_size=4), min_size=40, max_size=60
    )
)
def test_artist_lists_round_trip(spark, artist_lists):
    cases = {
        serialize(names): names for names in artist_lists for serialize in (repr, ascii)
    }
    assert_expression_results(spark, artists.parse_artist_names("value"), cases)
    assert_expression_results(
        spark, artists.artist_count("value"), {k: len(v) for k, v in cases.items()}
    )
    assert_expression_results(
        spark,
        artists.lead_artist("value"),
        {k: [*v, None][0] for k, v in cases.items()},
    )


csv_fields = st.text(
    edge_case_characters.filter(lambda c: c not in "\r\n\0﻿"), min_size=1
)


@batch_test_settings
@given(st.lists(st.lists(csv_fields, min_size=2, max_size=5), min_size=40, max_size=60))
def test_csv_parsing_and_serialization_match_python_csv(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(rows)
    lines_df = make_string_df(spark, buffer.getvalue().split("\n"), "line")
    parsed_df = payloads.with_csv_fields(lines_df, SAVED_TRACK_SCHEMA).drop("line")
    padded = [[*row, None, None][:4] for row in rows]
    assert parsed_df.collect() == [
        (*fields, len(row) != 4) for fields, row in zip(padded, rows)
    ]
    csv_lines = [
        line
        for (line,) in parsed_df.select(
            payloads.to_csv_line(*SAVED_TRACK_SCHEMA.names)
        ).collect()
    ]
    assert list(csv.reader(csv_lines)) == [
        [field or "" for field in fields] for fields in padded
    ]


DOCUMENT_SCHEMA = build_schema(
    number=DOUBLE, count=INT, inner=build_schema(name=STRING), last=STRING
)


def decode(spark, documents: list[str | None]) -> list[dict | None]:
    parsed_df = payloads.with_parsed_json(
        make_string_df(spark, documents), "value", DOCUMENT_SCHEMA, "body"
    )
    return [row["body"] for row in records(parsed_df)]


@pytest.mark.parametrize(
    "wrong",
    [
        {"number": "1.5"},
        {"number": "NaN"},
        {"count": 4.5},
        {"count": 2**31},
        {"inner": [{}]},
    ],
)
def test_json_type_mismatch_nulls_only_that_field(spark, wrong):
    valid = {"number": 1.5, "count": 2, "inner": {"name": "x"}, "last": "y"}
    assert decode(spark, [json.dumps(valid | wrong)]) == [valid | dict.fromkeys(wrong)]


def test_json_syntax_error_nulls_entire_document(spark):
    valid = json.dumps(
        {"number": 1.5, "inner": {"name": "x"}, "other": [1, {}], "last": "y"}
    )
    truncated = [valid[:length] for length in range(len(valid))]
    malformed = [
        valid + " x",
        valid * 2,
        valid + "}",
        valid.replace('"x"', '"x",'),
        f"[{valid}]",
    ]
    other_invalid = [valid.replace('"', "'"), "null", "5", None]
    assert not any(decode(spark, truncated + malformed + other_invalid))
    assert all(decode(spark, [valid, f" \n{valid}\n", "{}"]))
