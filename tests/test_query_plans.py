"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from tests.test_jobs import JOBS


@pytest.fixture
def plan(spark, sample_dir, capsys):
    """Provide a function that returns the formatted plan for a DataFrame or job name."""

    def explain(df_or_job) -> str:
        df = (
            JOBS[df_or_job](spark, sample_dir)
            if isinstance(df_or_job, str)
            else df_or_job
        )
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: struct(.*)", plan)))
    )


def test_year_filter_is_pushed_down(plan):
    assert re.search(r"PushedFilters: .*EqualTo\(year,1921\)", plan("tracks_of_year"))


def test_scans_prune_unused_columns(plan):
    assert get_scanned_columns(plan("current_libraries")) == {
        "listener_id",
        "exported_at",
        "spotify_id",
    }
    assert get_scanned_columns(plan("canonical_tracks")).isdisjoint(
        {"year", "mode", "explicit"}
    )


def test_preview_avoids_a_global_sort(plan):
    plan_text = plan("preview_catalog")
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("assemble_features", 0),
        ("flatten_audio_features", 0),
        ("flatten_saved_pages", 0),
        ("union_history", 0),
        ("approx_artist_audience", 1),
        ("canonical_tracks", 1),
        ("track_artists", 1),
        ("artist_collaboration_pairs", 2),
        ("audit_page_fetches", 2),
        ("audit_transaction_feed", 2),
        ("era_trends", 2),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_python_udfs(plan, name, shuffles):
    plan_text = plan(name)
    assert len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE)) == shuffles
    assert "Python" not in plan_text and "Arrow" not in plan_text


@pytest.mark.parametrize(
    "name", ["audit_transaction_feed", "audit_page_fetches", "union_history"]
)
def test_payload_is_parsed_once(plan, name):
    assert len(re.findall(r"from_(json|csv)\(", plan(name))) == 1
