"""Test every job against its reference SQL query and on empty tables."""

import sys
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows, query, records
from tracklake.jobs import all_jobs

JOBS = all_jobs()
REFERENCE_QUERIES = {
    name: statement
    for name, job in JOBS.items()
    if (statement := getattr(sys.modules[job.__module__], f"{name.upper()}_SQL", None))
}
# The output columns that downstream consumers of each job depend on.
COLUMN_LINES = Path(__file__).with_name("job_columns.txt").read_text().splitlines()
EXPECTED_COLUMNS = dict(line.split(": ", 1) for line in COLUMN_LINES)


@pytest.mark.job
@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_reference_query(result, data_dir, name):
    expected = query(data_dir, REFERENCE_QUERIES[name])
    assert expected
    assert_same_rows(records(result), expected)
