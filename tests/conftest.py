import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import made_up
from tracklake import scratch
from tracklake.jobs import all_jobs
from tracklake.operators import neighbours
from tracklake.scratch import checkpoint
from tracklake.session import build_session

MAX_CONCURRENT_JOBS = 6
# The JVM's optimizing JIT compiler is not worth its overhead for thousands of tiny queries.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.driver.memory": "4g",
            # Fail on a missing join condition instead of computing a Cartesian product.
            "spark.sql.crossJoin.enabled": "false",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def finished_jobs(request, spark):
    """Run the jobs for a module's selected tests concurrently, as each leaves most cores idle."""

    def run_job(test, data_dir: str):
        marker = test.get_closest_marker("job")
        job = all_jobs()[test.callspec.params.get("name") or marker.args[0]]
        runner = marker.kwargs.get("how", lambda job, *args: job(*args))
        return checkpoint(runner(job, spark, data_dir))

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return {
            test: pool.submit(
                run_job, test, request.getfixturevalue(test.callspec.params["data_dir"])
            )
            for test in request.session.items
            if test.module is request.module and "result" in test.fixturenames
        }


@pytest.fixture
def result(request, finished_jobs, data_dir):
    """Return the ``data_dir`` output of the job set by the test's marker or ``name`` parameter."""
    return finished_jobs[request.node].result()


@pytest.fixture
def out(tmp_path):
    # The space and the plus sign must survive every conversion between paths and URIs.
    return str(tmp_path / "lake a+b")


@pytest.fixture
def settings(spark):
    """Override the Spark session configuration for one test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def scattered(settings):
    """Disable automatic broadcast joins and partition coalescing to simulate large inputs."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def rows_searched(monkeypatch):
    """Record how many rows neighbour searches shuffle into tiles on each ``tile`` call."""
    counts, original_tile = [], neighbours.tile

    def tile_spy(*args):
        join_sides = original_tile(*args)
        counts.append(sum(df.count() for df in join_sides))
        return join_sides

    monkeypatch.setattr(neighbours, "tile", tile_spy)
    return counts


@pytest.fixture
def rows_stored(monkeypatch):
    """Record the row count of each checkpoint written."""
    counts, original_store = [], scratch._store

    def store_spy(*args):
        checkpoint_df = original_store(*args)
        counts.append(checkpoint_df.count())
        return checkpoint_df

    monkeypatch.setattr(scratch, "_store", store_spy)
    return counts
