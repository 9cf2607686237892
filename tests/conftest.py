from __future__ import annotations

import pytest

from cartwheel.operators import lookup, timeline
from cartwheel.session import build_session
from cartwheel.sources.store import Store
from cartwheel.streaming.sink import run_available_now
from tests.awkward_shop import write_edge_case_tables
from tests.support import get_data_dir


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST to expose time-zone-dependent logic."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("cartwheel-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def feed(spark, store, tmp_path):
    """Return a function that appends one batch per stream and runs the job on all available data."""

    def process_batches(job, *batches):
        streams = []
        for index, batch_df in enumerate(batches):
            batch_df.write.mode("append").parquet(str(tmp_path / f"in{index}"))
            reader = spark.readStream.schema(batch_df.schema)
            streams.append(reader.parquet(str(tmp_path / f"in{index}")))
        run_available_now(job(*streams, store))

    return process_batches


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark configuration for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=[lookup.SMALL_TABLE_ROWS, 0], ids=["small_table", "large_table"])
def either_look_up(request, monkeypatch):
    """Run the test with both the small-table and large-table lookup strategies."""
    monkeypatch.setattr(lookup, "SMALL_TABLE_ROWS", request.param)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def awkward_and_busy(awkward, monkeypatch):
    """Use the edge-case tables with a low skew threshold, so many users are treated as hot keys."""
    monkeypatch.setattr(timeline, "BUSY_ROWS", 12)
    return awkward


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), with_rows=False)


@pytest.fixture(scope="session")
def usual():
    return get_data_dir("sf0.01")


@pytest.fixture(params=["usual", "awkward", "empty"])
def folder(request):
    """Parametrize the test over the standard, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)
