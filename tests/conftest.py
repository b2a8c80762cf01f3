"""Shared fixtures for the local Spark session and the source table directories."""

import os

import pytest
from pyspark.sql import DataFrameWriter

from firmlink.session import (
    BLOCK_ROWS,
    CROWD_ROWS,
    HOT_KEY_ROWS,
    TASK_EDGES,
    build_session,
)
from firmlink.sinks.tables import Table
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(spark_dir / "shared"),
            "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark):
    """Return a session with low thresholds, so that small inputs exercise the large-scale code paths.

    It also uses a time zone far from UTC, which must not affect results either.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Australia/Adelaide")
    session.conf.set(HOT_KEY_ROWS.key, "10")
    session.conf.set(CROWD_ROWS.key, "3")
    session.conf.set(BLOCK_ROWS.key, "6")
    session.conf.set(TASK_EDGES.key, "60")
    return session


@pytest.fixture(params=["spark", "cramped"])
def any_session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium_tables", "odd_tables", "empty_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def destination(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def run_until(monkeypatch):
    """Return a helper that runs an action and interrupts it just before its ``nth`` write to ``table``."""
    original_write = Table._write

    def run(table: str, action, nth: int = 1) -> None:
        attempts = []

        def write_or_interrupt(self, *args):
            if self.path.endswith(f"/{table}"):
                attempts.append(self.path)
                if len(attempts) == nth:
                    raise InterruptedError("stopped for the test")
            return original_write(self, *args)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(Table, "_write", write_or_interrupt)
            action()

    return run


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write in the test, including scratch writes."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
