"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pingloom.plans.backfill.planning import TODAY_ENV_VAR
from pingloom.session import build_session, session_settings
from pingloom.sinks.snapshots import SnapshotTable
from tests.awkward import generate_edge_case_tables
from tests.made_up import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a local session with task retries and a non-UTC time zone, which must not affect any result."""
    session = build_session(
        "pingloom-tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def day_of_the_tables() -> Iterator[None]:
    """Pin the backfill planner's current date to the snapshot date of the standard tables."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(TODAY_ENV_VAR, "2016-03-04")
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the standard sample tables, which hold about 10,000 results."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small edge-case tables with nulls, ties, duplicates, boundary values and key skew."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the standard tables with no rows."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Run a test against both the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def tables(tmp_path: Path) -> Callable[..., str]:
    """Provide a function that writes the given standard tables, leaves the rest empty and returns their directory."""
    return lambda **rows: write_tables(tmp_path / "tables", **rows)


@pytest.fixture
def output(tmp_path: Path) -> str:
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins, since most tables are too large to broadcast on a cluster."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request: pytest.FixtureRequest) -> None:
    """Run a test with and without automatic broadcast joins."""
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcast")


@pytest.fixture
def stopping() -> Callable[[str, str], AbstractContextManager]:
    """Provide ``stopping(table, step)``, which injects a failure just before a table is ``staged`` or ``published``."""

    @contextmanager
    def inject_failure(table: str, step: str) -> Iterator[None]:
        method_name = {"staged": "replace", "published": "_publish"}[step]
        original_method = getattr(SnapshotTable, method_name)

        def fail_on_target_table(snapshot: SnapshotTable, *args, **kwargs) -> None:
            if snapshot.path.endswith(f"/{table}"):
                raise InterruptedError("made-up stop")
            original_method(snapshot, *args, **kwargs)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="made-up stop"
        ):
            patch.setattr(SnapshotTable, method_name, fail_on_target_table)
            yield

    return inject_failure
