"""Tests for scratch storage, restartable stages, in-place table updates, named files and file listings."""

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    raise_error,
    spark_partition_id,
)

from pingloom import files, scratch
from pingloom.session import session_settings, clone_session
from pingloom.sinks.datasets import stage
from pingloom.sinks.named_files import write_files
from pingloom.sinks.snapshots import SnapshotTable
from pingloom.sources.archive import read_listing
from pingloom.task_files import resolve_uri, whole_file
from tests.comparing import assert_same_rows
from tests.made_up import list_data_files, simulate_interrupted_write

SCHEMA = "key string, value int"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA).coalesce(1)


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_root_is_cluster_checkpoint_dir():
    assert (
        scratch.get_scratch_root(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(make_fake_cluster_session({}))


def test_materialize_writes_under_scratch_root(spark, rows):
    materialized_df, metrics = scratch.materialize_with_metrics(
        rows(("a", 1), ("b", 2)), total=F.sum("value")
    )
    assert metrics == {"total": 3}
    assert all(
        scratch.get_scratch_root(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_cloned_session_inherits_runtime_config_and_isolates_overrides(spark):
    max_bytes_key = "spark.sql.files.maxPartitionBytes"
    time_zone_key = "spark.sql.session.timeZone"
    with session_settings(spark, {time_zone_key: "Asia/Tokyo"}):
        cloned_session = clone_session(spark, {max_bytes_key: "12345"})
        assert (
            cloned_session.conf.get(max_bytes_key),
            cloned_session.conf.get(time_zone_key),
        ) == ("12345", "Asia/Tokyo")
        assert spark.conf.get(max_bytes_key) != "12345"


def test_task_retries_do_not_lose_or_duplicate_rows(spark, output):
    def fail_first_attempt(batches):
        yield next(batches)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of a task")
        yield from batches

    flaky_df = spark.range(0, 60_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    materialized_df, metrics = scratch.materialize_with_metrics(
        flaky_df, rows=count("*")
    )
    table = SnapshotTable(spark, output, "id bigint, half bigint", "half")
    table.replace(flaky_df.withColumn("half", col("id") % 2))
    assert metrics == {"rows": 60_000}
    for written_df in (materialized_df, table.read()):
        assert written_df.agg(count("*"), count_distinct("id")).first() == (
            60_000,
            60_000,
        )


def test_stage_is_reused_only_if_complete(spark, rows, output):
    stage(spark, output, "recipe", "numbers", lambda: rows(("first", 1)))
    assert_same_rows(
        stage(spark, output, "recipe", "numbers", pytest.fail).collect(), [("first", 1)]
    )
    simulate_interrupted_write(output, "numbers")
    assert_same_rows(
        stage(
            spark, output, "recipe", "numbers", lambda: rows(("second", 2))
        ).collect(),
        [("second", 2)],
    )
    assert_same_rows(
        stage(spark, output, "other", "numbers", lambda: rows(("third", 3))).collect(),
        [("third", 3)],
    )


def assert_table_rows(table, expected):
    """Assert that both `table.read()` and a direct Parquet read return the expected rows."""
    assert_same_rows(table.read().collect(), expected)
    assert_same_rows(
        table.spark.read.parquet(table.path).select(*table.columns).collect(), expected
    )


def test_replace_overwrites_only_affected_partitions_and_removes_stale_files(
    spark, rows, output
):
    table = SnapshotTable(spark, output, SCHEMA, "key")
    assert table.read().isEmpty()
    table.replace(rows(("a", 1), ("b", 1), ("b", 2), ("gone", 1)))
    untouched_files = list_data_files(output, "key=a")
    table.replace(rows(("b", 3), ("c", 3)), ["gone"])
    assert_table_rows(table, [("a", 1), ("b", 3), ("c", 3)])
    assert (
        list_data_files(output, "key=a") == untouched_files
        and len(list_data_files(output)) == 4
    )
    assert {
        Path(path).parent.name for path in table.read(["b", "absent"]).inputFiles()
    } == {"key=b"}
    table.replace(rows(("c", 4)))
    assert_table_rows(table, [("c", 4)])


def test_upsert_updates_deletes_and_moves_rows(spark, output):
    table = SnapshotTable(spark, output, "name string, value int, day int", "day")

    def upsert(*changes):
        table.upsert(
            spark.createDataFrame(changes, table.schema),
            ["name"],
            withdrawn=col("value") < 0,
        )

    upsert(("a", 1, 1), (None, 1, 1), ("b", 1, 1), ("c", 1, 2))
    upsert((None, 2, 1), ("a", -1, 1), ("c", -1, 2), ("c", 5, 3))
    upsert()
    assert_table_rows(table, [(None, 2, 1), ("b", 1, 1), ("c", 5, 3)])


def test_failure_during_partition_swap_loses_no_data(spark, rows, tmp_path, stopping):
    table = SnapshotTable(spark, tmp_path / "table", SCHEMA, "key")
    table.replace(rows(("a", 1), ("b", 1)), label="first")
    with stopping("table", "published"):
        table.replace(table.read(["b"]).union(rows(("b", 2))), ["b"], label="second")
    (tmp_path / "table" / "key=b").rename(tmp_path / "lost in the swap")
    expected = [("a", 1), ("b", 1), ("b", 2)]
    assert_same_rows(table.read().collect(), expected)
    assert table.resume() == "second"
    assert_table_rows(table, expected)


def test_failure_during_staging_leaves_table_unchanged(spark, rows, output):
    table = SnapshotTable(spark, output, SCHEMA, "key")
    table.replace(rows(("a", 1)))
    with pytest.raises(Exception, match="made-up stop"):
        table.replace(
            rows(("a", 2)).withColumn("value", raise_error("made-up stop").cast("int"))
        )
    table.resume()
    assert_table_rows(table, [("a", 1)])


def test_publish_uses_one_writer_per_partition_to_avoid_sort(
    spark, rows, output, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    max_writers = {}
    write_parquet = DataFrameWriter.parquet

    def capture_max_writers_and_write(writer, path):
        max_writers[path] = int(spark.conf.get(conf_key))
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_max_writers_and_write)
    table = SnapshotTable(spark, output, SCHEMA, "key")
    input_rows = [(key, 1) for key in "abcdefgh"]
    with session_settings(spark, {conf_key: "0"}):
        table.replace(rows(*input_rows))
        assert spark.conf.get(conf_key) == "0"
    assert max_writers[output] > len(input_rows)
    assert_table_rows(table, input_rows)


def test_only_missing_rows_are_appended(spark, rows, output):
    table = SnapshotTable(spark, output, SCHEMA, "key")
    table.append_missing(rows(("a", 1), ("b", 3)))
    table.append_missing(rows(("a", 1), ("a", 1), ("b", 3)))
    assert_table_rows(table, [("a", 1), ("a", 1), ("b", 3)])


def test_named_files_are_written_in_order_and_fully_overwritten(spark, tmp_path):
    (tmp_path / "a b").mkdir()
    (tmp_path / "a b" / "0.gz").write_text("older and longer" * 9_000)
    (tmp_path / "a b" / ".1.gz.unfinished").write_text("left by a lost task")
    lines_df = spark.range(30_000).selectExpr(
        "'a b/' || id % 2 || '.gz' AS file_path", "id || 'é' AS text", "id"
    )
    write_files(lines_df.withColumn("place", -col("id")), tmp_path, order=["place"])
    assert {path.name: path.read_text() for path in (tmp_path / "a b").iterdir()} == {
        f"{parity}.gz": "".join(f"{i}é" for i in reversed(range(parity, 30_000, 2)))
        for parity in (0, 1)
    }
    with pytest.raises(Exception, match="does not lie below"):
        write_files(
            spark.sql("SELECT '../out' AS file_path, '' AS text"), tmp_path / "a b"
        )


def test_concurrent_write_attempts_are_isolated(tmp_path):
    filesystem, path = resolve_uri(f"file:{tmp_path}/slice")
    with pytest.raises(InterruptedError), ExitStack() as first_attempt_stack:
        first_attempt = first_attempt_stack.enter_context(whole_file(filesystem, path))
        first_attempt.write(b"the first half, ")
        first_attempt.flush()
        with whole_file(filesystem, path) as retry:
            retry.write(b"the")
            retry.flush()
            first_attempt.write(b"and the second")
            first_attempt_stack.close()
            raise InterruptedError("made-up stop")
    assert {file.name: file.read_bytes() for file in tmp_path.iterdir()} == {
        "slice": b"the first half, and the second"
    }


def test_month_listing_is_split_across_tasks_and_includes_empty_files(spark, tmp_path):
    month_dir = tmp_path / "2016" / "03"
    (month_dir / "folder").mkdir(parents=True)
    sizes = {f"2016-03-01_ping.{msm_id}": msm_id % 3 for msm_id in range(2_000)}
    for name, size in (sizes | {".hidden": 1, "_SUCCESS": 0}).items():
        (month_dir / name).write_bytes(b"x" * size)
    listing = (
        read_listing(spark, tmp_path).withColumn("task", spark_partition_id()).collect()
    )
    assert_same_rows(
        [(Path(row["file_path"]).name, row["size_bytes"]) for row in listing],
        sizes.items(),
    )
    partition_ids = [row["task"] for row in listing]
    assert max(map(partition_ids.count, set(partition_ids))) < len(sizes) / 2


def test_release_deletes_only_scratch_tables(spark, rows, output):
    rows(("a", 1)).write.parquet(output)
    external_df = spark.read.parquet(output)
    scratch_df = scratch.materialize(rows(("a", 1)))
    (scratch_file,) = scratch_df.inputFiles()
    scratch.release(external_df, scratch_df)
    assert external_df.count() == 1 and not files.exists(spark, scratch_file)
