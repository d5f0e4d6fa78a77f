"""Tests for versioned tables and the shared workspace directory."""

from types import SimpleNamespace

import pytest

from tallymill import workspace
from tallymill.sources.filesystem import resolve_hadoop_path, is_missing_or_empty
from tallymill.sources.tables import create_local_df
from tallymill.sources.versioned import VersionedTable
from tests.support import collect_sorted_rows

SCHEMA = "key string, n int"


def make_key_value_df(spark, **values):
    return create_local_df(spark, list(values.items()), SCHEMA)


@pytest.mark.parametrize("snapshot_every", [None, 1, 2])
def test_read_returns_latest_row_per_key(spark, tmp_path, snapshot_every):
    table = VersionedTable(spark, str(tmp_path), ["key"], snapshot_every)
    for version, df in enumerate(
        [
            make_key_value_df(spark, a=1, b=1),
            make_key_value_df(spark),
            make_key_value_df(spark, b=2, c=2),
        ]
    ):
        table.write(df, version)
    reopened = VersionedTable(spark, str(tmp_path), ["key"])
    assert reopened.latest_version() == 2
    assert collect_sorted_rows(reopened.read()) == [("a", 1), ("b", 2), ("c", 2)]
    assert collect_sorted_rows(reopened.read(as_of=1)) == [("a", 1), ("b", 1)]
    assert collect_sorted_rows(reopened.changes(2)) == [("b", 2), ("c", 2)]


def test_read_skips_versions_covered_by_snapshot(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), ["key"], 2, retain=lambda df: df.filter("n > 0")
    )
    for version, df in enumerate(
        [
            make_key_value_df(spark, a=0, b=1),
            make_key_value_df(spark, b=2),
            make_key_value_df(spark, c=3),
        ]
    ):
        table.write(df, version)
    assert collect_sorted_rows(table.read()) == [("b", 2), ("c", 3)]
    assert not any("version=0" in path for path in table.read().inputFiles())


def test_replayed_append_is_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for version in (0, 1, 1):
        table.write(make_key_value_df(spark, a=1), version)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 1)]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [
        ("a", 1, 0),
        ("a", 1, 1),
    ]


def test_uncommitted_write_is_ignored_and_overwritten_on_retry(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"])
    table.write(make_key_value_df(spark, a=1), 0)
    writer_without_marker = make_key_value_df(spark, half=9).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.parquet(str(tmp_path / "version=1"))
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.write(make_key_value_df(spark, a=2), 1)
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_read_before_first_write_requires_schema(spark, tmp_path):
    assert VersionedTable(spark, str(tmp_path), schema=SCHEMA).read().isEmpty()
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path)).read()


def fake_session(master, configured_dir):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={workspace.CHECKPOINT_SETTING: configured_dir}
    )


def test_cluster_session_requires_configured_shared_folder():
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_shared_folder(fake_session("yarn", None))
    assert (
        workspace.get_shared_folder(fake_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )


def test_scratch_paths_use_per_process_directory_under_shared_folder(spark):
    process_dir, name = workspace.new_scratch_path(spark, "x").rsplit("/", 1)
    assert process_dir.startswith(
        f"{workspace.get_shared_folder(spark)}/scratch-"
    ) and name.startswith("x-")
    fs, hadoop_path = resolve_hadoop_path(spark, process_dir)
    was_marked_for_removal = fs.cancelDeleteOnExit(hadoop_path)
    assert was_marked_for_removal


def test_scratch_table_is_deleted_on_context_exit(spark):
    with workspace.scratch_table(spark.range(5)) as scratch_df:
        files = scratch_df.inputFiles()
        assert scratch_df.count() == 5
    assert files and all(is_missing_or_empty(spark, file) for file in files)


def test_local_session_reuses_temporary_shared_folder():
    session = fake_session("local[2]", None)
    assert workspace.get_shared_folder(session) == workspace.get_shared_folder(session)
