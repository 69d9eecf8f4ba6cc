"""Tests for stored tables and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from orderpulse.sources import stored
from orderpulse.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from orderpulse.sources.stored import KeyedTable, StoredTable
from orderpulse.sources.versions import VersionedFolder
from tests.comparing import collect_sorted
from tests.stopping import SimulatedCrash, stop


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(records, "key int, value string")


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=tmp_path.name):
        StoredTable(spark, tmp_path).read()


def test_failed_write_preserves_previous_version(spark, tmp_path, rows, monkeypatch):
    StoredTable(spark, tmp_path).replace(rows((1, "old")))
    with pytest.raises(SparkRuntimeException):
        StoredTable(spark, tmp_path).replace(
            rows((2, "new")).withColumn("value", F.raise_error("lost").cast("string"))
        )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(VersionedFolder, "commit", stop)
        StoredTable(spark, tmp_path).append(rows((3, "uncommitted")))
    assert collect_sorted(StoredTable(spark, tmp_path).read()) == [(1, "old")]
    assert collect_sorted(StoredTable(spark, tmp_path).replace(rows((4, "new")))) == [
        (4, "new")
    ]


def test_replace_does_not_delete_existing_files(spark, tmp_path, rows):
    (tmp_path / "notes.txt").write_text("someone else's")
    previous_df = StoredTable(spark, tmp_path).replace(rows((1, "old")))
    StoredTable(spark, tmp_path).replace(rows((2, "new")))
    assert (tmp_path / "notes.txt").exists()
    assert collect_sorted(previous_df) == [(1, "old")]


def test_stale_writer_fails_on_write_conflict(spark, tmp_path, rows):
    first_writer = StoredTable(spark, tmp_path)
    stale_writer = StoredTable(spark, tmp_path)
    first_writer.append(rows((1, "first")))
    with pytest.raises(RuntimeError, match="another writer"):
        stale_writer.append(rows((2, "second")))


def test_replayed_batch_is_idempotent_and_returns_original_rows(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path)
    table.append(rows((1, "a")), batch=0)
    table.append(rows((2, "b")), batch=1)
    assert collect_sorted(table.append(rows((9, "different")), batch=1)) == [(2, "b")]
    assert collect_sorted(table.read()) == [(1, "a"), (2, "b")]
    assert collect_sorted(
        table.lookup(table.read().select("key"), without_latest=True)
    ) == [(1, "a")]


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(stored, "MAX_CHANGE_FOLDERS", 2)
    table, expected = KeyedTable(spark, tmp_path, ["key"]), {}
    for batch_id, (upserted_keys, deleted_keys) in enumerate(
        [([1, 2, 3], []), ([2], [2, 3]), ([3, 4], [1]), ([4], []), ([], [2])]
    ):
        upserts = {key: f"batch {batch_id}" for key in upserted_keys}
        changes_df = rows(*(dict.fromkeys(deleted_keys) | upserts).items()).withColumn(
            "_removed", F.isnull("value")
        )
        table.upsert(changes_df, batch_id)
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | upserts
        assert dict(collect_sorted(table.read())) == expected
        assert len(VersionedFolder(spark, tmp_path).record["folders"]) <= 3
    assert dict(collect_sorted(stored.open_table(spark, tmp_path).read())) == expected
    with pytest.raises(ValueError, match="has the keys"):
        StoredTable(spark, tmp_path)


def test_small_changes_are_compacted_without_rewriting_base_folder(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_CHANGE_FOLDERS", 2)
    KeyedTable(spark, tmp_path, ["key"], sort_by=["key"]).upsert(
        rows(*((key, "first") for key in range(5000)))
    )
    table = KeyedTable(spark, tmp_path, ["key"])
    base_folder = VersionedFolder(spark, tmp_path).record["folders"][0]
    table.upsert(rows((6, None)).withColumn("_removed", F.lit(True)))
    for value in "abc":
        table.upsert(rows((5, value)))
        assert collect_sorted(
            table.lookup(rows((5, None), (6, None)).select("key"))
        ) == [(5, value)]
    folders = VersionedFolder(spark, tmp_path).record["folders"]
    assert folders[0] == base_folder and len(folders) == 3
    assert dict(collect_sorted(table.read())) == {
        key: "first" for key in range(5000) if key != 6
    } | {5: "c"}


def test_scratch_scope_cleans_up_only_its_own_tables(spark, rows):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unscoped_df = materialize(rows((1, "kept")), "outside-scope")
    with scratch_scope(spark):
        materialize(unscoped_df, "inside-scope")
        assert list(checkpoint_dir.glob("inside-scope-*"))
    assert not list(checkpoint_dir.glob("inside-scope-*"))
    assert collect_sorted(unscoped_df) == [(1, "kept")]


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
