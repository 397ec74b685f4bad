"""Tests for store versioning and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from gateclock.errors import StorageError
from gateclock.sources.scratch import (
    materialize,
    materialized,
    short_lived,
    create_scratch_folder,
)
from gateclock.sources.store import Store, Table
from tests.compare import assert_rows


def by_parity():
    return (col("id") % 2).cast("string")


@pytest.mark.parametrize(
    ("table", "expected"),
    [
        (Table("t", "id long"), [3]),
        (Table("t", "id long", append=True), [0, 1, 3]),
        (Table("t", "id long", divided_by=by_parity), [0, 3]),
        (Table("t", "id long", append=True, divided_by=by_parity), [0, 1, 3]),
    ],
)
def test_commit_overwrites_or_appends_to_written_partitions(
    spark, store, table, expected
):
    assert_rows(store.read(table), [])
    for df in (spark.range(2), spark.range(3, 4)):
        with store.commit() as version:
            version.write(table, df)
    with store.commit() as version:
        version.write(Table("other", "id long"), spark.range(9))
    assert_rows(store.read(table), [(row_id,) for row_id in expected])


def test_superseded_partitions_can_be_archived(spark, store, tmp_path):
    table = Table("t", "id long", divided_by=by_parity)
    for df in (spark.range(2), spark.range(3, 4), spark.range(5, 6)):
        with store.commit() as version:
            version.write(table, df)
    superseded = set(Path(store.root).glob("version-*/t/part=*")) - set(
        map(Path, store.current_folders(table))
    )
    assert len(superseded) == 2
    for i, folder in enumerate(superseded):
        folder.rename(tmp_path / f"archived-{i}")
    assert_rows(store.read(table), [(0,), (5,)])
    assert_rows(store.read(table, ["0"]), [(0,)])


def test_store_expires_only_its_own_superseded_partitions(spark, store):
    table = Table("t", "id long", divided_by=by_parity)
    with Store(spark, store.root).commit() as version:
        version.write(table, spark.range(2))
    for odd_id in (3, 5, 7):
        with store.commit() as version:
            version.write(table, spark.range(odd_id, odd_id + 1))
    store.expire(keep=1)
    assert [
        Path(store.root, f"version-{n:08d}/t/part=1").exists() for n in (1, 2, 3, 4)
    ] == [True, False, True, True]
    assert_rows(store.read(table), [(0,), (7,)])


def test_read_does_not_list_version_history(spark, store, monkeypatch):
    table = Table("t", "id long")
    with store.commit() as version:
        version.write(table, spark.range(1))
    for version_num in range(2, 19):
        assert store.next_version() == version_num
        with store.commit():
            pass
    monkeypatch.delattr("gateclock.sources.files.names_in")
    assert_rows(Store(spark, store.root).read(table), [(0,)])


def test_failed_commit_is_rolled_back(spark, store):
    table = Table("t", "id long", append=True)
    with pytest.raises(InterruptedError), store.commit() as version:
        version.write(table, spark.range(5))
        raise InterruptedError
    assert store.versions() == [] and list(Path(store.root).iterdir()) == []
    assert_rows(store.read(table), [])


def test_second_concurrent_writer_fails(store):
    with pytest.raises(
        StorageError, match="already exists"
    ), store.commit(), store.commit():
        pass
    assert store.versions() == [1]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_short_lived_removes_only_folders_created_in_its_scope(spark):
    before = create_scratch_folder(spark, "kept")
    with short_lived(spark):
        inside = create_scratch_folder(spark, "brief")
    after = create_scratch_folder(spark, "kept")
    assert [Path(folder).exists() for folder in (before, inside, after)] == [
        True,
        False,
        True,
    ]


def test_materialized_cleans_up_intermediates_and_restores_conf(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    conf_before = spark.conf.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )
    result = materialized(lambda df: materialize(materialize(df).distinct()))(
        spark.range(3)
    )
    assert (
        len(set(checkpoint_dir.iterdir()) - paths_before) == 1 and result.count() == 3
    )
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == conf_before
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StorageError, match="Set spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "table")
