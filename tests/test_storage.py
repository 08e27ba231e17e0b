from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from footfall.storage.files import Folder
from footfall.storage.scratch import IterationCheckpoint, materialize, get_shared_root
from footfall.storage.store import Batch, Store, Table

NUMBERS_TABLE = Table("numbers", "id bigint", partition=lambda: F.col("id") % 2)


def numbers(store: Store, partitions: list[str] | None = None) -> list[int]:
    return sorted(row.id for row in store.read(NUMBERS_TABLE, partitions).collect())


def test_apply_is_idempotent_after_reopening_store(spark, tmp_path):
    assert Store(spark, str(tmp_path)).apply(
        "first", Batch.append, NUMBERS_TABLE, spark.range(4)
    )
    reopened = Store(spark, str(tmp_path))
    assert not reopened.apply("first", Batch.append, NUMBERS_TABLE, spark.range(4))
    assert numbers(reopened) == [0, 1, 2, 3]
    assert numbers(reopened, ["1", "missing"]) == [1, 3]


def test_store_loads_latest_version(spark, tmp_path):
    for batch_id in range(10):
        store = Store(spark, str(tmp_path))
        assert all(store.has_batch(str(previous_id)) for previous_id in range(batch_id))
        store.commit(store.begin(str(batch_id)))


def test_uncommitted_writes_are_not_visible(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.apply("first", Batch.append, NUMBERS_TABLE, spark.range(2))
    store.begin("second").replace(NUMBERS_TABLE, spark.range(5, 9))
    assert numbers(store) == numbers(Store(spark, str(tmp_path))) == [0, 1]


def test_replace_with_empty_dataframe_clears_partition(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.apply("first", Batch.append, NUMBERS_TABLE, spark.range(4))
    folders_before = store.live_folders()
    store.apply("second", Batch.replace, NUMBERS_TABLE, spark.range(0), ["0"])
    assert numbers(store) == [1, 3]
    assert store.live_folders() < folders_before
    assert all(Path(folder).exists() for folder in folders_before)


def test_compaction_merges_only_fragmented_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.apply("first", Batch.append, NUMBERS_TABLE, spark.range(2))
    store.apply("second", Batch.append, NUMBERS_TABLE, spark.range(2, 3))
    odd_partition_folders = store.folders(NUMBERS_TABLE, ["1"])
    store.apply("compaction", Batch.compact, NUMBERS_TABLE)
    assert numbers(store) == [0, 1, 2]
    assert len(store.folders(NUMBERS_TABLE, ["0"])) == 1
    assert store.folders(NUMBERS_TABLE, ["1"]) == odd_partition_folders


def test_purge_deletes_only_stale_folders_from_current_run(
    spark, tmp_path, monkeypatch
):
    previous_store = Store(spark, str(tmp_path))
    previous_store.apply("first", Batch.append, NUMBERS_TABLE, spark.range(1))
    monkeypatch.setattr("footfall.storage.files._RUN_MARK", "later")
    store = Store(spark, str(tmp_path))
    store.apply("second", Batch.replace, NUMBERS_TABLE, spark.range(2, 4))
    store.begin("abandoned").append(NUMBERS_TABLE, spark.range(9))
    store.apply("third", Batch.clear, NUMBERS_TABLE, ["0"])
    assert set(store.purge()) == previous_store.live_folders()
    assert {
        str(file.parent) for file in tmp_path.rglob("*.parquet")
    } == store.live_folders() | previous_store.live_folders()
    assert numbers(store) == [3]


def test_remove_own_rejects_user_supplied_folder(spark, tmp_path):
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).remove_own()


def test_concurrent_commit_is_rejected(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.commit(first_writer.begin("a"))
    with pytest.raises(FileExistsError):
        second_writer.commit(second_writer.begin("b"))


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_iteration_checkpoint_retains_only_latest_iteration(spark):
    df, checkpoint, files = spark.range(3), IterationCheckpoint(), []
    for iteration in range(1, 4):
        df, metrics = checkpoint.write(
            df.withColumn("id", F.col("id") + 1), least=F.min("id")
        )
        assert metrics == {"least": iteration}
        files.append(df.inputFiles()[0])
    assert [Folder(spark, file).exists() for file in files] == [False, False, True]
    assert sorted(row.id for row in df.collect()) == [3, 4, 5]


def test_shared_root_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(mock_spark)
