"""Test output directories, idempotent table writes and scratch storage."""

import pytest
from pyspark.sql.functions import col, isnull

from clicktide import storage
from clicktide.session import configured
from clicktide.sinks import tables
from clicktide.sinks.outputs import JobOutputs
from tests.support import get_parquet_mtimes, make_df, collect_sorted_rows

SCHEMA = "day long, key string, cnt long"


@pytest.fixture
def counts(spark, output):
    outputs = JobOutputs(spark, output, "test")
    return outputs.upsert_table("counts", SCHEMA, ["day", "key"], col("day"))


def test_job_rejects_output_directory_it_does_not_own(spark, tmp_path, output):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="did not write"):
        JobOutputs(spark, str(tmp_path), "one")
    for _ in range(2):
        JobOutputs(spark, output, "one", 5)
    for other_job_args in (["another", 5], ["one", 6]):
        with pytest.raises(ValueError, match="belongs to 'one 5'"):
            JobOutputs(spark, output, *other_job_args)


@pytest.mark.parametrize("label", ["", ".", "..", "a/../..", "/a", "_job"])
def test_unsafe_output_labels_are_rejected(spark, output, label):
    with pytest.raises(ValueError, match="cannot name"):
        JobOutputs(spark, output, "test").folder(label)


def test_add_is_idempotent_and_rewrites_only_affected_partitions(spark, output, counts):
    counts.add(
        make_df(spark, SCHEMA, [(1, "a", 1), (2, None, 1), (2, "b", 1)]), 0, "cnt"
    )
    mtimes_before = get_parquet_mtimes(f"{output}/counts/part=1")
    for _ in range(2):
        counts.add(make_df(spark, SCHEMA, [(2, None, 10), (-3, "c", 5)]), 1, "cnt")
    assert collect_sorted_rows(counts.read()) == [
        (-3, "c", 5),
        (1, "a", 1),
        (2, None, 11),
        (2, "b", 1),
    ]
    assert (
        mtimes_before and get_parquet_mtimes(f"{output}/counts/part=1") == mtimes_before
    )


def test_merge_recovers_from_failure_during_partition_overwrite(
    spark, counts, monkeypatch
):
    counts.add(make_df(spark, SCHEMA, [(1, "a", 1), (1, "b", 1)]), 0, "cnt")
    increment_df = make_df(spark, SCHEMA, [(1, "a", 1)])
    original_replace = counts._replace_partitions

    def write_partially_then_fail(df, *columns):
        original_replace(df.filter("key = 'a'"), *columns)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(counts, "_replace_partitions", write_partially_then_fail)
        counts.add(increment_df, 1, "cnt")
    counts.add(increment_df, 1, "cnt")
    assert collect_sorted_rows(counts.read()) == [(1, "a", 2), (1, "b", 1)]


def test_changes_are_read_from_snapshot_and_subsequent_batches(
    spark, output, monkeypatch
):
    monkeypatch.setattr(tables, "BATCHES_PER_SNAPSHOT", 2)
    table = JobOutputs(spark, output, "test").change_table(
        "rows", "key long, value long", ["key"]
    )
    batches = [
        [(1, 0), (2, 0)],
        [(2, None)],
        [(3, 2)],
        [(3, 3)],
        [(2, 4), (3, None)],
        [(4, 5)],
    ]
    for batch_id in (0, 1, 2, 3, 4, 4, 5):
        changes_df = make_df(spark, "key long, value long", batches[batch_id])
        table.append(changes_df.withColumn("retracted", isnull("value")), batch_id)
    assert collect_sorted_rows(table.current()) == [(1, 0), (2, 4), (4, 5)]
    assert collect_sorted_rows(
        table.current(5, among=make_df(spark, "key long", [(2,), (4,)]))
    ) == [(2, 4)]
    scanned_dirs = {path.split("/")[-2] for path in table.changes().inputFiles()}
    assert scanned_dirs == {"0", "batch=4", "batch=5"}


@pytest.mark.parametrize(("unique", "copies"), [(True, 1), (False, 2)])
def test_single_change_batch_resolves_to_one_row_per_key(spark, output, unique, copies):
    schema = "key long, value long"
    table = JobOutputs(spark, output, "test").change_table(
        "rows", schema, ["key"], unique
    )
    assert table.current().isEmpty()
    changes_df = make_df(
        spark, schema, [(None, 7), (1, 8), (1, None), (2, None)] * copies
    )
    table.append(changes_df.withColumn("retracted", isnull("value")), 0)
    assert collect_sorted_rows(table.current()) == [(None, 7), (1, 8)]


def test_short_lived_tables_are_deleted_on_context_exit(spark):
    with storage.short_lived_tables():
        files = storage.materialize(spark.range(3)).inputFiles()
        assert storage.StoragePath(spark, files[0]).exists()
    assert not storage.StoragePath(spark, files[0]).exists()


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path):
    settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with configured(spark, settings), configured(
        spark, {storage.CHECKPOINT_DIR: str(tmp_path)}
    ):
        assert storage.materialize(spark.range(3)).count() == 3
    assert get_parquet_mtimes(tmp_path)


def test_cluster_requires_shared_scratch_directory(spark, monkeypatch):
    monkeypatch.setattr(storage, "CHECKPOINT_DIR", "spark.a.setting.nobody.made")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert storage.create_scratch_folder(spark, "test")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors"):
        storage.create_scratch_folder(spark, "test")


def test_settings_are_restored(spark):
    conf_key = "spark.sql.files.maxRecordsPerFile"
    with configured(spark, {conf_key: "5", "spark.sql.shuffle.partitions": "7"}):
        assert spark.conf.get(conf_key) == "5"
    assert spark.conf.get(conf_key, None) is None
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
