"""Tests for TableStore: atomic replacement, upserts by key, failure recovery and idempotent retries."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from marquee.sources.files import HadoopFileSystem
from marquee.sources.store import TableStore
from marquee.sources.tables import Table
from tests.support import make_df, append_rows, collect_sorted_rows, settings

NOTES_TABLE = Table("notes", "id bigint, note string", key=("id",))


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


@pytest.fixture
def notes(spark):
    return lambda *rows: make_df(spark, NOTES_TABLE.schema, rows)


def test_reading_missing_table_raises_unless_starts_empty(store):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        store.read(NOTES_TABLE)
    assert store.read(
        Table("state", NOTES_TABLE.schema, starts_empty=True)
    ).dtypes == list(NOTES_TABLE.columns.items())


def test_default_root_is_under_checkpoint_dir(spark):
    assert TableStore(spark).root.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_replacing_table_from_itself_preserves_source_files(store, tmp_path):
    append_rows(tmp_path, NOTES_TABLE, [(1, "a"), (2, "b")])
    original_df = store.read(NOTES_TABLE)
    store.replace(NOTES_TABLE, original_df.where("id = 2"))
    assert collect_sorted_rows(store.read(NOTES_TABLE)) == [(2, "b")]
    assert collect_sorted_rows(original_df) == [(1, "a"), (2, "b")]


def test_failed_write_preserves_previous_version(store, notes):
    store.replace(NOTES_TABLE, notes((1, "a")))
    with pytest.raises(Exception, match="stopped on purpose"):
        store.replace(
            NOTES_TABLE,
            store.read(NOTES_TABLE).withColumn(
                "note", F.raise_error("stopped on purpose").cast("string")
            ),
        )
    assert collect_sorted_rows(store.read(NOTES_TABLE)) == [(1, "a")]
    store.replace(NOTES_TABLE, notes((2, "b")))
    assert collect_sorted_rows(store.read(NOTES_TABLE)) == [(2, "b")]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_appends_upserts_and_deletes_apply_in_order(store, notes, file_format):
    table = Table("notes", NOTES_TABLE.schema, NOTES_TABLE.key, format=file_format)
    store.replace(table, notes((1, "a"), (1, "a"), (2, "b"), (3, "c")))
    store.upsert(table, notes((1, "x"), (2, None)), delete_when=F.isnull("note"))
    store.upsert(table, notes((1, "y"), (1, "z")))
    store.append(table, notes((2, "back")))
    assert collect_sorted_rows(store.read(table)) == [
        (1, "y"),
        (1, "z"),
        (2, "back"),
        (3, "c"),
    ]


def test_mirror_table_stays_in_sync_across_writes(store, notes):
    table = Table(
        "pairs",
        NOTES_TABLE.schema,
        key=("id", "note"),
        ranged=True,
        mirror="pairs_by_note",
    )
    store.replace(table, notes((1, "b"), (2, "a")), mirrored=True)
    store.replace(table, store.read(table).union(notes((3, "c"))))
    store.append(table, notes((4, "d")))
    store.upsert(table, notes((1, "b"), (5, "e")), delete_when=F.col("id") == 1)
    expected = [(2, "a"), (3, "c"), (4, "d"), (5, "e")]
    assert (
        collect_sorted_rows(store.read(table))
        == collect_sorted_rows(store.read(table.mirrored()))
        == expected
    )


def test_retried_step_reads_same_snapshot_and_writes_once(store, notes):
    store.replace(NOTES_TABLE, notes((1, "a")))
    for _ in range(2):
        step_store = TableStore(store.spark, store.root).for_step("some_job", -7)
        assert collect_sorted_rows(step_store.read(NOTES_TABLE)) == [(1, "a")]
        assert collect_sorted_rows(step_store.append(NOTES_TABLE, notes((2, "b")))) == [
            (2, "b")
        ]
    assert collect_sorted_rows(store.read(NOTES_TABLE)) == [(1, "a"), (2, "b")]
    assert (
        store.last_step(NOTES_TABLE, "some_job"),
        store.last_step(NOTES_TABLE, "job"),
    ) == (-7, None)


def test_compaction_preserves_rows_and_expiry_deletes_only_current_run_dirs(
    spark, store, notes, tmp_path
):
    expected = {key: "old" for key in range(5)}
    TableStore(spark, store.root).replace(NOTES_TABLE, notes(*expected.items()))
    (previous_run_dir,) = store.folders(NOTES_TABLE)
    rng = random.Random(3)
    for i in range(10):
        key, note = rng.randrange(7), rng.choice([None, f"note {i}"])
        store.upsert(NOTES_TABLE, notes((key, note)), delete_when=F.isnull("note"))
        store.compact(NOTES_TABLE, max_writes=2)
        store.expire(retention_seconds=0)
        expected[key] = note
        assert len(store.folders(NOTES_TABLE)) <= 2
        assert collect_sorted_rows(store.read(NOTES_TABLE)) == sorted(
            item for item in expected.items() if item[1]
        )
    assert Path(previous_run_dir).exists()
    assert len(list((tmp_path / NOTES_TABLE.name / "_done").glob("[!.]*"))) <= 6


def test_snapshot_stays_readable_after_later_writes_within_retention_period(
    store, notes
):
    store.seed(NOTES_TABLE)
    store.append(NOTES_TABLE, notes((0, "first")))
    snapshot_df = store.read(NOTES_TABLE)
    new_rows_df = notes((1, "later")).coalesce(1)
    for _ in range(100):
        store.append(NOTES_TABLE, new_rows_df)
    store.expire(retention_seconds=3600)
    assert collect_sorted_rows(snapshot_df) == [(0, "first")]
    assert store.read(NOTES_TABLE).count() == 101


def test_step_interrupted_while_moving_files_completes_on_retry(
    store, notes, monkeypatch
):
    journal = Table("journal", NOTES_TABLE.schema, followed=True)
    original_move = HadoopFileSystem.move
    df = notes((1, "a"), (2, "b"), (3, "c")).repartition(3)

    def move_then_fail(*args):
        original_move(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopFileSystem, "move", move_then_fail)
        store.for_step("job", 1).append(journal, df)
    store.for_step("job", 1).append(journal, df)
    store.append(journal, notes((4, "d")))
    store.expire(retention_seconds=0)
    assert collect_sorted_rows(store.read(journal)) == [
        *collect_sorted_rows(df),
        (4, "d"),
    ]


def test_streaming_from_rewritten_table_raises(store, notes):
    for note in "ab":
        store.replace(NOTES_TABLE, notes((1, note)))
    with pytest.raises(ValueError, match="rewritten"):
        store.stream(NOTES_TABLE)


def test_compaction_does_not_rewrite_large_base_data(spark, store, notes):
    store.replace(
        NOTES_TABLE,
        spark.range(20_000).select(
            "id", F.md5(F.col("id").cast("string")).alias("note")
        ),
    )
    (base_dir,) = store.folders(NOTES_TABLE)
    for key in range(-3, 0):
        store.append(NOTES_TABLE, notes((key, "new")))
        store.compact(NOTES_TABLE, max_writes=2)
    assert store.folders(NOTES_TABLE)[0] == base_dir
    assert store.read(NOTES_TABLE).count() == 20_003


def test_range_partitioning_sorts_keys_across_files_and_splits_hot_key(spark, store):
    ranged_table = Table("ranged", NOTES_TABLE.schema, key=("id",), ranged=True)
    skewed_df = spark.range(0, 9_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS id", "'same' AS note"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        store.replace(ranged_table, skewed_df)
    keys_per_file = [
        pq.read_table(path)["id"].to_pylist()
        for path in sorted(Path(store.folders(ranged_table)[0]).glob("part-*"))
    ]
    keys = [key for file_keys in keys_per_file for key in file_keys]
    assert keys == sorted(keys) and len(keys) == 9_000
    assert max(map(len, keys_per_file)) < 2_000
