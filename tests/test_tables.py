"""Tests for table storage: upserts, replays, compaction and interrupted writes."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql.functions import col, desc

from tests.support import list_parquet_files, make_df, rows
from tillflow.sources.keyed_tables import RankedTable, RevisedTable
from tillflow.sources.tables import Table

SCHEMA = "day int, key string, version int, note string"


@pytest.fixture
def of(spark):
    return lambda *records: make_df(spark, SCHEMA, records)


@pytest.fixture
def plain(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"), SCHEMA, "day", sort_by="key")


@pytest.fixture
def ranked(spark, tmp_path) -> RankedTable:
    return RankedTable(
        spark, str(tmp_path), SCHEMA, ["key"], "day", precedence=[desc("version")]
    )


@pytest.fixture
def revised(spark, tmp_path) -> RevisedTable:
    return RevisedTable(spark, str(tmp_path), SCHEMA, ["key"], "day")


def test_table_is_empty_before_and_after_empty_write(plain, of):
    assert rows(plain.read()) == []
    plain.append(of())
    assert rows(plain.read()) == rows(plain.read([1])) == []


def test_replace_partitions_preserves_other_partitions_and_replace_overwrites_all(
    plain, of
):
    plain.append(of((1, "a", 1, None), (2, "b", 1, None)))
    plain.replace_partitions(of((2, "c", 1, None)))
    assert rows(plain.read(), "day", "key") == [(1, "a"), (2, "c")]
    plain.replace(of((3, "d", 1, None)))
    assert rows(plain.read(), "day", "key") == [(3, "d")]


def test_replace_rejects_directory_with_unrelated_files(spark, tmp_path, of):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="is not this table"):
        Table(spark, str(tmp_path), SCHEMA, "day").replace(of((1, "a", 1, None)))
    assert (tmp_path / "notes.txt").exists()


def test_insert_missing_completes_partial_write(plain, of):
    records = [(1, "a", 1, None), (1, "b", 1, ""), (2, "a", 1, None)]
    plain.append(of(records[0]))
    plain.insert_missing(of(*records, *records), ["key"])
    assert rows(plain.read()) == records


def test_orphaned_task_files_are_not_committed_by_next_write(plain, of, tmp_path):
    input_df = of((1, "a", 1, None))
    committed_task_dir = (
        tmp_path / "table" / "_temporary" / "0" / "task_201903040000_0001_m_000000"
    )
    input_df.write.partitionBy("day").parquet(str(committed_task_dir))
    plain.insert_missing(input_df, ["key"])
    assert rows(plain.read()) == rows(input_df)


def test_upsert_replaces_whole_rows_and_writes_only_new_keys_or_newer_versions(
    ranked, of, tmp_path
):
    ranked.upsert(of((1, "a", 2, "old"), (1, "b", 2, "kept")))
    updates_df = of((1, "a", 3, None), (1, "b", 1, "late"), (2, "a", 1, "other day"))
    ranked.upsert(updates_df)
    files_before = list_parquet_files(tmp_path)
    ranked.upsert(updates_df)

    assert rows(ranked.read()) == [
        (1, "a", 3, None),
        (1, "b", 2, "kept"),
        (2, "a", 1, "other day"),
    ]
    assert ranked.versions.read().count() == 4
    assert list_parquet_files(tmp_path) == files_before


def test_lookup_prunes_partitions(ranked, of):
    ranked.put(of((1, "a", 1, None), (2, "a", 1, None), (2, "b", 1, None)))
    matched_df = ranked.lookup(of((2, "a", 0, None)).select("day", "key"))
    assert rows(matched_df, "day", "key") == [(2, "a")]
    assert all("day=2" in path for path in matched_df.inputFiles())


def test_retried_batch_does_not_read_writes_from_previous_attempt(revised, of):
    revised.load(of((1, "a", 1, None), (1, "b", 1, None), (1, "c", 1, None)))
    batch = revised.for_batch(0)
    for _ in range(2):
        existing_df = batch.read()
        new_version = col("version") + (col("key") == "a").cast("int")
        batch.revise(
            existing_df,
            existing_df.filter("key <> 'b'").withColumn("version", new_version),
        )

    assert rows(revised.read(), "key", "version") == [("a", 2), ("c", 1)]
    assert revised.versions.read().filter("key = 'c'").count() == 1


def test_load_overwrites_previous_load_but_is_rejected_after_batch_writes(revised, of):
    revised.load(of((1, "a", 1, None)))
    revised.load(of((2, "b", 1, None)))
    revised.for_batch(0).put(of((2, "c", 1, None)))
    with pytest.raises(ValueError, match="already revised"):
        revised.load(of())
    assert rows(revised.read(), "key") == [("b",), ("c",)]


def test_search_ignores_superseded_values(revised, of):
    revised.load(of((1, "a", 1, "x"), (1, "b", 1, "y")))
    revised.for_batch(0).put(of((1, "a", 2, "y"), (1, "b", 2, "x")))
    assert rows(revised.search(of((0, "", 0, "x")).select("note")), "key") == [("b",)]


def test_compaction_drops_superseded_and_deleted_rows(revised, of, tmp_path):
    revised.load(
        of((1, "a", 1, None), (1, "b", 1, None), (2, "c", 1, None), (3, "d", 1, None))
    )
    deleted_df = of((1, "b", 1, None), (2, "c", 1, None))
    revised.for_batch(0).put(of((1, "a", 2, None)), deleted=deleted_df)
    fragmented_partitions = revised.versions.fragmented_partitions(min_small_files=2)
    revised.compact(fragmented_partitions)

    assert sorted(fragmented_partitions) == ["1", "2"]
    assert rows(revised.read()) == [(1, "a", 2, None), (3, "d", 1, None)]
    assert (
        revised.versions.read([1]).count()
        == len(list_parquet_files(tmp_path / "day=1"))
        == 1
    )


def test_interrupted_compaction_keeps_rows_readable_and_completes_on_next_write(
    ranked, of, tmp_path, monkeypatch
):
    def fail_after_delete(table, staged_df):
        shutil.rmtree(tmp_path / "day=1")
        raise OSError("lost between removing the old files and moving in the new ones")

    ranked.put(of((1, "a", 1, None)))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "replace_partitions", fail_after_delete)
        ranked.compact()
    assert rows(ranked.read([1]), "key") == rows(ranked.read(), "key") == [("a",)]
    ranked.upsert(of((1, "b", 1, None)))
    ranked.upsert(of((1, "c", 1, None)))

    assert rows(ranked.read(), "key") == [("a",), ("b",), ("c",)]
