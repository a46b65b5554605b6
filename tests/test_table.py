"""Tests for atomic table writes that leave unaffected data unchanged."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, regexp_extract

from civiclake.algorithms.frames import create_local_dataframe
from civiclake.sources.table import KeyRanges, Partitioning, Table
from civiclake.storage import scratch_folder
from tests.support import get_physical_plan, collect_sorted_rows, settings


@pytest.fixture
def items(spark):
    return lambda *rows: create_local_dataframe(spark, rows, "id long, shelf string")


@pytest.fixture
def shelves(spark, tmp_path):
    """Return a factory that reopens the same partitioned table on each call."""
    return lambda: Table(spark, str(tmp_path), Partitioning(col("shelf")))


def test_replace_from_same_table_keeps_previous_snapshot_readable(shelves, items):
    snapshot_df = shelves().replace(items((1, "a"), (2, "b"))).read()
    shelves().replace(snapshot_df.filter("id = 2"))
    assert collect_sorted_rows(shelves().read()) == [(2, "b")]
    assert collect_sorted_rows(snapshot_df) == [(1, "a"), (2, "b")]


def test_failed_write_leaves_rows_and_properties_unchanged(spark, shelves, items):
    shelves().replace(items((1, "a")), batch=1)
    failing_df = spark.range(100).selectExpr(
        "id", "if(id < 90, 'b', raise_error('lost')) AS shelf"
    )
    with pytest.raises(Exception, match="lost"):
        shelves().replace(failing_df, batch=2)
    assert collect_sorted_rows(shelves().read()) == [(1, "a")]
    assert shelves().properties == {"batch": 1}


def test_append_preserves_existing_rows_and_properties(shelves, items):
    shelves().append(items((1, "a")), first=True).append(
        items((1, "a"), (2, "b")), second=True
    )
    assert collect_sorted_rows(shelves().read(["a"])) == [(1, "a"), (1, "a")]
    assert shelves().properties == {"first": True, "second": True}


def test_compaction_merges_files_and_preserves_rows_and_properties(shelves, items):
    shelves().append(items((1, "a"), (2, "a")), batch=1).append(
        items((3, "a"))
    ).compact()
    assert collect_sorted_rows(shelves().read()) == [(1, "a"), (2, "a"), (3, "a")]
    assert (len(shelves().read().inputFiles()), shelves().properties) == (
        1,
        {"batch": 1},
    )


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_upsert_rewrites_only_affected_partitions_and_drops_empty_ones(
    shelves, items, monkeypatch, broadcast_keys
):
    monkeypatch.setattr("civiclake.sources.table.BROADCAST_KEYS", broadcast_keys)
    unaffected_folders = (
        shelves().replace(items((1, "a"), (2, "b"), (3, "c"))).folders(["c"])
    )
    shelves().upsert(items((1, "b"), (4, "d")), "id", outdated=items((1, "a")))
    assert collect_sorted_rows(shelves().read()) == [
        (1, "b"),
        (2, "b"),
        (3, "c"),
        (4, "d"),
    ]
    assert shelves().folders(["a", "c"]) == unaffected_folders


def test_only_rewritten_partition_is_superseded(shelves, items):
    original_folder, _ = shelves().replace(items((1, "a"), (2, "b"))).folders()
    (superseded_folder,) = shelves().upsert(items((1, "a")), "id").superseded_folders()
    assert superseded_folder.endswith(original_folder)


@pytest.mark.parametrize("partitioning", [None, KeyRanges("id", max_rows=3)])
def test_append_triggers_auto_compaction(
    spark, items, tmp_path, monkeypatch, partitioning
):
    monkeypatch.setattr("civiclake.sources.table.MAX_FOLDERS", 2)
    for batch_id in range(6):
        table = Table(spark, str(tmp_path), partitioning).append(
            items((batch_id, "a")), batch=batch_id
        )
        assert (
            max(len(table.folders([partition])) for partition in table.partitions) <= 2
        )
    assert (collect_sorted_rows(table.read()), table.properties) == (
        [(n, "a") for n in range(6)],
        {"batch": 5},
    )


def test_oversized_key_ranges_split_without_breaking_lookups(spark, items, tmp_path):
    keys = [-(2**63), *range(0, 800, 8), *range(2**63 - 3, 2**63)]
    table = Table(spark, str(tmp_path), KeyRanges("id", max_rows=40))
    table.replace(items(*((key, "old") for key in keys)))
    updates = [(key, "new") for key in (*range(400, 700), 2**63 - 2)]
    table.upsert(items(*updates), "id")

    expected = sorted((dict.fromkeys(keys, "old") | dict(updates)).items())
    assert collect_sorted_rows(table.read()) == expected
    assert (
        collect_sorted_rows(table.matching(items(*expected[::50]), "id"))
        == expected[::50]
    )
    partition_col = regexp_extract("_metadata.file_path", "part=([^/]+)", 1)
    assert (
        max(
            row_count
            for _, row_count in table.read().groupBy(partition_col).count().collect()
        )
        <= 40
    )


def test_missing_table_raises_and_empty_table_preserves_columns(shelves, items):
    with pytest.raises(FileNotFoundError):
        shelves().read()
    empty_df = shelves().replace(items()).read()
    assert (empty_df.columns, empty_df.count()) == (["id", "shelf"], 0)


def test_concurrent_write_is_rejected(shelves, items):
    first_writer, second_writer = shelves(), shelves()
    first_writer.replace(items((1, "a")))
    with pytest.raises(RuntimeError, match="another writer"):
        second_writer.replace(items((2, "b")))
    assert collect_sorted_rows(shelves().read()) == [(1, "a")]


@pytest.mark.parametrize("shared", ["hdfs://cluster/scratch", None])
def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster(shared):
    mock_context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    mock_spark = SimpleNamespace(
        sparkContext=mock_context, conf={"spark.checkpoint.dir": shared}
    )
    if shared:
        assert scratch_folder(mock_spark, "step").startswith(f"{shared}/app/step-")
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch_folder(mock_spark, "step")


def test_upsert_above_broadcast_limit_avoids_sort_merge_join(
    spark, shelves, items, monkeypatch
):
    table = shelves().replace(items((1, "a"), (2, "a"), (3, "b"), (4, "c")))
    plans, original_write = [], table._write

    def capture_plan_and_write(partitioned_df):
        plans.append(get_physical_plan(partitioned_df))
        return original_write(partitioned_df)

    monkeypatch.setattr("civiclake.sources.table.BROADCAST_KEYS", 2)
    monkeypatch.setattr(table, "_write", capture_plan_and_write)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        table.upsert(
            items((1, "c"), (3, "b"), (5, "d")), "id", outdated=items((1, "a"))
        )
    assert collect_sorted_rows(shelves().read()) == [
        (1, "c"),
        (2, "a"),
        (3, "b"),
        (4, "c"),
        (5, "d"),
    ]
    assert len(plans) == 2 and not any("SortMergeJoin" in plan for plan in plans)
