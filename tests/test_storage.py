from operator import methodcaller
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from paywheel.operators.columns import ColumnMismatch
from paywheel.operators.updates import update_where
from paywheel.storage import files
from paywheel.storage.scratch import materialize, scratch_root, materialize_temporarily
from paywheel.storage.table import WriteId
from paywheel.storage.warehouse import Warehouse, read_table, create_sandbox
from tests.support import (
    DECEMBER,
    Payment,
    as_multiset,
    collect_sorted_column,
    make_df,
    physical_plan,
)

SCHEMA = "id bigint, label string"


@pytest.fixture
def table(spark, warehouse):
    seeded_table = warehouse.table("things")
    seeded_table.append(make_df(spark, SCHEMA, [(1, "one"), (2, None)]))
    return seeded_table


def test_append_resolves_columns_by_position_and_reports_row_count(spark, table):
    version = table.append(make_df(spark, "label bigint, id string", [(3, "three")]))
    assert version.rows_affected == 1
    assert as_multiset(table.read()) == as_multiset(
        [(1, "one"), (2, None), (3, "three")]
    )


@pytest.mark.parametrize(
    "schema", ["id bigint", "id int, label string", "label string, id bigint"]
)
def test_writes_reject_mismatched_schema(spark, table, schema):
    for write in (table.append, table.replace):
        with pytest.raises(ColumnMismatch):
            write(make_df(spark, schema, []))
    assert table.current().number == 1


def test_replace_from_same_table_preserves_previous_versions(table):
    original_df = table.read()
    table.replace(original_df.where("id = 2"))
    assert collect_sorted_column(table.read(), "id") == [2]
    assert (
        collect_sorted_column(original_df, "id")
        == collect_sorted_column(table.read(table.version(1)), "id")
        == [1, 2]
    )


def test_update_counts_matched_rows_even_if_unchanged(table):
    version = table.update(
        lambda df: update_where(
            df, "label", F.lit("one"), F.col("label").startswith("o")
        )
    )
    assert version.rows_affected == 1
    assert as_multiset(table.read()) == as_multiset([(1, "one"), (2, None)])


def test_rewrite_replaces_only_files_with_affected_rows(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / 'the "city\'s" 100% ação'))
    table = warehouse.table("things")
    for rows in ([(1, "a"), (2, "b")], [(3, "c"), (4, "d")]):
        table.append(make_df(spark, SCHEMA, rows).coalesce(1))
    version = table.rewrite(
        lambda df: df.where("id = 3"), lambda df: df.where("id <> 3")
    )
    assert collect_sorted_column(table.read(version, version.added), "id") == [4]
    warehouse_copy = warehouse.copy_to(str(tmp_path / "copy"), "things")
    assert (
        collect_sorted_column(table.read(), "id")
        == collect_sorted_column(warehouse_copy.read("things"), "id")
        == [1, 2, 4]
    )


def test_large_retired_file_list_is_stored_as_data_not_inlined_in_plan(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(files, "MAX_NAMED_FILES", 2)
    table = warehouse.table("numbers")
    table.append(spark.range(0, 16, numPartitions=8))
    for delete_condition in (
        F.col("id") == 0,
        F.col("id").isin(2, 4, 6),
        F.col("id") == 8,
    ):
        version = table.rewrite(
            methodcaller("where", delete_condition),
            methodcaller("where", ~delete_condition),
        )
    assert (
        version.retired.location
        and not version.retired.names
        and "part-" not in physical_plan(table.read())
    )
    assert collect_sorted_column(warehouse.read("numbers"), "id") == [
        1,
        3,
        5,
        7,
        *range(9, 16),
    ]


def test_repeated_rewrites_leave_no_stale_metadata_in_current_version(spark, warehouse):
    table = warehouse.table("numbers")
    table.append(spark.range(3).coalesce(1))
    for _ in range(4):
        version = table.rewrite(lambda df: df, lambda df: df.selectExpr("id + 1"))
    assert (len(version.parts), version.retired) == (1, None)
    assert collect_sorted_column(table.read(), "id") == [4, 5, 6]


def test_lists_folders_unreferenced_by_current_version(table):
    first_version = table.current()
    assert table.unused_folders() == []
    table.replace(table.read().withColumn("folder", F.col("id")), partition_by="folder")
    assert table.unused_folders() == [part.location for part in first_version.parts]


def test_failed_write_preserves_existing_rows(table):
    failing_expr = F.when(F.col("id") == 2, F.raise_error("lost executor")).otherwise(
        "x"
    )
    with pytest.raises(Exception, match="lost executor"):
        table.update(lambda df: update_where(df, "label", failing_expr, F.lit(True)))
    with pytest.raises(Exception, match="lost executor"):
        table.append(table.read().withColumn("label", failing_expr))
    assert as_multiset(table.read()) == as_multiset([(1, "one"), (2, None)])


def test_append_with_write_id_is_idempotent(spark, warehouse, table):
    df = make_df(spark, SCHEMA, [(3, "three")])
    committed_version = table.append(df, WriteId("job", 5))
    table.append(df, WriteId("other job", 5))
    for replayed_id in (WriteId("job", 5), WriteId("job", 4)):
        assert warehouse.table("things").append(df, replayed_id) == committed_version
    table.append(df, WriteId("job", 6))
    assert collect_sorted_column(table.read(), "id") == [1, 2, 3, 3, 3]


def test_conflicting_write_fails_without_overwriting_concurrent_commit(
    spark, warehouse, table
):
    def commit_concurrent_write(_df):
        warehouse.table("things").append(make_df(spark, SCHEMA, [(3, "three")]))

    with pytest.raises(FileExistsError):
        table.replace(table.read().limit(1), verify=commit_concurrent_write)
    assert collect_sorted_column(table.read(), "id") == [1, 2, 3]


def test_finds_latest_version_after_each_commit(warehouse, table):
    for version_number in range(2, 20):
        table.bookmark(WriteId("mark", version_number))
        assert warehouse.table("things").current().number == version_number
    assert [version.number for version in table.history()] == list(range(1, 20))


def test_replaces_and_reads_individual_partitions(spark, warehouse):
    table = warehouse.table("parted")
    table.replace_partitions(
        make_df(spark, SCHEMA, [(1, "a/b"), (2, "c"), (3, "d")]), "label"
    )
    table.replace_partitions(
        make_df(spark, SCHEMA, [(4, "c")]), "label", also_drop=["d"]
    )
    assert as_multiset(table.read()) == as_multiset([(1,), (4,)])
    assert as_multiset(table.read_partition("a/b")) == as_multiset([(1,)])
    assert table.read_partition("d").isEmpty()


def test_table_creation_fails_over_unversioned_files(spark, warehouse):
    df = make_df(spark, "earnings", [Payment(1)])
    df.write.parquet(warehouse.location("earnings"))
    with pytest.raises(FileExistsError):
        warehouse.table("earnings").append(df)
    assert as_multiset(warehouse.read("earnings")) == as_multiset([Payment(1)])


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read("nothing")


def test_sandbox_writes_do_not_modify_source(spark, data_dir_with):
    data_dir = data_dir_with(earnings=[Payment(1)])
    original_paths = sorted(Path(data_dir).rglob("*"))
    sandbox = create_sandbox(spark, data_dir, "earnings")
    sandbox.table("earnings").append(make_df(spark, "earnings", [Payment(2)]))
    nested_sandbox = create_sandbox(spark, sandbox.root, "earnings")
    nested_sandbox.table("earnings").replace(
        nested_sandbox.read("earnings").where("earning_id = 2")
    )
    ids_per_root = [
        collect_sorted_column(read_table(spark, root, "earnings"), "earning_id")
        for root in (data_dir, sandbox.root, nested_sandbox.root)
    ]
    assert ids_per_root == [[1], [1, 2], [2]]
    assert sorted(Path(data_dir).rglob("*")) == original_paths


def test_copy_of_partitioned_source_supports_append(spark, tmp_path, warehouse):
    make_df(spark, "earnings", [Payment(1)]).write.partitionBy("period").parquet(
        str(tmp_path / "earnings.parquet")
    )
    earnings = (
        Warehouse(spark, str(tmp_path))
        .copy_to(warehouse.root, "earnings")
        .table("earnings")
    )
    earnings.append(make_df(spark, "earnings", [Payment(2, period=DECEMBER)]))
    assert as_multiset(earnings.read()) == as_multiset(
        [Payment(1), Payment(2, period=DECEMBER)]
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    written_files = materialize(spark.range(3)).inputFiles()
    assert written_files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in written_files
    )


def test_materialize_temporarily_deletes_files_on_exit(spark):
    with materialize_temporarily(spark.range(3)) as df:
        file = Path(urlparse(df.inputFiles()[0]).path)
        assert df.count() == 3 and file.exists()
    assert not file.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(sparkContext=context, conf={}))
