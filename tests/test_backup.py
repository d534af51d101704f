from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter

from paywheel import jobs
from paywheel.operators.bloom import build_bloom_filter
from paywheel.plans.backup import compaction, incremental
from paywheel.plans.backup.compaction import VerificationFailed, compact_by_year
from paywheel.plans.backup.incremental import back_up, report_lag
from paywheel.plans.backup.recovery import restore, roll_back
from paywheel.storage.warehouse import Warehouse, read_table
from tests.messy_tables import generate_messy_tables
from tests.support import (
    Payment,
    as_multiset,
    collect_sorted_column,
    make_df,
    physical_plan,
    fetch_sql_rows,
)


def test_backup_copies_missing_ids_once_and_ignores_updates(table_with):
    earnings = table_with(
        "earnings",
        [Payment(1, amount=5), Payment(2), Payment(2), Payment(9), Payment(None)],
    )
    backup = table_with("earnings_backup", [Payment(1), Payment(3)])
    assert report_lag(earnings, backup) == {
        "source_max": 9,
        "backup_max": 3,
        "key_gap": 6,
    }
    assert [back_up(earnings, backup).rows_affected for _ in range(2)] == [3, 0]
    assert as_multiset(backup.read()) == as_multiset(
        [Payment(1), Payment(2), Payment(2), Payment(3), Payment(9)]
    )


@pytest.mark.parametrize(
    ("loaded", "saved", "expected"),
    [
        ([7, None, 2], [3, 3], (7, 3, 4)),
        ([1], [5], (1, 5, -4)),
        ([1], [None], (1, None, None)),
    ],
)
def test_backup_lag_is_difference_of_max_keys(
    spark, data_dir_with, loaded, saved, expected
):
    data_dir = data_dir_with(
        earnings=[*map(Payment, loaded)], earnings_backup=[*map(Payment, saved)]
    )
    assert jobs.backup_lag(spark, data_dir).collect() == [expected]


def test_null_id_copied_to_empty_backup_blocks_later_backups(spark, table_with, caplog):
    earnings = table_with("earnings", [Payment(1), Payment(None)])
    backup = table_with("earnings_backup", [])
    assert back_up(earnings, backup).rows_affected == 2
    earnings.append(make_df(spark, "earnings", [Payment(2)]))
    assert back_up(earnings, backup).rows_affected == 0
    assert "holds a null earning_id" in caplog.text

    backup.replace(backup.read().where("earning_id IS NOT NULL"))
    back_up(earnings, backup)
    assert collect_sorted_column(backup.read(), "earning_id") == [1, 2]


def test_incremental_backup_reads_only_newly_loaded_rows(
    spark, table_with, monkeypatch
):
    earnings = table_with("earnings", [Payment(5), Payment(6)])
    backup = table_with("earnings_backup", [Payment(5)])
    back_up(earnings, backup)
    compact_by_year(backup)
    earnings.append(make_df(spark, "earnings", [Payment(1), Payment(6)]))
    compared_ids = []
    original_not_in = incremental.not_in

    def spy_not_in(df, other_df, key):
        compared_ids.extend(collect_sorted_column(df, key))
        return original_not_in(df, other_df, key)

    monkeypatch.setattr(incremental, "not_in", spy_not_in)
    back_up(earnings, backup)
    assert compared_ids == [1, 6]
    assert collect_sorted_column(backup.read(), "earning_id") == [1, 5, 6]


def test_backup_includes_file_added_to_external_directory(
    spark, tmp_path, warehouse, table_with
):
    source_dir = str(tmp_path / "earnings.parquet")
    make_df(spark, "earnings", [Payment(1), Payment(2)]).write.parquet(source_dir)
    earnings = (
        Warehouse(spark, str(tmp_path))
        .copy_to(warehouse.root, "earnings")
        .table("earnings")
    )
    backup = table_with("earnings_backup", [Payment(1)])
    back_up(earnings, backup)
    make_df(spark, "earnings", [Payment(3)]).write.parquet(source_dir, mode="append")
    assert collect_sorted_column(
        jobs.pending_backup_rows(spark, warehouse.root), "earning_id"
    ) == [3]
    assert [back_up(earnings, backup).rows_affected for _ in range(2)] == [1, 0]
    assert collect_sorted_column(backup.read(), "earning_id") == [1, 2, 3]


def test_restore_reports_counts_and_is_idempotent(spark, table_with):
    earnings = table_with(
        "earnings",
        [Payment(1, amount=5), Payment(2), Payment(2), Payment(4), Payment(None)],
    )
    backup_df = make_df(
        spark,
        "earnings",
        [Payment(1), Payment(2), Payment(3), Payment(3), Payment(None, "B")],
    )
    assert restore(earnings, backup_df) == {"ids_brought_back": 1, "ids_reverted": 2}
    assert as_multiset(earnings.read()) == as_multiset(
        [*map(Payment, (1, 2, 3, 3, 4, None))]
    )
    restored_version = earnings.current()
    assert restore(earnings, backup_df) == {"ids_brought_back": 0, "ids_reverted": 0}
    assert earnings.current() == restored_version


def test_rollback_archives_rows_exactly_once_before_deleting(
    spark, warehouse, table_with, monkeypatch
):
    earnings = table_with("earnings", [*map(Payment, (1, 2, 3, 3, None))])
    backup_df = make_df(spark, "earnings", [Payment(2), Payment(None)])
    archive = warehouse.table("removed")

    def raise_storage_error(*_args, **_kwargs):
        raise OSError("storage is down")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(earnings, "rewrite", raise_storage_error)
        roll_back(earnings, backup_df, archive)
    assert earnings.read().count() == 5 and archive.read().count() == 2

    assert [
        roll_back(earnings, backup_df, archive).rows_affected for _ in range(2)
    ] == [2, 0]
    assert collect_sorted_column(earnings.read(), "earning_id") == [None, 1, 2]
    assert collect_sorted_column(archive.read(), "earning_id") == [3, 3]


def test_fingerprints_match_exactly_when_rows_match(spark, data_dir_with):
    tables = generate_messy_tables(seed=2)
    matching_rows = [row for row in tables["earnings"] if row.period.year == 2024]
    tables["earnings_backup"] = matching_rows[::-1] + [
        row for row in tables["earnings_backup"] if row.period.year < 2024
    ]
    data_dir = data_dir_with(**tables)
    result_df = jobs.backup_fingerprints(spark, data_dir)
    grouped_rows_sql = "SELECT entity_code, period, count(*) AS n, list_sort(list(t)) AS held FROM {} t GROUP BY ALL"
    expected_sql = f"""
        SELECT entity_code, period, coalesce(s.n, 0), coalesce(b.n, 0), s.held IS NOT DISTINCT FROM b.held
        FROM ({grouped_rows_sql.format("earnings")}) s
        FULL JOIN ({grouped_rows_sql.format("earnings_backup")}) b USING (entity_code, period)
    """
    assert as_multiset(
        result_df.drop("source_fingerprint", "backup_fingerprint")
    ) == as_multiset(fetch_sql_rows(data_dir, expected_sql))
    assert set(collect_sorted_column(result_df, "same")) == {True, False}


def test_approx_probe_finds_nearly_all_missing_ids_and_no_others(
    spark, medium_dir, data_dir_with
):
    for data_dir in (medium_dir, data_dir_with(**generate_messy_tables(seed=3))):
        missing_ids_sql = """
            SELECT earning_id, count(*) FROM earnings ANTI JOIN earnings_backup USING (earning_id)
            WHERE earning_id IS NOT NULL GROUP BY ALL
        """
        expected = as_multiset(fetch_sql_rows(data_dir, missing_ids_sql))
        actual = as_multiset(jobs.approx_backup_probe(spark, data_dir))
        assert actual <= expected
        assert len(expected - actual) <= 0.02 * len(expected) + 3


def test_bloom_filter_uses_under_two_bytes_per_row(spark, large_dir, warehouse):
    backup_df = read_table(spark, large_dir, "earnings_backup")
    bloom_table = warehouse.table("summary")
    bloom_table.replace(build_bloom_filter(backup_df, "earning_id"))
    assert (
        sum(
            Path(urlparse(file).path).stat().st_size
            for file in bloom_table.read().inputFiles()
        )
        < 2 * backup_df.count()
    )


@pytest.fixture
def grown_backup(spark, warehouse):
    """Create a backup with six files for 2023, one for 2024 and one for 2025 (null ID and amount)."""
    rows = [
        Payment(month * 100 + n // 2, period=date(2023, month, 1))
        for month in range(1, 7)
        for n in range(4)
    ]
    rows += [Payment(900), Payment(None, period=date(2025, 1, 1), amount=None)]
    backup = warehouse.table("earnings_backup")
    backup.replace(
        make_df(spark, "earnings", rows).coalesce(1).selectExpr("*", "period AS month"),
        partition_by="month",
    )
    return backup


def test_compaction_preserves_rows_and_partitions_by_year(grown_backup):
    original_rows = as_multiset(grown_backup.read())
    assert as_multiset(compact_by_year(grown_backup)) == as_multiset(
        [
            (2023, 24, 12, 100, 601, 2400, 6, 1),
            (2024, 1, 1, 900, 900, 100, 1, 1),
            (2025, 1, 0, None, None, None, 1, 1),
        ]
    )
    assert [part.partition for part in grown_backup.current().parts] == [
        "2023",
        "2024",
        "2025",
    ]
    assert set(
        collect_sorted_column(compact_by_year(grown_backup), "files_before")
    ) == {1}
    assert as_multiset(grown_backup.read()) == original_rows


@pytest.mark.parametrize(("old_files_per_new", "files_after"), [(0.001, 6), (2.9, 2)])
def test_compaction_uses_target_file_size(grown_backup, old_files_per_new, files_after):
    file_size = (
        grown_backup.read_with_files().where("year(period) = 2023").first().file_size
    )
    report_df = compact_by_year(grown_backup, int(file_size * old_files_per_new))
    assert report_df.where("pay_year = 2023").first().files_after == files_after


def test_compaction_sorts_before_shuffle_and_uses_concurrent_writers(
    spark, table_with, monkeypatch
):
    backup = table_with(
        "earnings_backup", [Payment(index * 37 % 100) for index in range(100)]
    )
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_parquet = DataFrameWriter.parquet
    writes = []
    original_conf = spark.conf.getAll

    def spy_parquet(writer, *args, **kwargs):
        writes.append((physical_plan(writer._df), int(spark.conf.get(max_writers_key))))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    compact_by_year(backup)
    plan, max_writers = writes[-1]
    assert "Sort" not in plan.partition("Exchange")[0] and max_writers > 1
    assert [row.earning_id for row in backup.read().collect()] == [*range(100)]
    assert spark.conf.getAll == original_conf


def test_compaction_does_not_commit_when_rows_are_lost(grown_backup, monkeypatch):
    original_version = grown_backup.current()
    monkeypatch.setattr(
        compaction, "_one_task_per_new_file", lambda df, _plan: df.distinct()
    )
    with pytest.raises(VerificationFailed):
        compact_by_year(grown_backup)
    assert (
        grown_backup.current() == original_version and grown_backup.read().count() == 26
    )


def test_compaction_handles_empty_backup(table_with):
    assert compact_by_year(table_with("earnings_backup", [])).isEmpty()
