"""Upsert an extract into earnings, so corrected rows replace existing rows instead of being skipped."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywheel.functions.rules import first_matching_label
from paywheel.operators.columns import require_same_columns
from paywheel.operators.compare import deduplicate_by_key
from paywheel.operators.joins import anti_join, lookup_join, mark_present
from paywheel.plans.imports.load import find_existing_rows
from paywheel.plans.quarantine import quarantine_rows
from paywheel.schemas import EARNING_ID, PAYROLL_TYPES
from paywheel.sources.extracts import PRODUCTION, Extracts
from paywheel.storage.scratch import materialize_temporarily
from paywheel.storage.table import Table, Version
from paywheel.storage.warehouse import create_sandbox

log = logging.getLogger(__name__)


def replace_ids(
    earnings: Table, ids: DataFrame, new_rows: DataFrame, **facts: int
) -> Version:
    """Delete the rows matching ``ids`` and insert ``new_rows`` in one commit, rewriting only the affected files.

    If ``ids`` has a ``files`` column listing the files that contain each id, the table is not scanned to find them.
    """

    def find_affected_files(df: DataFrame) -> DataFrame:
        return (
            ids.selectExpr("explode(files) AS file_path")
            if "files" in ids.columns
            else find_existing_rows(ids, df)
        )

    return earnings.rewrite(
        affected=find_affected_files,
        change=lambda df: anti_join(df, ids, EARNING_ID, isolate=True).unionByName(
            new_rows
        ),
        **facts,
    )


def merge_corrections(
    feed: DataFrame, earnings: Table, quarantine: Table
) -> dict[str, int]:
    """Upsert each valid ``feed`` row into ``earnings``, replacing all existing rows with the same id.

    Rows with a null id, an unknown payroll type, or conflicting duplicates in the feed are written to ``quarantine``.
    Returns the counts of ``inserted``, ``updated`` and ``unchanged`` ids.
    """
    target_df = earnings.read()
    require_same_columns(feed.schema, target_df.schema)
    feed = feed.toDF(*target_df.columns)
    is_known_type = F.col("payroll_type").isin(*PAYROLL_TYPES)
    deduplicated_df = deduplicate_by_key(
        feed.where(is_known_type & F.isnotnull(EARNING_ID)), EARNING_ID
    )
    with materialize_temporarily(
        _with_merge_effect(
            deduplicated_df,
            find_existing_rows(feed, earnings.read_with_files()),
            target_df.columns,
        )
    ) as classified_df:
        effect = F.col("effect")
        reason = first_matching_label(
            {
                "null_id": F.isnull(EARNING_ID),
                "unknown_type": ~is_known_type,
                "disputed_id": F.col("disputed"),
            }
        )
        flagged_df = mark_present(
            feed,
            classified_df.where(effect == "disputed"),
            EARNING_ID,
            "disputed",
            isolate=True,
        )
        quarantine_rows(
            quarantine,
            flagged_df.select(*feed.columns, reason.alias("reason")).where(
                F.isnotnull("reason")
            ),
        )

        count_exprs = [
            F.count_if(effect == name).alias(name)
            for name in ("inserted", "updated", "unchanged")
        ]
        counts = classified_df.agg(*count_exprs).first().asDict()
        if changed_count := counts["inserted"] + counts["updated"]:
            upserts_df = classified_df.where(effect.isin("inserted", "updated")).select(
                *target_df.columns
            )
            replace_ids(
                earnings,
                classified_df.where(effect == "updated"),
                upserts_df,
                rows_affected=changed_count,
                **counts,
            )
    log.info(
        "merge: %(inserted)d ids inserted, %(updated)d updated, %(unchanged)d unchanged",
        counts,
    )
    return counts


def merge_feed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the production extract into a sandbox copy of earnings and return the table."""
    sandbox = create_sandbox(spark, data_dir, "earnings")
    earnings = sandbox.table("earnings")
    feed = Extracts.in_folder(spark, data_dir).fetch_checked(
        PRODUCTION, earnings.current().schema
    )
    merge_corrections(feed, earnings, sandbox.table("merge_quarantine"))
    return earnings.read()


def _with_merge_effect(
    source_df: DataFrame, target_df: DataFrame, columns: list[str]
) -> DataFrame:
    """Add each source row's merge outcome (``effect``) and the ``files`` containing target rows with the same id."""
    row_struct = F.struct(*columns)
    existing_df = target_df.groupBy(EARNING_ID).agg(
        F.min(row_struct).alias("stored_row"),
        F.count("*").alias("stored_rows"),
        F.collect_set("file_path").alias("files"),
    )
    effect = first_matching_label(
        {
            "disputed": F.col("disputed"),
            "inserted": F.isnull("stored_rows"),
            "unchanged": (F.col("stored_rows") == 1)
            & (F.col("stored_row") == row_struct),
        },
        otherwise="updated",
    )
    return lookup_join(source_df, existing_df, EARNING_ID).select(
        *columns, effect.alias("effect"), "files"
    )
