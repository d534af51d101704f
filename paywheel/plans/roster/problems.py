"""Flag roster lines for manual review, since the parser silently skips malformed input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywheel.functions.rules import concat_matching_labels
from paywheel.operators.joins import mark_present
from paywheel.operators.relational import union_all
from paywheel.plans.roster.contacts import (
    ADDRESS_PATTERN,
    CONTACT_PATTERN,
    parse_entity_lines,
)
from paywheel.storage.warehouse import read_tables


def find_invalid_lines(lines: DataFrame, employees: DataFrame) -> DataFrame:
    """Return lines whose contacts would be dropped or misattributed, with a comma-separated list of ``problems``."""
    entries = parse_entity_lines(lines)
    entry_keys = ["roster_id", "entity_code"]
    flagged = mark_present(
        entries,
        entries.groupBy(*entry_keys).count().where("count > 1"),
        entry_keys,
        "repeated",
    )
    flagged = mark_present(flagged, employees, "entity_code", "has_staff")
    has_code = F.col("entity_code") != ""
    contact_count, address_count = (
        F.regexp_count("contacts", F.lit(pattern))
        for pattern in (CONTACT_PATTERN, ADDRESS_PATTERN)
    )
    problems = concat_matching_labels(
        {
            "no_code": ~has_code,
            "unknown_body": has_code & ~F.col("has_staff"),
            "listed_twice": has_code & F.col("repeated"),
            "no_address": address_count == 0,
            "unread_address": contact_count < address_count,
            # A malformed address matches neither pattern, so it can only be detected as leftover text.
            "unread_text": F.regexp_replace("contacts", CONTACT_PATTERN, "").rlike(
                r"[^\s|]"
            ),
        }
    )
    missing_tab_lines = lines.where(
        ~F.col("value").contains("\t") & F.col("value").rlike(ADDRESS_PATTERN)
    )
    return (
        union_all(
            [
                flagged.withColumn("problems", problems),
                missing_tab_lines.withColumn("problems", F.lit("no_tab")),
            ]
        )
        .where("problems <> ''")
        .select("roster_id", "line_no", "issued_on", "entity_code", "problems", "value")
    )


def roster_line_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """List roster lines whose contacts are dropped or assigned to an unknown entity."""
    return find_invalid_lines(
        *read_tables(spark, data_dir, "roster_lines", "employees")
    )
