"""Load payroll from semicolon-delimited text exports, provided as rows of ``file_id, line_no, value``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paywheel.functions.rules import first_matching_label
from paywheel.functions.text import is_full_match, null_if_empty
from paywheel.operators.joins import lookup_join, mark_present
from paywheel.plans.imports.load import flag_known_ids
from paywheel.plans.quarantine import quarantine_rows
from paywheel.schemas import EARNINGS, EARNINGS_COLUMNS, PAYROLL_TYPES
from paywheel.storage.scratch import materialize, materialize_temporarily
from paywheel.storage.table import Table
from paywheel.storage.warehouse import read_table, create_sandbox

SEPARATOR = ";"
HEADER = SEPARATOR.join(EARNINGS_COLUMNS)

# Field validation patterns. Each matches only values that can be cast to the column's type.
ID_FORMAT = "[0-9]{1,18}"
PERIOD_FORMAT = "(19|[2-9][0-9])[0-9]{2}-(0[1-9]|1[0-2])-01"
AMOUNT_FORMAT = r"(-?[0-9]{1,16}(\.[0-9]{1,2})?)?"

_LINE_KEYS = ["file_id", "line_no"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty data line into typed columns, or record its first validation error in ``fault``."""
    valid_headers = lines.where((F.col("line_no") == 1) & (F.lower("value") == HEADER))
    data_lines = lines.where("line_no > 1 AND value <> ''")
    fields = {
        name: F.get("fields", index) for index, name in enumerate(EARNINGS_COLUMNS)
    }
    parse_error = first_matching_label(
        {
            "blocked": ~F.col("header_ok"),
            "field_count": F.size("fields") != len(fields),
            "bad_id": ~is_full_match(fields["earning_id"], ID_FORMAT),
            "bad_period": ~is_full_match(fields["period"], PERIOD_FORMAT),
            "bad_type": ~fields["payroll_type"].isin(*map(str, PAYROLL_TYPES)),
            "bad_amount": ~is_full_match(fields["amount"], AMOUNT_FORMAT),
            "no_entity": fields["entity_code"] == "",
        }
    )
    typed_cols = [
        F.when(F.isnull("fault"), null_if_empty(fields[column.name]))
        .try_cast(column.dataType)
        .alias(column.name)
        for column in EARNINGS
    ]
    return (
        mark_present(data_lines, valid_headers, "file_id", "header_ok", isolate=True)
        .withColumn("fields", _split_fields())
        .withColumn("fault", parse_error)
        .select(*_LINE_KEYS, "value", "fault", *typed_cols)
    )


def load_text_exports(
    lines: DataFrame, earnings: Table, quarantine: Table
) -> DataFrame:
    """Append valid lines with new ids to ``earnings``, quarantine invalid lines, and return each line's outcome."""
    parsed = materialize(parse_lines(lines))
    outcome = F.coalesce(
        "fault", first_matching_label({"known": F.col("known")}, otherwise="loaded")
    )
    outcomes = flag_known_ids(parsed, earnings.read()).select(
        *_LINE_KEYS, outcome.alias("outcome"), *EARNINGS_COLUMNS
    )
    quarantine_rows(
        quarantine,
        parsed.where(F.isnotnull("fault")).selectExpr(
            *_LINE_KEYS, "value", "fault AS outcome"
        ),
    )
    earnings.append(outcomes.where("outcome = 'loaded'").select(*EARNINGS_COLUMNS))
    return outcomes


def map_fields_by_header(lines: DataFrame) -> DataFrame:
    """Map each line's fields to string columns using its file's header, setting ``fault`` if mapping fails."""

    def get_unique_index(name: str) -> Column:
        is_unique = F.size("names") - F.size(F.array_remove("names", name)) == 1
        return F.when(is_unique, F.array_position("names", name) - 1).cast("int")

    headers = (
        lines.where("line_no = 1")
        .withColumn(
            "names", F.transform(_split_fields(), lambda name: F.lower(F.trim(name)))
        )
        .select(
            "file_id",
            F.size("names").alias("width"),
            F.array(*map(get_unique_index, EARNINGS_COLUMNS)).alias("indexes"),
            (F.array_join("names", SEPARATOR) != HEADER).alias("realigned"),
        )
    )
    is_mappable = F.array_size(F.array_compact("indexes")).eqNullSafe(
        len(EARNINGS_COLUMNS)
    )
    parse_error = first_matching_label(
        {
            "unusable_file": ~is_mappable,
            "field_count": F.size("fields") != F.col("width"),
        }
    )
    mapped_cols = [
        null_if_empty(F.get("fields", F.get("indexes", i))).alias(name)
        for i, name in enumerate(EARNINGS_COLUMNS)
    ]
    return (
        lookup_join(lines, headers, "file_id", isolate=True)
        .withColumn("fields", _split_fields())
        .select(
            *_LINE_KEYS, *mapped_cols, "realigned", "value", parse_error.alias("fault")
        )
    )


def stage_mapped_lines(lines: DataFrame, staging: Table, quarantine: Table) -> None:
    """Overwrite ``staging`` with the data lines that can be mapped by header, and quarantine unmappable lines."""
    with materialize_temporarily(map_fields_by_header(lines)) as mapped:
        quarantine_rows(
            quarantine,
            mapped.where(F.isnotnull("fault")).selectExpr(
                *_LINE_KEYS, "value", "fault AS outcome"
            ),
        )
        staging.replace(
            mapped.where("line_no > 1 AND fault IS NULL").drop("value", "fault")
        )


def import_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending text exports into a copy of earnings, and return each line's outcome."""
    sandbox = create_sandbox(spark, data_dir, "earnings")
    lines = read_table(spark, data_dir, "extract_lines")
    return load_text_exports(
        lines, sandbox.table("earnings"), sandbox.table("line_quarantine")
    )


def align_drifted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realign text exports with reordered or added columns by mapping their fields by header name."""
    sandbox = create_sandbox(spark, data_dir)
    staging = sandbox.table("aligned_lines")
    stage_mapped_lines(
        read_table(spark, data_dir, "extract_lines"),
        staging,
        sandbox.table("line_quarantine"),
    )
    return staging.read()


def _split_fields() -> Column:
    return F.split("value", SEPARATOR)
