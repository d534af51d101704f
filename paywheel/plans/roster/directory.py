"""Build a directory of each entity's current payroll contacts from roster text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywheel.operators.joins import lookup_join
from paywheel.plans.roster.contacts import parse_entity_lines, explode_contacts
from paywheel.session import override_settings
from paywheel.sources.text_files import read_numbered_lines
from paywheel.storage.table import Table

# Per-file overhead when packing files into partitions. Spark's 4 MB default creates a task for every few small files.
_FILE_OPEN_COST = "64k"


def read_rosters(spark: SparkSession, location: str) -> DataFrame:
    """Read a roster file, or all files under a directory, as ``roster_id, line_no, issued_on, value``.

    ``issued_on`` is the last YYYY-MM-DD date in the file path, falling back to the file's modification date.
    ``roster_id`` is parsed from ``roster_id=N`` in the path, falling back to a hash of the path.
    """
    id_from_path = F.regexp_extract("file", r".*roster_id=(-?\d+)", 1).try_cast(
        "bigint"
    )
    date_from_path = F.regexp_extract(
        "file", r".*(\d{4}-\d\d-\d\d)(?![\w-])", 1
    ).try_cast("date")
    return read_numbered_lines(spark, location).select(
        F.coalesce(id_from_path, "file_id").alias("roster_id"),
        "line_no",
        F.coalesce(date_from_path, F.to_date("changed_at")).alias("issued_on"),
        "value",
    )


def get_current_contacts(lines: DataFrame) -> DataFrame:
    """Return one row per entity and lowercased email from the latest roster version that lists the entity.

    The name and note come from the email's first occurrence in that version. ``first_listed`` is the earliest issue
    date on which the entity had that email. Entities whose latest lines contain no contacts are omitted.
    """
    entries = parse_entity_lines(lines).where("entity_code <> ''")
    issued_on_desc = -F.unix_date("issued_on")
    occurrence = F.struct(
        issued_on_desc,
        "roster_id",
        "line_no",
        "position",
        "contact_name",
        "note",
        "issued_on",
    )
    addresses = (
        explode_contacts(entries)
        .groupBy("entity_code", F.lower("email").alias("email"))
        .agg(
            F.min(occurrence).alias("latest"), F.min("issued_on").alias("first_listed")
        )
        .select(
            "entity_code",
            "email",
            "latest.contact_name",
            "latest.note",
            "latest.issued_on",
            "first_listed",
        )
    )
    latest_versions = entries.groupBy("entity_code").agg(
        F.max("issued_on").alias("issued_on")
    )
    return lookup_join(
        addresses, latest_versions, ["entity_code", "issued_on"], "inner"
    )


def publish_directory(roster_location: str, directory: Table) -> DataFrame:
    """Overwrite ``directory`` with the current contacts from the files at ``roster_location`` and return the result."""
    with override_settings(directory.spark, _small_file_settings(directory.spark)):
        return directory.read(
            directory.replace(
                get_current_contacts(read_rosters(directory.spark, roster_location))
            )
        )


def _small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for many small files: cap the listing tasks and pack files up to the session's partition size."""
    listing_parallelism = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return {
        "spark.sql.files.openCostInBytes": _FILE_OPEN_COST,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
    }
