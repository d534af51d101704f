"""Parse roster lines into tables. Each line has an entity code, a tab, and contacts such as ``Name - (email)``."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paywheel.functions.periods import latest_period
from paywheel.functions.rules import first_matching_label
from paywheel.functions.text import null_if_empty
from paywheel.operators.joins import anti_join, lookup_join
from paywheel.schemas import MONTHLY
from paywheel.storage.warehouse import read_table, read_tables, create_sandbox

# Whitespace is matched possessively to avoid catastrophic backtracking on long runs.
CONTACT_PATTERN = (
    r"(?<!\s)(?:(?:\s++e\s|\s*+\|)(?:\s*+(?=\())?|^)"  # contact delimiter: " e " (Portuguese for "and") or a pipe
    r"(?:\(([^)]*+)\))?"  # optional note in parentheses
    r"(?:\s*+|\s*(?=\s\s-))"  # whitespace, leaving one character as a placeholder if the name is missing
    r"([^()|@](?:[^()|@]*?(?<!\s))??)\s++-\s++"  # name, which may itself contain " e "
    r"\(?([^\s()|]+@[^\s()|]+)\)?"  # email address, with or without parentheses
)
_CONTACT_GROUPS = {"note": 1, "contact_name": 2, "email": 3}

# An email address is a whole token containing an @. Anchoring at the token start keeps the search linear.
ADDRESS_PATTERN = r"(?<![^\s()|])[^\s()|]+@[^\s()|]+"


def parse_entity_lines(lines: DataFrame) -> DataFrame:
    """Split each line on the first tab into ``entity_code`` and ``contacts``, dropping lines without a tab."""
    parts = F.split("value", "\t", 2)
    return lines.where(F.col("value").contains("\t")).withColumns(
        {"entity_code": F.trim(F.get(parts, 0)), "contacts": F.get(parts, 1)}
    )


def explode_contacts(entries: DataFrame) -> DataFrame:
    """Explode ``parse_entity_lines`` output into one row per contact, adding ``position, contact_name, email, note``."""
    matches = F.posexplode(
        F.regexp_extract_all("contacts", F.lit(CONTACT_PATTERN), 0)
    ).alias("position", "contact")
    fields = {
        name: F.regexp_extract("contact", CONTACT_PATTERN, group)
        for name, group in _CONTACT_GROUPS.items()
    }
    columns = {
        **fields,
        "note": null_if_empty(fields["note"]),
        "position": F.col("position") + 1,
    }
    return (
        entries.select("*", matches)
        .withColumns(columns)
        .drop("value", "contacts", "contact")
    )


def parse_contacts(lines: DataFrame) -> DataFrame:
    """Return one row per contact with its position in the roster, preserving case and accents."""
    contacts = explode_contacts(parse_entity_lines(lines))
    return contacts.select(
        "roster_id",
        "line_no",
        "position",
        "entity_code",
        "contact_name",
        "email",
        "note",
    )


def detect_address_changes(lines: DataFrame) -> DataFrame:
    """Return the email addresses added or removed between consecutive versions of each entity's roster entry."""
    version_keys = ["entity_code", "issued_on"]
    entries = parse_entity_lines(lines).where("entity_code <> ''")
    # An entity has at most one version per day, which bounds the window partition size.
    next_issued_on = F.lead("issued_on").over(
        Window.partitionBy("entity_code").orderBy("issued_on")
    )
    versions = (
        entries.select(*version_keys)
        .distinct()
        .withColumn("next_edition", next_issued_on)
    )
    emails = entries.select(
        *version_keys, F.explode(extract_addresses("contacts")).alias("email")
    )
    return (
        lookup_join(emails, versions, version_keys)
        .selectExpr(
            "entity_code",
            "email",
            "stack(2, issued_on, true, next_edition, false) AS (issued_on, listed_now)",
        )
        .where(F.isnotnull("issued_on"))
        .groupBy(*version_keys, "email")
        .agg(
            F.bool_or("listed_now").alias("now"),
            F.bool_or(~F.col("listed_now")).alias("before"),
        )
        .where("now <> before")
        .select(
            *version_keys,
            "email",
            first_matching_label({"added": F.col("now")}, otherwise="removed").alias(
                "change"
            )
        )
    )


def find_overdue_entities(
    earnings: DataFrame, feed: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return entities with no monthly payroll for the feed's latest period, with the emails on their latest roster line."""
    due_period = latest_period(feed)
    is_monthly = F.col("payroll_type") == MONTHLY
    entities = earnings.groupBy("entity_code").agg(
        F.max(F.when(is_monthly, F.col("period"))).alias("last_loaded")
    )
    overdue = anti_join(
        entities,
        feed.where(is_monthly & (F.col("period") == due_period)),
        "entity_code",
    )
    latest_contacts = F.max_by(
        "contacts", F.struct("issued_on", "roster_id", "line_no")
    ).alias("contacts")
    emails = null_if_empty(
        F.array_join(F.sort_array(extract_addresses("contacts")), ",")
    )
    return (
        lookup_join(
            overdue,
            parse_entity_lines(lines).groupBy("entity_code").agg(latest_contacts),
            "entity_code",
        )
        .select(
            "entity_code",
            due_period.alias("period"),
            "last_loaded",
            emails.alias("emails"),
        )
        .where(F.isnotnull("period"))
    )


def extract_addresses(column_name: str) -> Column:
    """Extract the distinct, lowercased email addresses from a string column."""
    matches = F.regexp_extract_all(column_name, F.lit(ADDRESS_PATTERN), 0)
    return F.array_distinct(F.transform(matches, lambda address: F.lower(address)))


def contact_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the roster as a table with one row per entity and payroll contact."""
    contacts = create_sandbox(spark, data_dir).table("contacts")
    return contacts.read(
        contacts.replace(parse_contacts(read_table(spark, data_dir, "roster_lines")))
    )


def roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the email addresses added or removed for each entity between roster versions."""
    return detect_address_changes(read_table(spark, data_dir, "roster_lines"))


def missing_payroll_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the entities missing this cycle's monthly payroll, with their contacts. No notices are sent."""
    notices = create_sandbox(spark, data_dir).table("payroll_notices")
    overdue = find_overdue_entities(
        *read_tables(spark, data_dir, "earnings", "payroll_feed", "roster_lines")
    )
    return notices.read(notices.replace(overdue))
