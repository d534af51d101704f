"""Identity resolution: link register records that belong to the same career or person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywheel.functions.text import normalise_name
from paywheel.operators.graphs import connected_components, find_roots
from paywheel.operators.joins import inner_equi_join, lookup_join, semi_join
from paywheel.operators.relational import union_all
from paywheel.operators.similarity import find_one_edit_pairs
from paywheel.storage.scratch import materialize
from paywheel.storage.warehouse import read_table

_NAME_KEY = ["entity_code", "text"]
_IDENTIFIER_COLUMNS = ["registration", "person_code"]


def resolve_first_registrations(employees: DataFrame) -> DataFrame:
    """For each registration, the first one of its chain of contracts and the number of links back to it.

    Where its rows name several previous registrations, the smallest known one counts. A chain that runs into a loop
    has no first registration and is marked ``looped``.
    """
    references = employees.where("previous_registration <> registration").selectExpr(
        "registration AS node", "previous_registration AS registration"
    )
    valid_references = semi_join(references, employees, "registration", isolate=True)
    edges = valid_references.groupBy("node").agg(F.min("registration").alias("parent"))
    roots = find_roots(edges).selectExpr(
        "node AS registration", "root", "depth", "root IS NULL AS looped"
    )
    registrations = (
        employees.where(F.isnotnull("registration")).select("registration").distinct()
    )
    return registrations.join(roots, "registration", "left").selectExpr(
        "registration",
        "if(looped IS NULL, registration, root) AS first_registration",
        "if(looped IS NULL, 0, int(depth)) AS depth",
        "coalesce(looped, false) AS looped",
    )


def resolve_identities(employees: DataFrame) -> DataFrame:
    """For each record, its person: the records connected to it by registration, person code or previous registration.

    Records that share a value are each linked to the first of them, which connects them without listing their pairs.
    """

    def build_edges(from_column: str, to_column: str) -> DataFrame:
        min_ids = employees.groupBy(F.col(to_column).alias("value")).agg(
            F.min("employee_id").alias("b")
        )
        records = employees.where(F.isnotnull(from_column)).selectExpr(
            "employee_id AS a", f"{from_column} AS value"
        )
        return lookup_join(records, min_ids, "value", "inner", isolate=True).select(
            "a", "b"
        )

    edges = union_all(
        [
            build_edges("registration", "registration"),
            build_edges("person_code", "person_code"),
            build_edges("previous_registration", "registration"),
        ]
    )
    components = connected_components(edges).withColumnRenamed("node", "employee_id")
    members = materialize(
        employees.join(components, "employee_id", "left").selectExpr(
            "employee_id",
            "coalesce(component, employee_id) AS person_id",
            "entity_code",
        )
    )
    cluster_sizes = members.groupBy("person_id").agg(
        F.count("*").alias("n_records"),
        F.count_distinct("entity_code").alias("n_bodies"),
    )
    return lookup_join(
        members.drop("entity_code"), cluster_sizes, "person_id", isolate=True
    )


def find_unlinked_name_matches(employees: DataFrame) -> DataFrame:
    """Find record pairs in the same entity with no shared identifier and normalised names within edit distance 1.

    Each distinct name is matched once. Records are deduplicated into profiles (name plus identifiers), the profiles of
    each name are grouped by a shared identifier (``bundle``), and pairs are generated only across groups. The cost
    therefore scales with the output size, regardless of how many records share a registration or person code.
    """
    # Replace null identifiers with the record's own id so that they never match another record.
    fallback_id = F.col("employee_id").cast("string")
    identifiers = [
        F.coalesce(F.concat(F.lit(f"{name} "), name), fallback_id).alias(name)
        for name in _IDENTIFIER_COLUMNS
    ]
    normalised_name = normalise_name(F.col("name")).alias("text")
    records = materialize(
        employees.select(
            "entity_code",
            normalised_name,
            *identifiers,
            F.col("employee_id").alias("id"),
        )
    )
    records = records.where("text <> ''")

    shared_names = records.groupBy(*_NAME_KEY).count().where("count > 1")
    exact_pairs = shared_names.selectExpr(
        "entity_code", "text AS left_text", "text AS right_text", "0 AS distance"
    )
    name_pairs = materialize(
        exact_pairs.unionByName(
            find_one_edit_pairs(records, *_NAME_KEY).withColumn("distance", F.lit(1))
        )
    )
    matched_names = name_pairs.select(
        "entity_code", F.explode(F.array("left_text", "right_text")).alias("text")
    )
    profiles = materialize(
        _with_bundle_key(
            semi_join(records, matched_names, _NAME_KEY, isolate=True)
            .drop("id")
            .distinct()
        )
    )

    def join_side(
        pairs: DataFrame,
        side: str,
        df: DataFrame,
        on: list[str],
        condition: str = "true",
    ) -> DataFrame:
        df = df.toDF("entity_code", *(f"{side}_{column}" for column in df.columns[1:]))
        join_keys = ["entity_code", *(f"{side}_{column}" for column in ("text", *on))]
        return materialize(inner_equi_join(pairs, df, join_keys, F.expr(condition)))

    bundles_differ = (
        "if(distance = 0, left_bundle < right_bundle, left_bundle <> right_bundle)"
    )
    identifiers_differ = " AND ".join(
        f"left_{name} <> right_{name}" for name in _IDENTIFIER_COLUMNS
    )
    pairs = join_side(name_pairs, "left", profiles, [])
    pairs = join_side(
        pairs,
        "right",
        profiles.select(*_NAME_KEY, "bundle").distinct(),
        [],
        bundles_differ,
    )
    pairs = join_side(pairs, "right", profiles, ["bundle"], identifiers_differ)
    pairs = join_side(
        join_side(pairs, "left", records, _IDENTIFIER_COLUMNS),
        "right",
        records,
        _IDENTIFIER_COLUMNS,
    )
    ordered = pairs.selectExpr(
        "least(left_id, right_id)",
        "greatest(left_id, right_id)",
        "entity_code",
        "distance",
    )
    return ordered.toDF("left_id", "right_id", "entity_code", "distance")


def registration_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each rehired employee's previous registrations back to the first."""
    return resolve_first_registrations(read_table(spark, data_dir, "employees"))


def person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster register records by person, across entities and contracts."""
    return resolve_identities(read_table(spark, data_dir, "employees"))


def duplicate_employee_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential duplicate employees entered under different identifiers within the same entity."""
    return find_unlinked_name_matches(read_table(spark, data_dir, "employees"))


def _with_bundle_key(profiles: DataFrame) -> DataFrame:
    """Add the ``bundle`` grouping key: the profile's most frequent identifier among profiles with the same name.

    If two profiles share an identifier but fall in different groups, one is grouped by an identifier at least as
    frequent, whose other profiles yield enough true matches to amortise the false candidate pairs.
    """
    with_counts = profiles
    for name in _IDENTIFIER_COLUMNS:
        identifier_counts = profiles.groupBy(*_NAME_KEY, name).agg(
            F.count("*").alias(f"n_{name}")
        )
        with_counts = lookup_join(with_counts, identifier_counts, [*_NAME_KEY, name])
    most_frequent = F.greatest(
        *(
            F.struct(F.col(f"n_{name}").alias("n"), F.col(name).alias("value"))
            for name in _IDENTIFIER_COLUMNS
        )
    )
    return with_counts.select(*profiles.columns, most_frequent["value"].alias("bundle"))
