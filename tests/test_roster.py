"""Tests for the roster jobs using hand-written lines. All names and email addresses are fictional."""

import re
import time
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st

from paywheel import jobs
from paywheel.plans.roster.contacts import (
    CONTACT_PATTERN,
    detect_address_changes,
    find_overdue_entities,
    parse_contacts,
)
from paywheel.plans.roster.directory import get_current_contacts, publish_directory
from paywheel.plans.roster.problems import find_invalid_lines
from paywheel.session import override_settings
from tests.support import (
    DECEMBER,
    OCTOBER,
    Employee,
    Payment,
    as_multiset,
    make_df,
    track_tasks_per_stage,
)

SPRING = date(2024, 3, 1)
AUTUMN = date(2024, 9, 1)

# Unoptimized reference regex for the contact grammar.
REFERENCE_CONTACT_PATTERN = r"(?:\s+e\s+|\s*\|\s*|^)(?:\(([^)]*)\))?\s*([^()|@]+?)\s+-\s+\(?([^\s()|]+@[^\s()|]+)\)?"


def make_roster_lines(spark, *editions):
    """Build a roster_lines DataFrame from one (date, lines) pair per edition."""
    rows = [
        (roster_id, line_no, roster_date, line)
        for roster_id, (roster_date, lines) in enumerate(editions)
        for line_no, line in enumerate(lines, 1)
    ]
    return make_df(spark, "roster_lines", rows)


@settings(max_examples=2000, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [
                " ",
                "  ",
                "\t",
                " e ",
                "e",
                "|",
                "(",
                ")",
                "-",
                " - ",
                "@",
                "A",
                " - a@b",
                "(n)",
            ]
        )
    )
)
def test_contact_pattern_is_equivalent_to_reference_pattern(tokens):
    def find_matches(pattern):
        return [
            (match.span(), match.groups())
            for match in re.finditer(pattern, "".join(tokens))
        ]

    assert find_matches(CONTACT_PATTERN) == find_matches(REFERENCE_CONTACT_PATTERN)


def test_parses_contacts_with_notes_and_positions(spark):
    lines = [
        "Title",
        " CITY \tAna - (A@x) e Sá e Lima - b@x | (temp) Bo - (c@x)",
        "\t() Di - d@x",
        "TOWN\tnobody",
    ]
    assert as_multiset(
        parse_contacts(make_roster_lines(spark, (SPRING, lines)))
    ) == as_multiset(
        [
            (0, 2, 1, "CITY", "Ana", "A@x", None),
            (0, 2, 2, "CITY", "Sá e Lima", "b@x", None),
            (0, 2, 3, "CITY", "Bo", "c@x", "temp"),
            (0, 3, 1, "", "Di", "d@x", None),
        ]
    )


def test_parses_long_whitespace_runs_quickly_without_truncation(spark):
    padding = " " * 50_000
    start_time = time.monotonic()
    lines = [
        f"A\t{padding}",
        f"B\t{padding}x{padding}",
        f"C\t{padding}Ana{padding}-{padding}a@x{padding}e{padding}Bo - b@x",
    ]
    assert as_multiset(
        parse_contacts(make_roster_lines(spark, (SPRING, lines))).select("contact_name")
    ) == as_multiset([("Ana",), ("Bo",)])
    assert time.monotonic() - start_time < 20


def test_invalid_lines_are_labeled_by_problem_type(spark):
    problems_by_line = {
        "A\tAna - (a@x) e Bo - (b@x) ": None,
        "A title": None,
        "B\tAna - (a@x) e Bo - (b.x)": "unread_text",
        "C\tAna – (a@x)": "unread_address,unread_text",
        "D\t": "no_address",
        "E Ana - (a@x)": "no_tab",
        "\tAna - (a@x)": "no_code",
        "Z\tAna - (a@x)": "unknown_body",
        "F\tAna - (a@x)": "listed_twice",
        "F\tBo - (b@x)": "listed_twice",
    }
    employees_df = make_df(
        spark,
        "employees",
        [
            Employee(employee_id, entity_code=code)
            for employee_id, code in enumerate("ABCDEF")
        ],
    )
    invalid_df = find_invalid_lines(
        make_roster_lines(spark, (SPRING, problems_by_line)), employees_df
    ).select("value", "problems")
    assert dict(invalid_df.collect()) == {
        line: problems for line, problems in problems_by_line.items() if problems
    }


def test_detects_malformed_addresses_alongside_valid_ones_in_sample_data(
    spark, large_dir
):
    flagged_lines = as_multiset(
        jobs.roster_line_problems(spark, large_dir).select("roster_id", "line_no")
    )
    assert {(221, 6), (65, 6), (193, 9), (310, 2)} <= flagged_lines.keys()


def test_address_changes_are_relative_to_previous_edition_per_entity(spark):
    lines_df = make_roster_lines(
        spark,
        (SPRING, ["CITY\ta@x b@x", "TOWN\tt@x", "GONE\tg@x"]),
        (AUTUMN, ["CITY\tB@x c@x", "TOWN\t"]),
    )
    initial_addresses = [
        ("CITY", "a@x"),
        ("CITY", "b@x"),
        ("TOWN", "t@x"),
        ("GONE", "g@x"),
    ]
    later_changes = [
        ("CITY", AUTUMN, "a@x", "removed"),
        ("CITY", AUTUMN, "c@x", "added"),
        ("TOWN", AUTUMN, "t@x", "removed"),
    ]
    assert as_multiset(detect_address_changes(lines_df)) == as_multiset(
        [
            (entity_code, SPRING, email, "added")
            for entity_code, email in initial_addresses
        ]
        + later_changes
    )


def test_overdue_entities_include_addresses_from_latest_roster_line(spark):
    earnings = [
        Payment(1),
        Payment(2, period=OCTOBER, entity_code="LATE"),
        Payment(3, "A", OCTOBER, 1, 5, "NEW"),
    ]
    feed = [
        Payment(4, period=DECEMBER),
        Payment(5, entity_code="LATE"),
        Payment(6, "A", DECEMBER, 2, 5, "NEW"),
    ]
    lines_df = make_roster_lines(
        spark,
        (AUTUMN, ["LATE\tfirst@x", "LATE\tZ@x a@x z@x"]),
        (SPRING, ["LATE\told@x"]),
    )
    overdue_df = find_overdue_entities(
        make_df(spark, "earnings", earnings), make_df(spark, "earnings", feed), lines_df
    )
    assert as_multiset(overdue_df) == as_multiset(
        [("LATE", DECEMBER, OCTOBER, "a@x,z@x"), ("NEW", DECEMBER, None, None)]
    )


def test_directory_keeps_first_occurrence_in_latest_edition_per_entity(spark):
    spring_lines = ["CITY\tOld - a@x e Left - l@x", "TOWN\tTia - t@x", "MUTE\tMo - m@x"]
    autumn_lines = [
        "CITY\t(chief) Ana - A@x | Again - a@x",
        "CITY\tBo - b@x e Third - a@x",
        "MUTE\tnobody",
        "\tNo - n@x",
    ]
    assert as_multiset(
        get_current_contacts(
            make_roster_lines(spark, (SPRING, spring_lines), (AUTUMN, autumn_lines))
        )
    ) == as_multiset(
        [
            ("CITY", "a@x", "Ana", "chief", AUTUMN, SPRING),
            ("CITY", "b@x", "Bo", None, AUTUMN, AUTUMN),
            ("TOWN", "t@x", "Tia", None, SPRING, SPRING),
        ]
    )


def test_small_roster_files_are_packed_into_few_tasks(spark, tmp_path, warehouse):
    templates = [
        "",
        "\n",
        "Title\r\n\tNo - n@x",
        "{body}\tZoé - z@x\n{body}\tAna - Z@x\n{body}\tAna - Z@x\n",
    ] * 100
    for roster_id, template in enumerate(templates):
        partition_dir = tmp_path / "rosters" / f"roster_id={roster_id}"
        partition_dir.mkdir(parents=True)
        (partition_dir / f"{SPRING}.txt").write_bytes(
            template.format(body=f"TOWN{roster_id}").encode()
        )
    with override_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "8m"}
    ), track_tasks_per_stage(spark) as task_counts:
        conf_before = spark.conf.getAll
        published_df = publish_directory(
            str(tmp_path / "rosters"), warehouse.table("directory")
        )
        assert spark.conf.getAll == conf_before
    assert as_multiset(published_df) == as_multiset(
        [
            (f"TOWN{roster_id}", "z@x", "Zoé", None, SPRING, SPRING)
            for roster_id in range(3, 400, 4)
        ]
    )
    assert max(task_counts) <= 2 * max(spark.sparkContext.defaultParallelism, 8)
