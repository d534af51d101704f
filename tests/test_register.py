import random
from datetime import date
from itertools import combinations

from paywheel.plans.register.careers import aggregate_pay_by_career
from paywheel.plans.register.identity import (
    resolve_first_registrations,
    resolve_identities,
    find_unlinked_name_matches,
)
from paywheel.plans.register.terminations import apply_separations, clear_active_flag
from tests.support import NOVEMBER, OCTOBER, Employee, Payment, as_multiset, make_df

OLD = date(2019, 6, 30)
EARLY = date(2024, 12, 5)
LATE = date(2024, 12, 31)


def test_apply_separations_only_sets_updates_or_clears_termination_dates(
    spark, table_with
):
    # Registration -> (active flag, stored date, dates in the status view, expected date).
    cases = {
        "set": (1, None, [EARLY], EARLY),
        "erased": (1, OLD, [None], None),
        "confirmed": (1, EARLY, [EARLY], EARLY),
        "moved back": (1, LATE, [OLD], OLD),
        "several": (1, None, [EARLY, LATE, None], LATE),
        "not in the view": (1, OLD, [], OLD),
        "inactive": (0, None, [EARLY], None),
        "no flag": (None, None, [EARLY], None),
        None: (1, OLD, [EARLY], OLD),
    }
    initial_rows = [
        Employee(i, key, "Ana Exemplo", *case[:2])
        for i, (key, case) in enumerate(cases.items())
    ]
    status = make_df(
        spark,
        "employment_status",
        [(key, day, None) for key, case in cases.items() for day in case[2]],
    )
    employee_table = table_with("employees", initial_rows)
    expected = [
        row._replace(termination_date=cases[row.registration][3])
        for row in initial_rows
    ]
    for _ in range(2):
        assert apply_separations(employee_table, status).rows_affected == 5
        assert as_multiset(employee_table.read()) == as_multiset(expected)


def test_deactivation_includes_cutoff_date_and_is_idempotent(table_with):
    unchanged_rows = [
        Employee(2, termination_date=LATE),
        Employee(3),
        Employee(4, active=None, termination_date=OLD),
    ]
    employee_table = table_with(
        "employees", [Employee(1, termination_date=EARLY), *unchanged_rows]
    )
    assert [
        clear_active_flag(employee_table, EARLY).rows_affected for _ in range(2)
    ] == [1, 0]
    assert as_multiset(employee_table.read()) == as_multiset(
        [Employee(1, active=0, termination_date=EARLY), *unchanged_rows]
    )


def test_registration_chain_uses_smallest_known_predecessor_and_detects_cycles(spark):
    links = [
        ("a", "a"),
        ("b", "a"),
        ("c", "b"),
        ("c", "0 unknown"),
        ("c", "x"),
        ("x", "y"),
        ("y", "x"),
        ("z", "y"),
    ]
    rows = [
        Employee(i, registration, previous_registration=previous)
        for i, (registration, previous) in enumerate(links)
    ]
    assert as_multiset(
        resolve_first_registrations(make_df(spark, "employees", rows))
    ) == as_multiset(
        [(registration, "a", depth, False) for depth, registration in enumerate("abc")]
        + [(registration, None, None, True) for registration in "xyz"]
    )


def test_unknown_previous_registration_does_not_link_records(spark):
    rows = [
        Employee(1, "a", previous_registration="gone"),
        Employee(2, "b", previous_registration="gone", person_code="P"),
        Employee(3, "c", person_code="P", entity_code="STATE"),
        Employee(4, None, previous_registration="c"),
        Employee(5, "P"),
    ]
    expected = [(1, 1, 1, 1), (2, 2, 3, 2), (3, 2, 3, 2), (4, 2, 3, 2), (5, 5, 1, 1)]
    assert as_multiset(
        resolve_identities(make_df(spark, "employees", rows))
    ) == as_multiset(expected)


def test_name_matching_skips_pairs_sharing_hot_person_code(spark):
    linked_records = [
        Employee(i, str(i), "Zé Cópia", person_code="P") for i in range(1, 30_001)
    ]
    pairs = find_unlinked_name_matches(
        make_df(spark, "employees", [Employee(0, "x", "ZE COPIAS"), *linked_records])
    )
    assert as_multiset(pairs) == as_multiset(
        [(0, record.employee_id, "CITY", 1) for record in linked_records]
    )


def test_name_matching_skips_pairs_sharing_hot_registration(spark):
    linked_records = [
        Employee(i, "POOL", "Zé Cópia", person_code=str(i)) for i in range(1, 100_001)
    ]
    pairs = find_unlinked_name_matches(
        make_df(
            spark,
            "employees",
            [Employee(0, "x", "ZE COPIA", person_code="1"), *linked_records],
        )
    )
    assert as_multiset(pairs) == as_multiset(
        [(0, record.employee_id, "CITY", 0) for record in linked_records[1:]]
    )


def test_name_matching_equals_brute_force_for_mixed_shared_identifiers(spark):
    def shares_identifier(a, b):
        return any(
            left_id and left_id == right_id
            for left_id, right_id in zip((a[1], a.person_code), (b[1], b.person_code))
        )

    choice = random.Random(0).choice
    identifiers = [None, "1", "1", "1", "2", "3", "4"]
    rows = [
        Employee(
            i,
            choice(identifiers),
            choice(["Ana", "Ane"]),
            person_code=choice(identifiers),
        )
        for i in range(80)
    ]
    expected = [
        (a[0], b[0], "CITY", int(a.name != b.name))
        for a, b in combinations(rows, 2)
        if not shares_identifier(a, b)
    ]
    assert as_multiset(
        find_unlinked_name_matches(make_df(spark, "employees", rows))
    ) == as_multiset(expected)


def test_career_pay_is_aggregated_across_registrations(spark):
    links = {
        "first": None,
        "second": "first",
        "unpaid": None,
        "loop 1": "loop 2",
        "loop 2": "loop 1",
    }
    employees = [
        Employee(i, registration, previous_registration=previous)
        for i, (registration, previous) in enumerate(links.items())
    ]
    earnings = [
        Payment(1, "first", OCTOBER),
        Payment(2, "second", amount=50),
        Payment(3, "loop 1"),
        Payment(4, "none"),
    ]
    assert as_multiset(
        aggregate_pay_by_career(
            make_df(spark, "earnings", earnings), make_df(spark, "employees", employees)
        )
    ) == as_multiset(
        [
            ("first", 2, OCTOBER, NOVEMBER, 150),
            ("unpaid", 1, None, None, 0),
            ("loop 1", 1, NOVEMBER, NOVEMBER, 100),
            ("loop 2", 1, None, None, 0),
        ]
    )
