"""Generate test tables from small value pools to cover combinations of nulls, duplicates, ties and conflicts.

All names, addresses and messages are synthetic, and malformed values are intentional.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from paywheel.schemas import EARNINGS
from tests.support import Employee, Payment

REGISTRATIONS = [
    None,
    "",
    " ",
    "0",
    "000",
    "007",
    "7",
    "07 ",
    "0008",
    "8 ",
    "a",
    "A",
    *map(str, range(100, 114)),
]
ENTITY_CODES = ["CITY", "CITY", "city", "STATE", "FUND"]
PERIODS = [date(2023, month, 1) for month in (1, 8, 11, 12)] + [
    date(2024, month, 1) for month in (1, 2, 5, 10, 11)
]
AMOUNTS = [
    None,
    0,
    -50,
    100,
    100,
    100,
    100,
    301,
    33,
    Decimal("0.01"),
    Decimal("9999999999999999.99"),
]
DATES = [
    None,
    None,
    date(1900, 1, 1),
    date(2023, 8, 1),
    date(2024, 1, 31),
    date(2024, 12, 1),
    date(2024, 12, 31),
]
NAMES = [
    *(
        "José Lima",
        "JOSE  LIMA ",
        "Jose\u0301 Lima",
        "Jose Lim",
        "Josa Lima",
        "Joes Lima",
        "Jose Limaa",
    ),
    *(" ", "Ã", "b"),
]
STEPS = [
    *(
        "backup",
        "check_monthly",
        "check_supplementary",
        "import_monthly",
        "import_supplementary",
    ),
    *("check_thirteenth", "import_thirteenth", "sync_terminations", "Backup"),
]
MESSAGES = [
    *(
        None,
        "",
        "done",
        "(1 row affected)",
        "(2 rows affected)",
        "(1 linha afetada)",
        "(003 linhas afetadas)",
    ),
    *(
        "(2 Rows affected)",
        "(2  rows affected)",
        "(1 linhas afetada)",
        "(٣ rows affected)",
    ),
    *(
        "(1234567890123456789 rows affected)",
        "first\n(4 rows affected)\n(5 rows affected)",
    ),
]
CONTACTS = [
    *(
        "Ana - (ana@example.org)",
        "Ana - (ANA@example.org)",
        "Rui e Silva - rui@example.org",
        "Sem Endereço - ()",
    ),
    *(
        "(Férias e licença)Bia - (bia@example.org)",
        "()Caio - caio@example.org",
        "Dó – (do@example.org)",
        "a@b@c",
        "@x",
    ),
]
STAGING_COLUMNS = [(column.name, column.dataType.simpleString()) for column in EARNINGS]
EXPORT_FIELDS = {
    "earning_id": ["1", "5", "900", "901", "0902", "", "-1", "1" * 19, " 1", "١"],
    "registration": ["007", "", " 7 "],
    "period": [
        "2020-11-01",
        "1900-01-01",
        "9999-12-01",
        "1899-12-01",
        "2020-13-01",
        "2020-11-02",
    ],
    "payroll_type": ["0", "1", "2", "3", "00"],
    "amount": [
        "10",
        "-10.5",
        "",
        "9" * 16 + ".99",
        "9" * 17,
        "1,5",
        "1.",
        "1.234",
        "1\n",
    ],
    "entity_code": ["CITY", " ", "FUND", ""],
}


def generate_messy_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    earnings = _generate_payments(rng, 400, range(-70, 500), PERIODS)
    backup_rows = [
        _maybe_mutate_payment(rng, row)
        for row in earnings
        if row.earning_id is not None and row.earning_id < 440
    ]
    deleted_rows = [
        row
        for row in _generate_payments(rng, 40, range(-90, 440), PERIODS)
        if row.earning_id is not None
    ]
    feed = _generate_payments(
        rng, 130, range(480, 600), [*PERIODS[-2:], date(2024, 12, 1)]
    ) + rng.sample(earnings, 3)
    return {
        "earnings": [
            *earnings,
            Payment(2**62, period=date(2019, 3, 1), entity_code="QUIET"),
        ],
        "earnings_backup": rng.choices(backup_rows, k=len(backup_rows)) + deleted_rows,
        "payroll_feed": [
            row for row in feed if (row.entity_code, row.period.month) != ("FUND", 12)
        ],
        "payroll_feed_acceptance": [
            _maybe_mutate_payment(rng, row) for row in rng.choices(feed, k=150)
        ],
        "employees": _generate_employees(rng),
        "employment_status": [
            (
                rng.choice(REGISTRATIONS),
                rng.choice(DATES),
                rng.choice([None, *_generate_timestamps(5)]),
            )
            for _ in range(70)
        ],
        "staging_columns": [
            (name, index + 1, data_type)
            for index, (name, data_type) in enumerate(STAGING_COLUMNS)
        ][::-1],
        "extract_layouts": _generate_layouts(rng),
        "extract_lines": _generate_export_lines(rng),
        "roster_lines": _generate_roster_lines(rng),
        "run_log": _generate_run_log(rng),
    }


def _generate_timestamps(count: int) -> list[datetime]:
    return [
        datetime(2024, 3, 10, 1) + timedelta(minutes=15 * step) for step in range(count)
    ]


def _generate_payments(
    rng: random.Random, count: int, ids: range, periods: list[date]
) -> list[Payment]:
    pools = (
        [None] * (len(ids) // 15) + list(ids),
        REGISTRATIONS,
        periods,
        [0, 0, 0, 0, 0, 1, 2, 9],
        AMOUNTS,
        ENTITY_CODES,
    )
    rows = [Payment(*map(rng.choice, pools)) for _ in range(count)]
    rekeyed_duplicates = [
        row._replace(earning_id=rng.choice(ids))
        for row in rng.choices(rows, k=count // 20)
    ]
    return rows + rekeyed_duplicates + rng.choices(rows, k=count // 10)


def _maybe_mutate_payment(rng: random.Random, row: Payment) -> Payment:
    field_name, values = rng.choice(
        [
            ("amount", AMOUNTS),
            ("registration", REGISTRATIONS),
            ("entity_code", ENTITY_CODES),
        ]
    )
    return (
        row._replace(**{field_name: rng.choice(values)}) if rng.random() < 0.15 else row
    )


def _generate_employees(rng: random.Random) -> list[Employee]:
    registrations = [
        *(value for value in REGISTRATIONS[:-3] if value not in ("7", "8 ", "0")),
        "x",
        "y",
        "z",
    ]
    pools = (
        *(
            registrations,
            NAMES,
            [1, 1, 1, 0, None, 2],
            DATES,
            ENTITY_CODES,
            DATES,
            [None, "clerk I", "nurse II"],
        ),
        *(
            [None, "permanent", "intern"],
            [None] * 12 + [f"P{n}" for n in range(20)],
            [None] * 20 + REGISTRATIONS,
        ),
    )
    return [
        Employee(employee_id, *map(rng.choice, pools))
        for employee_id in rng.sample(range(-20, 200), 45)
    ]


def _generate_layouts(rng: random.Random) -> list[tuple]:
    extra_columns = [
        (None, "int"),
        ("AMOUNT", "double"),
        ("amount ", "string"),
        ("Period", None),
        ("bonus", "int"),
        ("", ""),
    ]
    rows = []
    for extract_id in rng.sample(range(200), 60):
        layout = (
            [column for column in STAGING_COLUMNS if rng.random() < 0.93]
            if rng.random() < 0.95
            else []
        )
        for extra_column in rng.choices(extra_columns, k=rng.choice([0, 0, 1, 3])):
            layout.insert(rng.randint(0, len(layout)), extra_column)
        series_key = (
            rng.choice(ENTITY_CODES),
            rng.choice(["production", "acceptance"]),
            rng.choice([0, 2]),
        )
        rows.append(
            (extract_id, *series_key, rng.choice(_generate_timestamps(3)), layout)
        )
    return rows


def _generate_export_lines(rng: random.Random) -> list[tuple]:
    names = list(EXPORT_FIELDS)
    headers = [
        *(
            names,
            names,
            names,
            [name.upper() for name in names],
            [f" {name} " for name in names],
        ),
        *(["bonus", *names[::-1]], [*names, "amount"], names[:-1], [*names, ""], None),
    ]
    rows = []
    for file_id, header in enumerate(headers):
        rows += [(file_id, 1, ";".join(header))] if header else []
        pools = [
            EXPORT_FIELDS.get(name.strip().lower(), ["?"]) for name in header or names
        ]
        for line_no in range(2, 40):
            line = ";".join(
                rng.choice(pool if rng.random() < 0.3 else pool[:3]) for pool in pools
            )
            rows.append(
                (
                    file_id,
                    line_no,
                    rng.choice([line] * 9 + ["", f"{line};", "end of file"]),
                )
            )
    return rows


def _generate_roster_lines(rng: random.Random) -> list[tuple]:
    rows = []
    for roster_id in range(8):
        issued_on = date(2024, rng.randint(1, 5), 3)
        for line_no in range(1, 7):
            contacts = rng.choice([" e ", " | ", "|", "\t"]).join(
                rng.choices(CONTACTS, k=rng.randint(0, 3))
            )
            line = (
                rng.choice([*ENTITY_CODES, "", " FUND "])
                + rng.choice(["\t", "\t", "  \t", "\t\t", " "])
                + contacts
            )
            rows.append((roster_id, line_no, issued_on, line))
    return rows


def _generate_run_log(rng: random.Random) -> list[tuple]:
    runs = [
        (run_id, rng.choice(ENTITY_CODES), rng.choice(PERIODS)) for run_id in range(25)
    ]
    timestamps = [
        timestamp + timedelta(microseconds=offset)
        for timestamp in _generate_timestamps(12)
        for offset in (0, 0, 1)
    ]
    pools = (STEPS, timestamps, ["ok", "ok", "ok", "failed", "OK"], MESSAGES)
    rows = [
        (entry_id, *rng.choice(runs), *map(rng.choice, pools))
        for entry_id in rng.sample(range(999), 300)
    ]
    return rows + rng.choices(rows, k=40)
