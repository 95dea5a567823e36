"""Synthetic tables covering the edge cases that the schemas allow.

Values are sampled from small pools, so ties, nulls and duplicates are common. The data is skewed, with a third
of the rows in one district, and timestamps cluster around month ends, deadlines and daylight saving transitions.
"""

from datetime import datetime, timedelta
from random import Random

from filedocket.rules import FEEDS

ONE_MICROSECOND = timedelta(microseconds=1)

DISTRICTS = [
    *[
        None,
        "",
        " ",
        "admin_a",
        "admin_a1",
        "admin_b",
        "42",
        "421",
        "north",
        "north2",
        "north07",
        "North",
        "north ",
    ],
    *["north2\n", "#south", 'we"st', "é", "é", "Ａ", "📄", "a,b", "out\\back"],
    *[f"small_{letter}" for letter in "abcdefghijklmnopqrstuvwxyz"],
]
FILE_TYPES = [
    *["student", "course_grade"] * 6,
    *["legacy_transcript"] * 4,
    None,
    "other",
    "Student",
    " course_grade ",
]
FILE_NAMES = [
    None,
    "",
    "a.csv",
    "b.csv",
    " a.csv ",
    'say "hi", ok',
    "line\nfeed",
    "tab\tcr\r\n",
    "None",
    "\\N",
    "📄" * 40,
]
FILE_SIZES = [None, -1, 0, 1, 2, 10, 10, 11, 1000, 1001, 2**31, 2**40]
BASE_TIMESTAMPS = [
    *[
        datetime(1969, 12, 31, 23, 45),
        datetime(2022, 1, 1),
        datetime(2022, 1, 31),
        datetime(2022, 8, 1),
    ],
    *[
        datetime(2023, 3, 12, 2, 30),
        datetime(2023, 10, 1),
        datetime(2023, 11, 5, 1, 30),
        datetime(2024, 1, 1),
    ],
    *[
        datetime(2024, 2, 29),
        datetime(2024, 3, 3, 2, 30),
        datetime(2024, 9, 1),
        datetime(2024, 11, 3, 1, 30),
    ],
]
TIME_OFFSETS = [
    offset + jitter
    for offset in (
        timedelta(0),
        timedelta(0),
        timedelta(minutes=30),
        timedelta(hours=1),
        timedelta(hours=168),
    )
    for jitter in (
        -ONE_MICROSECOND,
        timedelta(0),
        timedelta(0),
        timedelta(0),
        ONE_MICROSECOND,
        timedelta(milliseconds=120),
    )
]
EXPORT_FIELD_VALUES = {
    "text": [
        "",
        '""',
        "plain",
        " spaced ",
        '"a,b"',
        '"say ""hi"""',
        '""""',
        "back\\",
        '"back\\"',
        "📄",
        "#",
    ],
    "broken": ['"open', 'mid"dle', '"closed"not', ' "late"'],
    "time": [
        *[
            "",
            '""',
            "2023-03-12 02:30:00",
            '"2024-02-29 23:59:59.5"',
            "2023-01-01 00:00:00.123456",
        ],
        *[
            "0001-01-01 00:00:00",
            "9999-12-31 23:59:59.999999",
            "1582-10-10 00:00:00",
            "0000-01-01 00:00:00",
        ],
        *[
            "2023-02-29 00:00:00",
            "2023-01-01 24:00:00",
            "2023-01-01 00:00:60",
            "2023-01-01T00:00:00",
            "2023-01-01",
        ],
        *[
            "2023-01-01 00:00:00.",
            "2023-01-01 00:00:00.1234567",
            "2023-1-01 00:00:00",
            " 2023-01-01 00:00:00",
        ],
    ],
    "size": [
        "",
        "0",
        '"7"',
        "0" * 30 + "5",
        str(2**63 - 1),
        str(2**63),
        "-1",
        "+1",
        "1.0",
        "1e3",
        " 1",
        "١",
    ],
}


def generate_edge_case_tables(seed: int, n_rows: int = 500) -> dict[str, list[tuple]]:
    rng = Random(seed)
    keys = ["", "k1 ", "K1", "line\nkey", *[f"k{i}" for i in range(n_rows // 2)]]
    tables = {}
    for feed in FEEDS:
        tables[f"{feed}_listing"] = _with_duplicates(
            rng, [_random_listing_row(rng, keys) for _ in range(n_rows)]
        )
        for ledger in ("student", "grade"):
            ledger_keys = [*keys, *[None] * 10] if rng.random() < 0.4 else keys
            ledger_rows = [
                _random_ledger_row(rng, ledger_keys) for _ in range(n_rows // 6)
            ]
            tables[f"{feed}_{ledger}_ledger"] = _with_duplicates(rng, ledger_rows)
    unchanged_rows = rng.sample(tables["archive_listing"], n_rows // 2)
    tables["archive_baseline"] = unchanged_rows + [
        _random_listing_row(rng, keys) for _ in range(n_rows // 5)
    ]
    event_ids = rng.sample(range(-n_rows, 5 * n_rows), n_rows)
    tables["archive_events"] = _with_duplicates(
        rng, [_random_event(rng, event_id, keys) for event_id in event_ids]
    )
    tables["listing_export"] = [
        (line_number, _random_export_line(rng)) for line_number in range(n_rows)
    ]
    tables["store_inventory"] = [
        (i, _path(rng), rng.choice(FILE_SIZES), _random_timestamp(rng, null_share=0.5))
        for i in range(n_rows)
    ]
    return tables


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 10)
    return rng.sample(all_rows, len(all_rows))


def _random_timestamp(rng: Random, null_share: float = 0.05) -> datetime | None:
    return (
        None
        if rng.random() < null_share
        else rng.choice(BASE_TIMESTAMPS) + rng.choice(TIME_OFFSETS)
    )


def _random_listing_row(rng: Random, keys: list[str]) -> tuple:
    district = "hub" if rng.random() < 1 / 3 else rng.choice(DISTRICTS)
    key = rng.choice([None, "k0"]) if rng.random() < 0.15 else rng.choice(keys)
    return (
        district,
        rng.choice(FILE_TYPES),
        rng.choice(FILE_NAMES),
        _random_timestamp(rng),
        key,
        rng.choice(FILE_SIZES),
    )


def _random_ledger_row(rng: Random, keys: list[str | None]) -> tuple:
    rows_loaded = rng.choice([None, 0, 1, 50, 4000])
    return (
        rng.choice(keys),
        _random_timestamp(rng),
        rows_loaded,
        rng.choice([True, True, False, None]),
    )


def _random_event(rng: Random, event_id: int, keys: list[str]) -> tuple:
    district, file_type, file_name, _, key, file_size = _random_listing_row(rng, keys)
    event_time = _random_timestamp(rng, null_share=0)
    delay = rng.choice(
        [timedelta(0), timedelta(hours=24), timedelta(hours=24) + ONE_MICROSECOND]
    )
    event_type = rng.choice(["put"] * 6 + ["delete", "restore"])
    copied_from = rng.choice(keys) if rng.random() < 0.8 else None
    return (
        event_id,
        event_time,
        event_time + delay,
        event_type,
        district,
        file_type,
        file_name,
        "k0" if key is None else key,
        file_size,
        copied_from,
    )


def _path(rng: Random) -> str:
    return "/".join(rng.choices(["", "a", "a", "..", "_b\\%2F\n"], k=rng.randint(1, 4)))


def _random_export_line(rng: Random) -> str:
    if rng.random() < 0.05:
        return rng.choice(
            ["", " ", ",,,,,", "DISTRICT,FILE_TYPE,FILE_NAME,LAST_MODIFIED,KEY,SIZE"]
        )
    field_types = [
        "text",
        "text",
        "broken" if rng.random() < 0.1 else "text",
        "time",
        "text",
        "size",
        "text",
    ]
    return ",".join(
        rng.choice(EXPORT_FIELD_VALUES[field_type])
        for field_type in field_types[: rng.choice([5, 7, *[6] * 18])]
    )
