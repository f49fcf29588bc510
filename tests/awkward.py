"""Synthetic dirty rows for tests, covering data quality issues that are rare in the sample data."""

import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import VALID_ROWS, make_arrow_table
from tidydesk.schemas import RAW_SCHEMAS, TABLES

_NUMBERS = [
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    1e30,
    -1e30,
    -0.001,
    -5.0,
    0.0,
    0.004,
    1.005,
    2.5,
    9999.0,
]
_NAMES = [
    None,
    "",
    "  ",
    " o'neil ",
    "ÉLODIE-anne",
    "élodie-Anne",
    "x9y",
    "\tTab",
    "Łukasz 😀b",
    'a,"b"\\c\r\nd',
]
_DAYS = [
    "2025-03-04",
    "4-03-2025",
    "03/05/2025",
    "mar 07 2025",
    "2025-03-11",
    "2026-01-02",
    "2023-12-31",
    "2026-04-20",
]
_FAR_DAYS = ["0001-01-01", "1969-12-31", "12/31/2999"]
_BAD_DAYS = [
    None,
    "",
    "soon",
    " 2025-03-04",
    "2025-03-04\n",
    "31-02-2025",
    "0000-01-01",
    "Foo 10 2024",
    "3/4/2025",
]
_MONTHS = [
    None,
    "",
    "2025-03",
    "03-2025",
    "APR 2025",
    "2025-05",
    "2025-13",
    "0000-01",
    "March 2025",
    "2027-01",
]
_CONTACT_IDS = ["HOT", "HOT", "HOT", "hot", " HOT ", "HOT_2", "HOT0", "", " "]
_AGENT_IDS = ["A1", "A1", "a1", " A1 ", "A2", "A3", "", None]
_CUSTOMERS = [100000001.0] * 8 + [100000001.5, 7.0, -3.0, None, float("nan"), 1e30]
_NULL_LIKE_STRINGS = [None, "", "?", "NA", "null", r"\N"]

_VALUES_BY_COLUMN = {
    "agent_id": _AGENT_IDS,
    "person_id": _CUSTOMERS,
    "report_month": _MONTHS,
    "team_name": [
        "Team Alpha",
        "TEAM ALPHA",
        "team alpha ",
        "gamma/beta",
        "Miller's Delta",
        "team eta",
        None,
        "",
    ],
    "manager_name": [*_NAMES, "Avinash Maurya", "Joseph Shankar"],
    "interaction_time": [
        "10:00:00",
        "10:00:00",
        "10:05:00",
        " 23:59:59 ",
        "00:00:00",
        "24:00:00",
        "9:30:00",
        None,
    ],
    "channel": ["call", " CHAT ", *_NULL_LIKE_STRINGS],
    "country": ["usa", "U.S.A", "CA", " can", *_NULL_LIKE_STRINGS],
    "call_disposition": [
        "Resolved",
        "ABANDONED",
        "follow up",
        "Follow-up Required",
        "voice mail",
        *_NULL_LIKE_STRINGS,
    ],
    "callback_flag": ["Y", "0", "false", "no", *_NULL_LIKE_STRINGS],
    "dsat_flag": ["yes", " YES ", "no", "y", None],
    "shift": ["night", *_NULL_LIKE_STRINGS],
    "business_domain": ["Payroll", " payroll", "it concern", "All", None],
    "csat_score": [1.0, 1.0, 2.0, 2.005, 4.0, 6.0, 7.0, 999.995, *_NUMBERS],
    "verbatim_comment": [
        *_NAMES,
        *_NULL_LIKE_STRINGS,
        "\\n",
        "ends in \\",
        '"',
        "lone\rreturn",
        "#",
        "so slow " * 5000,
    ],
}


def _make_dirty_row(table: str, rng: random.Random) -> dict:
    row = {}
    for column, valid_value in VALID_ROWS[table].items():
        if column == "employee_id":
            choices = _AGENT_IDS if table == "performance" else _CUSTOMERS
        elif column.endswith("_date"):
            choices = _DAYS * 3 + _FAR_DAYS + _BAD_DAYS
        elif isinstance(valid_value, float):
            choices = _VALUES_BY_COLUMN.get(
                column,
                [
                    *_NUMBERS,
                    *[valid_value] * 5,
                    valid_value + 0.125,
                    valid_value * 1.5,
                    valid_value * 900,
                ],
            )
        else:
            choices = _VALUES_BY_COLUMN.get(column, _NAMES)
        row[column] = rng.choice(choices)
    if "interaction_id" in row:
        row["interaction_id"] = rng.choice(
            [rng.choice(_CONTACT_IDS), f"C{rng.randrange(400)}"]
        )
    return row


def _make_csv_lines(rng: random.Random) -> list[dict]:
    numbers = ["", "1.0", "-2.5e1", "+7", "2.675", "1e999", "1e20", '"3.5"'] * 6 + [
        " 1",
        "ten",
        "NaN",
        "0x1F",
        "1d",
    ]
    texts = [
        "",
        "NA",
        " padded ",
        '""',
        '"a,""b"""',
        "back\\slash",
        "é😀",
        *_DAYS,
    ] * 6 + ['stray"quote', '"open']
    lines = [
        ("no_header.csv", "interaction", 2, "a,b"),
        ("bad_header.csv", "performance", 1, '"open'),
    ]
    lines += [
        ("other.csv", "other", 1, 'A b,a_B,,"Share %"'),
        ("other.csv", "other", 2, "1,x,,2"),
    ]
    for table in TABLES:
        records = [",".join(table.raw.names)] * 2 + ["", "short,line"]
        for _ in range(40):
            records.append(
                ",".join(
                    rng.choice(texts if f.dataType.typeName() == "string" else numbers)
                    for f in table.raw
                )
            )
        lines += [
            (f"{table.name}.csv", table.name, line_number, text)
            for line_number, text in enumerate(records, start=1)
        ]
    return [
        dict(zip(RAW_SCHEMAS["csv_lines"].names, (-i, *line)))
        for i, line in enumerate(lines, start=1)
    ]


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate dirty rows for every raw table, including hot keys and exact duplicates."""
    rng = random.Random(seed)
    rows = {
        table.name: [_make_dirty_row(table.name, rng) for _ in range(300)]
        for table in TABLES
    }
    rows["interaction"] += [_make_dirty_row("interaction", rng) for _ in range(600)]
    for i, response in enumerate(rows["survey_report"]):
        response["survey_id"] = ("S{}", "s{}", " S{} ")[i % 3].format(i // 2)
    for table in TABLES:
        rows[table.name] += (
            rng.choices(rows[table.name], k=50)
            + [VALID_ROWS[table.name] | {"survey_id": "V"}] * 150
        )
    rows["interaction_feed"] = [
        _make_dirty_row("interaction", rng)
        | {
            "delivery_id": -i,
            "received_at": datetime(2026, 3, 30) + timedelta(days=rng.randrange(4)),
        }
        for i in range(1, 120)
    ]
    return rows | {"csv_lines": _make_csv_lines(rng)}


def write_edge_case_dataset(sample_dir: Path, output_dir: Path, seed: int = 1) -> str:
    """Write the sample tables with edge-case rows appended, two files per raw table, and return the dataset path."""
    for table, rows in generate_edge_case_rows(seed).items():
        edge_cases = make_arrow_table(table, rows)
        combined = pa.concat_tables(
            [
                pq.read_table(sample_dir / f"{table}.parquet").cast(edge_cases.schema),
                edge_cases,
            ]
        )
        (output_dir / f"{table}.parquet").mkdir()
        for part in range(2):
            pq.write_table(
                combined.take(list(range(part, len(combined), 2))),
                output_dir / f"{table}.parquet/{part}.parquet",
            )
    for table in ("orders", "customer"):
        shutil.copyfile(
            sample_dir / f"{table}.parquet", output_dir / f"{table}.parquet"
        )
    return str(output_dir)
