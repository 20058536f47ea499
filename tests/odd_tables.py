"""Small raw tables in which nearly every row covers an edge case.

All names, numbers, addresses and corrupted text are synthetic test data.
"""

import csv
import io
import json
import random
from datetime import timedelta

from hopstrata.feed import FEED_FIELDS
from hopstrata.sources.tables import (
    CSV_FILES,
    JSON_FILES,
    LINES,
    RESPONSES,
    SNAPSHOTS,
    RawTable,
)
from tests.support import day, utc_timestamp

LOCATIONS = [
    *[("Kestrany", "North", "Hub")] * 8,
    ("Kestrany", "North", "hub "),
    ("Kestrany", "North", "Húb"),
    ("Kestrany", "North", "Hu\N{COMBINING ACUTE ACCENT}b"),
    ("Kestrany", "North", "007"),
    ("Kestrany", "North", "7"),
    ("Kestrany", "North", None),
    ("Kestrany", "", ""),
    ("Kestrany", "a/b:c=d%2F{e}", "市" * 120),
    ("São Brelo", "North", "__HIVE_DEFAULT_PARTITION__"),
    ("São Brelo", None, "two\nlines*?[x]"),
    (" Kestrany", " ", "None"),
    ("", "North", "Hub"),
    (None, None, None),
]
COORDINATES = [
    *[("10.01", "20.01"), ("10.04", "20.04"), ("-0.01", "-0.01")] * 4,
    ("20.01", "10.01"),
    ("180", "-17.5"),
    ("-179.99", "-17.5"),
    ("0", "0.0"),
    ("-0", "90"),
    ("180.1", "5"),
    ("10,5", "1e1"),
    ("10.5\n", " 20"),
    ("nan", ""),
    ("10.5", None),
    (None, None),
]
FIELD_VALUES = {
    "name": [
        None,
        "",
        " ",
        "None",
        "Alder",
        " ALDER ",
        "Aldre",
        "Al\tder\xa0 Hall",
        '"Á", 🍺',
    ],
    "brewery_type": [
        None,
        "",
        "micro",
        "micro",
        "Micro",
        "micro ",
        "closed",
        "nano",
        "N/A",
    ],
    "address_1": [None, "", "1 Main St", "1 MAIN ST ", "2 Side\r\nRoad"],
    "address_2": [None, None, " ", "None", "Unit \\1"],
    "address_3": [None, None, None, " ", "Yard"],
    "postal_code": [None, "", "00710", "00710", "710"],
    "phone": [
        None,
        "",
        "n/a",
        "0000000",
        "555-01",
        "(555) 010-0001",
        "5550100001",
        "05550100002",
    ],
    "website_url": [
        None,
        "",
        " HTTPS://WWW.chain.example/a",
        "chain.example:80",
        "www.www.chain.example?x",
        "http://www.example",
        "https://other.example#top",
        "other.example\n",
        "ftp://other.example",
    ],
}
IDS = [
    None,
    "",
    " ",
    "é1",
    "～2",
    "🍺3",
    *["hot"] * 15,
    *(f"id-{n:x}" for n in range(40)),
]
MALFORMED_JSON_ARRAYS = [
    "",
    "null",
    "<html>",
    '{"message":"x"}',
    '["x"]',
    "[{},null]",
    '[{"id":"a"},{"id',
]


def _make_record(rng: random.Random, listing_id: str | None) -> dict:
    record = {name: rng.choice(options) for name, options in FIELD_VALUES.items()}
    record["country"], record["state"], record["city"] = rng.choice(LOCATIONS)
    record["longitude"], record["latitude"] = rng.choice(COORDINATES)
    record["state_province"] = rng.choice([record["state"]] * 4 + [None, "N"])
    record |= {"id": listing_id, "street": record["address_1"]}
    return {name: record[name] for name in FEED_FIELDS}


def _make_json_record(rng: random.Random, omit_fields: tuple[str, ...] = ()) -> dict:
    record = _make_record(rng, rng.choice(IDS))
    record |= rng.choice(
        [
            {},
            {"phone": 5550100003, "longitude": -1.25, "id": 17},
            {
                "tags": ["a", {"state": "]"}],
                "open": True,
                "Name": "other",
                "note": "[1]",
            },
            {"tags": None, "ingestion_date": "soon", "a b": {}},
        ]
    )
    keep_nulls = rng.random() < 0.7
    return {
        k: v
        for k, v in record.items()
        if k not in omit_fields and (keep_nulls or v is not None)
    }


def _to_compact_json(value: object) -> str:
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _make_snapshots(rng: random.Random) -> list[dict]:
    latest_by_id, rows = {}, []
    for day_no, num_rows in ((1, 60), (2, 70), (5, 20), (6, 60), (9, 65)):
        for listing_id in rng.choices(IDS, k=num_rows):
            if listing_id not in latest_by_id or rng.random() < 0.3:
                latest_by_id[listing_id] = _make_record(rng, listing_id)
            fetch_metadata = {"fetched_at": utc_timestamp(day_no + rng.randrange(3))}
            rows.append(
                {"ingestion_date": day(day_no)}
                | fetch_metadata
                | latest_by_id[listing_id]
            )
    rows.append({"ingestion_date": day(2), "fetched_at": utc_timestamp(2)})
    rng.shuffle(rows)
    rows = [row | {"record_no": record_no} for record_no, row in enumerate(rows, -5)]
    return rows + rng.choices(rows, k=15) + rows[:1] * 20


def _responses(rng: random.Random) -> list[dict]:
    rows = []

    def add_response(
        day_no: int, run_no: int, page: int, status: int | None, body: str | None
    ) -> None:
        rows.append(
            {
                "response_id": len(rows),
                "ingestion_date": day(day_no),
                "run_no": run_no,
                "page": page,
                "attempt": rng.randint(1, 2),
                "requested_at": utc_timestamp(day_no, 23, 50)
                + timedelta(seconds=150 * rng.randrange(9)),
                "elapsed_ms": rng.choice([None, 5, 5, 70, 900]) if status else None,
                "http_status": status,
                "body": body,
            }
        )

    # Day 2 needs a second run, day 3 never completes, day 4 lacks a field and day 5 is empty.
    for day_no, run_no in ((1, 1), (1, 2), (2, 1), (2, 4), (3, 1), (4, 1), (4, 2)):
        for page in (1, 2, 3):
            if rng.random() < 0.6 or page == 3:
                add_response(
                    day_no,
                    run_no,
                    page,
                    200,
                    rng.choice([None, *MALFORMED_JSON_ARRAYS]),
                )
            page_failed = page == 3 and (day_no, run_no) in ((2, 1), (3, 1))
            for _ in range(0 if page_failed else rng.randint(1, 2)):
                omit_fields = ("state",) if day_no == 4 else ()
                records = [_make_json_record(rng, omit_fields) for _ in range(4)]
                add_response(day_no, run_no, page, 200, _to_compact_json(records))
    add_response(3, 1, 3, 500, "[]")
    add_response(3, 2, 1, None, None)
    add_response(5, 1, 1, 200, " [ ] ")
    add_response(6, 1, 1, 200, "[{}]")
    return rows


def _make_json_files(rng: random.Random) -> list[dict]:
    def make_json_array(omit_fields: tuple[str, ...] = ()) -> str:
        return json.dumps(
            [_make_json_record(rng, omit_fields) for _ in range(8)], indent=4
        )

    duplicate_content = make_json_array()
    contents_by_day = {
        1: [duplicate_content, duplicate_content, make_json_array(), "[]"],
        2: [make_json_array(), *MALFORMED_JSON_ARRAYS],
        3: [make_json_array(omit_fields=("state", "street"))],
        4: ["[]"],
        5: [make_json_array(omit_fields=("tags",)), "[{}]"],
        6: [""],
    }
    files = [
        (day(day_no), text)
        for day_no, texts in contents_by_day.items()
        for text in texts
    ]
    return [
        {"file_id": i, "ingestion_date": d, "content": t}
        for i, (d, t) in enumerate(files, -1)
    ]


def _make_lines(rng: random.Random) -> list[dict]:
    invalid_lines = [
        None,
        "",
        "null",
        "7",
        '[{"id":"hot"}]',
        '{"message":"x"}',
        '{"id":"hot"',
        "{}",
    ]
    lines = (
        [_to_compact_json(_make_json_record(rng)) for _ in range(90)]
        + invalid_lines
        + ['{"address_3":null}']
    )
    rng.shuffle(lines)
    rows = [
        {
            "line_id": line_id,
            "fetched_at": utc_timestamp(rng.randint(1, 12)),
            "landed_at": utc_timestamp(rng.randint(1, 3), rng.choice([0, 23])),
            "record": line,
        }
        for line_id, line in enumerate(lines, -3)
    ]
    return rows + rng.choices(rows, k=20)


def _make_csv_files(rng: random.Random) -> list[dict]:
    def make_csv() -> str:
        header = rng.sample([*FEED_FIELDS, "notes"], k=rng.randint(8, 17))
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        )
        writer.writerow(header)
        for _ in range(12):
            record = _make_record(rng, rng.choice([None, "unknown", rng.choice(IDS)]))
            row = [record.get(name) for name in header]
            writer.writerow(rng.choice([row] * 6 + [row[1:], [*row, "x"], []]))
        return rng.choice(["", "\N{BYTE ORDER MARK}"]) + buffer.getvalue()

    duplicate_content = make_csv()
    contents = [
        duplicate_content,
        duplicate_content,
        "",
        "id,name\n",
        *(make_csv() for _ in range(5)),
    ]
    return [
        {"file_id": file_id, "ingestion_date": day(1 + file_id % 2), "content": content}
        for file_id, content in enumerate(contents)
    ]


def make_edge_case_tables(seed: int = 1) -> dict[RawTable, list[dict]]:
    rng = random.Random(seed)
    return {
        SNAPSHOTS: _make_snapshots(rng),
        RESPONSES: _responses(rng),
        JSON_FILES: _make_json_files(rng),
        LINES: _make_lines(rng),
        CSV_FILES: _make_csv_files(rng),
    }
