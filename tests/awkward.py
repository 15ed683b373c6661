"""Small edge-case tables, sampled from small value pools to produce many nulls, duplicates and ties.

All names, tax ids, addresses, and malformed records and messages are synthetic test data.
"""

from __future__ import annotations

import copy
import json
import random
from datetime import date, datetime, timedelta, timezone

from accountwire.schemas import FEED_SCHEMAS
from tests.support import parse_timestamp

EXTRACT_DATES = [
    date(2025, 6, 2),
    date(2025, 6, 9),
    date(2025, 6, 16),
    date(2025, 6, 23),
]

ACCOUNT_IDS = [f"10000000{n:02}" for n in range(40)]
ACCOUNT_IDS += [
    "0000000007",
    " 1000000001",
    "1000000001\n",
    "",
    "7",
    'a,"payload":\\',
    "𠮷",
    "～",
    None,
]
PARTY_IDS = [f"40000000{n:02}" for n in range(45)] + [
    "1000000001",
    "4000000001 ",
    "",
    "é",
    None,
]
TEXTS = [
    *[
        "Ann Example",
        "ann  example ",
        "ANN-EXAMPLE",
        "Ann Exampel",
        "Bo Sample",
        "Bo Samples",
    ],
    *[
        "",
        "  ",
        "NULL",
        "null",
        'say "hi"',
        '"',
        "a,b",
        "back\\slash",
        "end\\",
        '\\"',
        '\\\\,"',
    ],
    *["tab\there", "two\nlines", "cr\r\nlf", "\x01\x1f\x7f", "  Straße ", "#hash"],
    *["Renée", "Renée", "𠮷田 😀", "～", " ", ',"keys":', "long " * 800, None, None],
]
TAX_IDS = [
    *[f"TEST0000000000000{n}" for n in range(8)],
    *[
        "test-0000-0000000001",
        "TEST 00000000000002",
        "TEST00000000000003\n",
        "TEßT0000000000004",
    ],
    *["PENDING", "1234", "𠮷2345", "", None, None],
]
TIMESTAMPS = [
    parse_timestamp("2020-01-31T09:00:00-05:00"),
    parse_timestamp("2020-01-31T14:00:00.000400Z"),
    parse_timestamp("2021-11-07T04:00:00Z"),
    parse_timestamp("2021-03-14T02:30:00Z"),
    parse_timestamp("2025-06-30T23:59:59.999999Z"),
    parse_timestamp("2025-07-01T00:00:00Z"),
    parse_timestamp("1969-12-31T23:59:59.999500Z"),
    parse_timestamp("2099-12-31T00:00:00Z"),
    None,
]
DATES = [
    date(1969, 12, 31),
    date(2020, 1, 31),
    date(2020, 2, 1),
    date(2021, 11, 7),
    None,
]
COUNTRIES = ["United States", "Canada", "Mexico"] * 2 + [
    "USA",
    "México",
    "canada",
    "",
    None,
]

VALUE_POOLS = {
    "active_ind": [1, 1, 1, 1, 0, 0, 2, -1, None],
    "account_id": ACCOUNT_IDS,
    "party_id": PARTY_IDS,
    "source_sys": ["COR", "COH", "BDL", "cor", "", None],
    "account_start_date": TIMESTAMPS,
    "relation_start_date": TIMESTAMPS,
    "tax_id_type": ["EIN", "SSP", "ein", None],
    "tax_id": TAX_IDS,
    "branch_code": ["BRANCH01", "BRANCH02", "", None],
    "country": COUNTRIES,
    "country_of_address": COUNTRIES,
    "relation_type": ["F-N", "F-N", "F-S", "F-S", "f-n", "F-N ", None],
    "postal_code": ["00501", "00501", "a1b 2c3", "A1B-2C3", " ", "", None],
    "address_start_date": DATES,
}


def _generate_row(rng: random.Random, feed: str, load_date: date | None) -> dict:
    row = {
        name: rng.choice(VALUE_POOLS.get(name, TEXTS))
        for name in FEED_SCHEMAS[feed].names
    }
    return {**row, "load_date": load_date}


def _generate_next_extract(
    rng: random.Random, feed: str, rows: list[dict], load_date: date
) -> list[dict]:
    """Generate the next extract with a few deletes, single-column updates, duplicates and inserts."""
    result = []
    for row in rows:
        random_value = rng.random()
        row = {**row, "load_date": load_date}
        if random_value < 0.1:
            column = rng.choice(FEED_SCHEMAS[feed].names[1:])
            row[column] = rng.choice(VALUE_POOLS.get(column, TEXTS))
        if random_value < 0.93:
            result.extend([row] * rng.choice([1] * 15 + [2]))
    return result + [_generate_row(rng, feed, load_date) for _ in range(2)]


def _generate_extracts(
    rng: random.Random, feed: str, num_rows: int
) -> tuple[list[dict], list[dict]]:
    rows = [_generate_row(rng, feed, None) for _ in range(num_rows)]
    history = [_generate_row(rng, feed, None) for _ in range(3)]
    for load_date in EXTRACT_DATES:
        rows = _generate_next_extract(rng, feed, rows, load_date)
        history += [row for row in rows if rng.random() < 0.95]
    current = _generate_next_extract(rng, feed, rows, date(2025, 6, 30))
    current += [
        _generate_row(rng, feed, load_date)
        for load_date in (None, EXTRACT_DATES[-1], EXTRACT_DATES[-1])
    ]
    return [
        *current,
        {},
        {"party_id": PARTY_IDS[3], "account_id": ACCOUNT_IDS[3]},
    ], history


def format_timestamp(timestamp: datetime | None, hours: float = 0) -> str | None:
    """Format a timestamp as the ISO 8601 string used in events and records, at UTC offset ``hours``."""
    if timestamp is None:
        return None
    local_time = timestamp.astimezone(timezone(timedelta(hours=hours)))
    return local_time.isoformat(timespec="milliseconds").replace("+00:00", "Z")


def to_csv_line(row: dict, feed: str) -> str:
    """Serialize a row as a well-formed CSV record."""

    def format_field(value) -> str:
        value = format_timestamp(value, -5) if isinstance(value, datetime) else value
        text = "" if value is None else str(value)
        text = text.replace("\r", " ").replace("\n", " ")
        if "," in text or '"' in text or text.startswith(" "):
            return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
        return text

    return ",".join(format_field(row.get(name)) for name in FEED_SCHEMAS[feed].names)


def _generate_malformed_lines(feed: str) -> list[str]:
    def make_line(column: str, text: str) -> str:
        return ",".join(
            text if name == column else "" for name in FEED_SCHEMAS[feed].names
        )

    invalid_values = {
        "load_date": [
            "2025-02-30",
            "2025-6-30",
            " 2025-06-30",
            "2025-06-30T00:00:00.000Z",
            "n/a",
        ],
        "address_start_date": ["31/01/2020", "2020"],
        "active_ind": ["128", "-129", "1.0", " 1", "Y", "99999999999999999999"],
        "account_start_date": [
            "2020-01-31T09:00:00Z",
            "2020-01-31T25:00:00.000Z",
            "2020-01-31",
        ],
        "relation_start_date": [
            "2020-01-31T09:00:00.000",
            "2020-01-31T09:00:00.000+0500",
        ],
    }
    lines = [
        make_line(column, text)
        for column, texts in invalid_values.items()
        if column in FEED_SCHEMAS[feed].names
        for text in texts
    ]
    num_commas = len(FEED_SCHEMAS[feed]) - 1
    return [
        *lines,
        "," * (num_commas - 1),
        "," * (num_commas + 1),
        "n/a" + "," * (num_commas + 1),
        "one field",
    ]


def _generate_landing_lines(
    rng: random.Random, extracts: dict[str, list[dict]]
) -> list[tuple]:
    lines = []

    def add_file(
        day: int, feed: str, file_name: str, texts: list[str], first_line: int = 1
    ) -> None:
        lines.extend(
            (date(2025, 7, day), feed, file_name, line_no, text)
            for line_no, text in enumerate(texts, first_line)
        )

    for feed, rows in extracts.items():
        header = ",".join(FEED_SCHEMAS[feed].names)
        for day in (1, 2, 3):
            for file_name in ("a.csv", "b.csv"):
                texts = [to_csv_line(row, feed) for row in rng.sample(rows, 25)]
                texts += [
                    "",
                    to_csv_line(_generate_row(rng, feed, date(2025, 7, day)), feed),
                    to_csv_line({}, feed),
                ]
                add_file(
                    day,
                    feed,
                    file_name,
                    [
                        header,
                        *texts,
                        *(_generate_malformed_lines(feed) if day == 2 else []),
                    ],
                )
        add_file(1, feed, "header only.csv", [header])
        add_file(1, feed, "renamed.csv", [header.upper(), to_csv_line(rows[0], feed)])
        add_file(1, feed, "headless.csv", [to_csv_line(rows[1], feed)], first_line=2)
    add_file(
        3, "parties", "blank.csv", [",".join(FEED_SCHEMAS["parties"].names), "   "]
    )
    add_file(4, "accounts", "alone.csv", ["", "2025-07-04,-128,9000000001" + ',""' * 8])
    add_file(4, "unknown feed", "a.csv", ["x,y", "1"])
    return lines


def _drop_null_fields(value):
    if isinstance(value, dict):
        return {
            key: _drop_null_fields(item)
            for key, item in value.items()
            if item is not None
        }
    return (
        [_drop_null_fields(item) for item in value]
        if isinstance(value, list)
        else value
    )


def _make_insert_cell(value) -> dict:
    return {"operation": "INSERT", "newValue": value}


def payload(
    account: dict, relations: list[dict], addresses: list[dict], hours: float = 0
) -> dict:
    """Build an account's payload with nested-loop joins, keeping its elements in input order."""

    def find_matches(rows: list[dict], join_key: str, value: str | None) -> list[dict]:
        return [row for row in rows if value is not None and row.get(join_key) == value]

    def make_address_cell(row: dict) -> dict:
        fields = ["Line1", "Line2", "City", "PostalCode", "Country", "StartDate"]
        values = (row.get(name) for name in FEED_SCHEMAS["party_address"].names[2:])
        return _make_insert_cell(
            {
                f"address{field}": value and str(value)
                for field, value in zip(fields, values)
            }
        )

    party_relations = [
        {
            "partyIdentifier": _make_insert_cell(relation.get("party_id")),
            "partyRelationshipType": _make_insert_cell(relation.get("relation_type")),
            "partyRelationStartDateTime": _make_insert_cell(
                format_timestamp(relation.get("relation_start_date"), hours)
            ),
            "partyAddress": address and make_address_cell(address),
        }
        for relation in find_matches(relations, "account_id", account.get("account_id"))
        for address in find_matches(addresses, "party_id", relation.get("party_id"))
        or [None]
    ]
    titles = [
        {"contractTitleLineType": f"lgl_ttl_ln_{n}", "contractTitleLine": text}
        for n in (1, 2)
        if (text := account.get(f"legal_title_{n}")) is not None
    ]
    return _drop_null_fields(
        {
            "contractIdentifier": _make_insert_cell(account.get("account_id")),
            "sourceSystemIdentifier": _make_insert_cell(account.get("source_sys")),
            "contractStartDateTime": _make_insert_cell(
                format_timestamp(account.get("account_start_date"), hours)
            ),
            "contractTitle": _make_insert_cell(titles),
            "taxIdentifier": _make_insert_cell(
                {
                    "taxIdType": account.get("tax_id_type"),
                    "taxId": account.get("tax_id"),
                }
            ),
            "contractBranchCode": _make_insert_cell(account.get("branch_code")),
            "contractCountry": _make_insert_cell(account.get("country")),
            "partyRelations": party_relations or None,
        }
    )


def make_event(
    key: str | None,
    body: dict,
    event_id: str,
    event_time: str = "2025-03-03T02:00:00+0000",
) -> dict:
    """Wrap a payload in a valid event envelope."""
    header = {
        "eventIdentifier": event_id,
        "eventType": "Contract",
        "majorSchemaVersion": 1,
        "minorSchemaVersion": 0,
        "eventDateTime": event_time,
    }
    keys = [_drop_null_fields({"keyField": "contractIdentifier", "keyValue": key})]
    return {"eventHeader": header, "keys": keys, "payload": body}


_EVENT_CORRUPTIONS = [
    (["eventHeader"], None),
    (["eventHeader"], "text"),
    (["eventHeader", "eventIdentifier"], None),
    (["eventHeader", "eventType"], "contract"),
    (["eventHeader", "majorSchemaVersion"], 2),
    (["eventHeader", "majorSchemaVersion"], "1"),
    (["eventHeader", "minorSchemaVersion"], 0.5),
    (["eventHeader", "minorSchemaVersion"], 1),
    (["eventHeader", "eventDateTime"], "unknown"),
    (["eventHeader", "eventDateTime"], "2025-02-30T02:00:00+0000"),
    (["eventHeader", "eventDateTime"], "2025-03-03T02:00:00"),
    (["keys"], []),
    (["keys"], [{"keyValue": "other"}]),
    (["payload"], None),
    (["payload"], [1]),
    (["payload"], {}),
    (["payload", "contractIdentifier"], "bare"),
    (["payload", "contractTitle"], {"operation": "INSERT"}),
    (["payload", "contractStartDateTime", "newValue"], "yesterday"),
    (["payload", "partyRelations"], []),
    (["payload", "partyRelations"], "none"),
    (
        ["payload", "partyRelations"],
        [7, {"partyAddress": _make_insert_cell({"addressStartDate": "2020-13-01"})}],
    ),
    (
        ["payload", "Extra"],
        [[1, "a"], {"deep": [[[[[[[[[[{"er": True}]]]]]]]]]]}, None, {}],
    ),
]


def _generate_messages(
    rng: random.Random, extracts: dict[str, list[dict]]
) -> list[tuple]:
    def generate_event(event_id: str) -> tuple[str | None, dict]:
        account = rng.choice(extracts["accounts"])
        body = payload(
            account,
            extracts["parties"],
            extracts["party_address"],
            rng.choice([0, 5.5, -4]),
        )
        rng.shuffle(body.get("partyRelations", []))
        hour = f"2025-03-0{rng.randint(3, 5)}T0{rng.randint(0, 3)}"
        event_time = f"{hour}:00:00{rng.choice(['+0000', '+0530', '-0100'])}"
        return account.get("account_id"), make_event(
            account.get("account_id"), body, event_id, event_time
        )

    messages = []
    for index in range(110):
        key, event = generate_event(f"id-{index}")
        if index < 2 * len(_EVENT_CORRUPTIONS):
            (*parent_keys, leaf_key), replacement = _EVENT_CORRUPTIONS[
                index % len(_EVENT_CORRUPTIONS)
            ]
            target = event
            for name in parent_keys:
                target = target[name]
            target[leaf_key] = replacement
        text = json.dumps(
            event, ensure_ascii=index % 2 == 0, indent=1 if index % 9 == 0 else None
        )
        messages.extend([(key, text)] * rng.choice([1, 1, 1, 2]))
        if index % 7 == 0 and isinstance(event["eventHeader"], dict):
            resent_event = copy.deepcopy(event)
            resent_event["eventHeader"]["eventIdentifier"] = f"again-{index}"
            messages.append((key, json.dumps(resent_event, sort_keys=True)))
    valid_json = messages[-1][1]
    edge_case_values = [
        "",
        "42",
        "null",
        "[]",
        f"[{valid_json}]",
        valid_json[:-1],
        f"{valid_json} x",
        valid_json * 2,
        f"{valid_json},{valid_json}",
    ]
    edge_case_values += [
        f"{valid_json}]",
        "{'a': 1}",
        '{"a": "raw\nbreak"}',
        "plain text",
        "{}",
        f" {valid_json}\r\n",
    ]
    messages += [
        (rng.choice(ACCOUNT_IDS), text) for text in [*edge_case_values, *[None] * 12]
    ]
    messages += [
        (None, valid_json),
        (None, valid_json),
        ("", valid_json),
        ("gone", valid_json),
        (None, None),
    ]
    rng.shuffle(messages)
    start_time = parse_timestamp("2025-03-03T01:00:00Z")
    return [
        (
            3 * offset,
            rng.randint(0, 2),
            start_time + timedelta(hours=rng.randint(0, 60)),
            key,
            text,
        )
        for offset, (key, text) in enumerate(messages)
    ] + [(0, 5, start_time, None, None)]


def tables(seed: int = 0) -> dict[str, list]:
    """Generate the rows of all input tables, keyed by table name."""
    rng = random.Random(seed)
    current, history = {}, {}
    for feed, history_table, num_rows in [
        ("accounts", "account_history", 60),
        ("parties", "party_history", 90),
        ("party_address", "address_history", 50),
    ]:
        current[feed], history[history_table] = _generate_extracts(rng, feed, num_rows)
    for index in range(130):
        hot_account_ids = {"account_id": ACCOUNT_IDS[0], "party_id": f"5{index}"}
        hot_party_ids = {"account_id": f"2{index}", "party_id": "trustee"}
        current["parties"] += [
            {**_generate_row(rng, "parties", None), **ids}
            for ids in (hot_account_ids, hot_party_ids)
        ]
        current["accounts"].append({"account_id": f"2{index}", "active_ind": index % 2})
    current["accounts"].append({"account_id": ACCOUNT_IDS[0], "active_ind": 1})
    history["account_history"].append({"load_date": date(2025, 6, 5)})
    nullable_ints = [None, 1, 2, 3]
    return {
        **current,
        **history,
        "landing_lines": _generate_landing_lines(rng, current),
        "topic_messages": _generate_messages(rng, current),
        "orders": [
            (key, rng.choice(TEXTS), rng.choice([datetime(1995, 4, 2, 0, 1), None]))
            for key in range(8)
        ],
        "lineitem": [
            (rng.randint(2, 9), *(rng.choice(nullable_ints) for _ in range(3)))
            for _ in range(60)
        ],
        "supplier": [(1, 'Supplier "1"'), (2, None)],
    }
