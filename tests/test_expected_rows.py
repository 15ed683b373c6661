"""Check queries against hand-computed results on a small fictitious bank dataset."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date, datetime

import pytest

from accountwire.jobs.publish import run_feed
from accountwire.operators.envelope import decode_messages
from accountwire.queries import changes, portfolio, publishing, quality
from accountwire.schemas import FEED_SCHEMAS
from accountwire.settings import Environment
from accountwire.sinks.topics import FolderTopic
from accountwire.sources.records import header_line
from tests.support import parse_timestamp, bag, write_tables

W1, W2, W3, NOW = (date(2025, 6, day) for day in (9, 16, 23, 30))
A, B, C, D = (f"000000000{n}" for n in range(1, 5))
SPRING = parse_timestamp("2020-03-31T23:00:00-05:00")
AUTUMN = parse_timestamp("2021-10-01T00:00:00Z")


def make_account(load_date, account_id, **overrides) -> dict:
    defaults = {"active_ind": 1, "source_sys": "COR", "account_start_date": SPRING}
    defaults |= {
        "legal_title_1": "Ann Example",
        "tax_id_type": "EIN",
        "tax_id": "TEST00000000000001",
    }
    defaults |= {"branch_code": "NORTH", "country": "Canada"}
    return {"load_date": load_date, "account_id": account_id, **defaults, **overrides}


def make_address(load_date, party_id, city, country, start_date) -> tuple:
    return (load_date, party_id, None, None, city, None, country, start_date)


TABLES = {
    "accounts": [
        make_account(NOW, A),
        make_account(W3, A, country="USA"),
        make_account(NOW, B, active_ind=0, source_sys="BDL"),
        make_account(
            NOW,
            C,
            branch_code="SOUTH",
            country="Mexico",
            legal_title_1=None,
            tax_id="PENDING",
        ),
        make_account(
            NOW, None, account_start_date=parse_timestamp("2025-07-01T00:00:00Z")
        ),
    ],
    "account_history": [
        *(make_account(day, A) for day in (W1, W2, W3)),
        make_account(W1, B),
        make_account(W3, B),
        make_account(W1, D, active_ind=0),
        make_account(W2, D),
        make_account(W3, D, active_ind=0),
    ],
    "parties": [
        (NOW, A, "p", "F-N", SPRING),
        (NOW, A, "q", "F-S", AUTUMN),
        (NOW, B, "p", "F-S", AUTUMN),
        (NOW, B, "p", "F-S", AUTUMN),
        (NOW, "orphan", "r", "F-N", None),
    ],
    "party_history": [
        (W2, C, "p", "F-N", None),
        (W3, A, "p", "F-N", SPRING),
        (W3, A, "q", "F-N", AUTUMN),
        (W3, D, "q", "F-N", None),
        (W3, "orphan", "r", "F-N", None),
    ],
    "party_address": [
        make_address(NOW, "p", "Newtown", "Canada", date(2021, 1, 1)),
        make_address(NOW, "q", "Abroad", "Mexico", date(2022, 1, 1)),
        make_address(NOW, "nobody", "Nowhere", None, None),
    ],
    "address_history": [make_address(W1, "p", "Oldtown", "Mexico", date(2020, 4, 1))],
    "orders": [(7, "O", datetime(1995, 4, 2)), (8, None, None)],
    "lineitem": [(7, 50, 9, 2), (7, 60, 1, 1), (99, 1, 1, 1)],
    "supplier": [(1, "First")],
}


@pytest.fixture(scope="module")
def rows(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("bank"), TABLES)
    return lambda query, *columns: bag(query(spark, data_dir), *columns)


def insert_cell_json(value: str | None = None) -> str:
    return '{"operation":"INSERT"' + (
        "}" if value is None else f',"newValue":{value}}}'
    )


def test_account_versions(rows):
    columns = ["account_id", "version_no", "valid_from", "valid_to", "active_ind"]
    assert rows(changes.account_versions, *columns) == Counter(
        [
            (A, 1, W1, None, 1),
            (B, 1, W1, W2, 1),
            (B, 2, W3, None, 1),
            (D, 1, W1, W2, 0),
            (D, 2, W2, W3, 1),
            (D, 3, W3, None, 0),
        ]
    )


def test_extract_churn(rows):
    assert rows(changes.extract_churn) == Counter(
        [
            (W1, 3, 2, 3, 0, 0, 0, 0),
            (W2, 2, 2, 0, 0, 1, 1, 0),
            (W3, 3, 2, 0, 1, 0, 0, 1),
        ]
    )


def test_address_at_relation_start(rows):
    """The first relation starts on 31 March in its local time zone, which is 1 April in UTC."""
    assert rows(
        changes.address_at_relation_start, "account_id", "party_id", "city"
    ) == {
        (A, "p", "Oldtown"): 1,
        (A, "q", None): 1,
        (B, "p", "Newtown"): 2,
        ("orphan", "r", None): 1,
    }


def test_account_change_cells(rows):
    cells = rows(changes.account_change_cells)
    assert Counter((row[0], row[2]) for row in cells.elements()) == {
        (B, "UPDATE"): 2,
        (C, "INSERT"): 9,
        (D, "DELETE"): 9,
    }
    assert set(cells) >= {
        (B, "active_ind", "UPDATE", "1", "0"),
        (B, "source_sys", "UPDATE", "COR", "BDL"),
        (C, "legal_title_1", "INSERT", None, None),
        (D, "account_start_date", "DELETE", "2020-04-01T04:00:00.000000Z", None),
    }


def test_relation_changes(rows):
    assert rows(changes.relation_changes) == Counter(
        [
            (A, "q", "UPDATE", "F-N", "F-S", AUTUMN, AUTUMN),
            (B, "p", "INSERT", None, "F-S", None, AUTUMN),
            (D, "q", "DELETE", "F-N", None, None, None),
        ]
    )


def test_portfolio_rollup(rows):
    assert rows(portfolio.portfolio_rollup) == Counter(
        [
            ("branch", "Canada", "NORTH", 2, 1, 2),
            ("branch", "Mexico", "SOUTH", 1, 1, 0),
            ("country", "Canada", None, 2, 1, 2),
            ("country", "Mexico", None, 1, 1, 0),
            ("total", None, None, 3, 2, 2),
        ]
    )


def test_party_holdings(rows):
    assert rows(portfolio.party_holdings) == Counter(
        [("p", 2, 1, 1, "BDL,COR", SPRING), ("q", 1, 1, 0, "COR", AUTUMN)]
    )


def test_cross_border_contracts(rows):
    assert rows(portfolio.cross_border_contracts) == {(A, "Canada", 1, "Mexico"): 1}


def test_account_rule_violations(rows):
    assert rows(quality.account_rule_violations) == Counter(
        [
            (W3, A, "country"),
            (W3, A, "branch_country"),
            (NOW, C, "tax_id"),
            (NOW, C, "no_title"),
            (NOW, None, "account_id"),
            (NOW, None, "start_date"),
        ]
    )


def test_unmatched_rows(rows):
    assert rows(quality.unmatched_rows) == Counter(
        [
            ("account_without_relation", C, 1),
            ("account_without_relation", None, 1),
            ("relation_without_account", "orphan", 1),
            ("relation_without_address", "r", 1),
            ("address_without_relation", "nobody", 1),
        ]
    )


def test_party_events(rows):
    def entry_json(
        account_id: str, relation_type: str, source_sys: str, active_ind: int
    ) -> str:
        return (
            f'{{"contractIdentifier":{insert_cell_json(f'"{account_id}"')},'
            f'"partyRelationshipType":{insert_cell_json(f'"{relation_type}"')},'
            f'"sourceSystemIdentifier":{insert_cell_json(f'"{source_sys}"')},"activeIndicator":{insert_cell_json(active_ind)}}}'
        )

    assert rows(publishing.publish_party_events) == Counter(
        [
            (
                "p",
                1,
                1,
                f"[{entry_json(A, 'F-N', 'COR', 1)},{entry_json(B, 'F-S', 'BDL', 0)}]",
            ),
            ("q", 1, 1, f"[{entry_json(A, 'F-S', 'COR', 1)}]"),
        ]
    )


def test_order_events(rows):
    supplier = insert_cell_json('{"supplierIdentifier":1,"supplierName":"First"}')
    with_lines = (
        f'{{"orderIdentifier":{insert_cell_json(7)},"orderStatus":{insert_cell_json('"O"')},'
        f'"orderDate":{insert_cell_json('"1995-04-02"')},"orderLines":['
        f'{{"lineNumber":{insert_cell_json(1)},"partIdentifier":{insert_cell_json(60)},"supplier":{supplier}}},'
        f'{{"lineNumber":{insert_cell_json(2)},"partIdentifier":{insert_cell_json(50)}}}]}}'
    )
    without_lines = f'{{"orderIdentifier":{insert_cell_json(8)},"orderStatus":{insert_cell_json()},"orderDate":{insert_cell_json()}}}'
    assert rows(publishing.publish_order_events) == {
        ("7", with_lines): 1,
        ("8", without_lines): 1,
    }


def test_csv_feeds_produce_exact_payloads_end_to_end(spark, tmp_path):
    lines_by_feed = {
        "accounts": [
            "2025-06-30,1,01,COR,2020-01-31T09:00:00.000-05:00,"
            + '"Example, \\"A\\"",,EIN,T1,B1,Canada',
            "2025-06-30,0,02,,,,Bo Sample,,,,",
        ],
        "parties": [",01,q,F-S,", ",01,p,F-N,2021-10-01T00:00:00.000Z", ",03,p,F-N,"],
        "party_address": [",p,1 Sample Way,,Testville,00501,Mexico,2019-12-31"],
    }
    for feed, lines in lines_by_feed.items():
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "a.csv").write_text(
            "\n".join([header_line(FEED_SCHEMAS[feed]), *lines])
        )
    topic = FolderTopic(str(tmp_path / "topic"))
    run_feed(spark, Environment("test", topic, csv_root=str(tmp_path)), NOW)

    def string_cell(value: str) -> str:
        return insert_cell_json(json.dumps(value))

    first_payload = (
        f'{{"contractIdentifier":{string_cell("01")},"sourceSystemIdentifier":{string_cell("COR")},'
        f'"contractStartDateTime":{string_cell("2020-01-31T14:00:00.000Z")},"contractTitle":'
        + insert_cell_json(
            '[{"contractTitleLineType":"lgl_ttl_ln_1","contractTitleLine":"Example, \\"A\\""}]'
        )
        + f',"taxIdentifier":{insert_cell_json('{"taxIdType":"EIN","taxId":"T1"}')},'
        f'"contractBranchCode":{string_cell("B1")},"contractCountry":{string_cell("Canada")},"partyRelations":['
        f'{{"partyIdentifier":{string_cell("p")},"partyRelationshipType":{string_cell("F-N")},'
        f'"partyRelationStartDateTime":{string_cell("2021-10-01T00:00:00.000Z")},"partyAddress":'
        + insert_cell_json(
            '{"addressLine1":"1 Sample Way","addressCity":"Testville","addressPostalCode":"00501",'
            '"addressCountry":"Mexico","addressStartDate":"2019-12-31"}'
        )
        + f'}},{{"partyIdentifier":{string_cell("q")},"partyRelationshipType":{string_cell("F-S")},'
        f'"partyRelationStartDateTime":{insert_cell_json()}}}]}}'
    )
    second_payload = (
        f'{{"contractIdentifier":{string_cell("02")},"sourceSystemIdentifier":{insert_cell_json()},'
        f'"contractStartDateTime":{insert_cell_json()},"contractTitle":'
        + insert_cell_json(
            '[{"contractTitleLineType":"lgl_ttl_ln_2","contractTitleLine":"Bo Sample"}]'
        )
        + f',"taxIdentifier":{insert_cell_json("{}")},'
        + f'"contractBranchCode":{insert_cell_json()},"contractCountry":{insert_cell_json()}}}'
    )
    published = decode_messages(topic.read(spark))
    assert bag(published, "key", "payload") == {
        ("01", first_payload): 1,
        ("02", second_payload): 1,
    }
