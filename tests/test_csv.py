"""Tests for the CSV dialect and strict parsing. All malformed records are synthetic."""

from __future__ import annotations

import itertools
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from accountwire.jobs.deliveries import write_delivery_csvs
from accountwire.queries import files
from accountwire.schemas import ADDRESSES_SCHEMA, LANDING_LINES_SCHEMA, RELATIONS_SCHEMA
from accountwire.settings import load_environment
from accountwire.sinks.files import write_csv
from accountwire.sources.csv_files import (
    MalformedRecordsError,
    get_feed_path,
    load_csv_extract,
    read_csv,
)
from accountwire.sources.records import header_line, parse_lines
from tests.awkward import to_csv_line
from tests.support import parse_timestamp, bag, create_df, write_tables

VALID_LINE = "2025-06-30,007,1,F-N,2020-01-31T09:00:00.000+05:30"

# All strings of up to four characters drawn from those that can break quoting or trimming.
EDGE_CASE_STRINGS = [
    "".join(chars)
    for n in range(1, 5)
    for chars in itertools.product('a ,"\\\t', repeat=n)
]
# Characters that CSV parsers use as comment markers, line terminators or "not set" sentinels.
EDGE_CASE_STRINGS += [f"{char}a{char}" for char in "#\x00\x1a\x85\u2028\ufeff\uffff"]


def folder(tmp_path, *lines, name="parties", header=header_line(RELATIONS_SCHEMA)):
    (tmp_path / name).mkdir()
    (tmp_path / name / "part.csv").write_text("\n".join([header, *lines]) + "\n")
    return str(tmp_path / name)


def test_csv_round_trips_edge_case_strings(spark, tmp_path):
    df = create_df(
        spark,
        [
            {"party_id": text, "city": text, "postal_code": "x"}
            for text in EDGE_CASE_STRINGS
        ],
        ADDRESSES_SCHEMA,
    )
    write_csv(df, str(tmp_path))
    assert bag(read_csv(spark, str(tmp_path), ADDRESSES_SCHEMA)) == bag(df)


def test_parse_lines_preserves_edge_case_strings(spark):
    lines = [
        (to_csv_line({"party_id": text, "city": text}, "party_address"),)
        for text in EDGE_CASE_STRINGS
    ]
    parsed_df = parse_lines(
        create_df(spark, lines, "line string"), "line", ADDRESSES_SCHEMA
    )
    assert bag(parsed_df, "party_id", "city", "problem") == Counter(
        (text, text, None) for text in EDGE_CASE_STRINGS
    )


def test_write_delivery_csvs_preserves_edge_case_strings(spark, tmp_path):
    delivery_date = date(2025, 7, 1)
    lines = [
        (
            delivery_date,
            "party_address",
            "file",
            line_no,
            to_csv_line({"city": text}, "party_address"),
        )
        for line_no, text in enumerate(EDGE_CASE_STRINGS, 2)
    ]
    delivery_dir = write_delivery_csvs(
        create_df(spark, lines, LANDING_LINES_SCHEMA), str(tmp_path)
    )[delivery_date]
    addresses_df = read_csv(
        spark,
        get_feed_path(delivery_dir, "party_address"),
        ADDRESSES_SCHEMA,
        check_header=True,
    )
    cities = bag(addresses_df, "city")
    assert cities == Counter((text,) for text in EDGE_CASE_STRINGS)


def test_valid_record_preserves_leading_zeros_and_timestamp(spark, tmp_path):
    assert bag(
        read_csv(spark, folder(tmp_path, VALID_LINE, "", ",,,,"), RELATIONS_SCHEMA)
    ) == {
        (
            date(2025, 6, 30),
            "007",
            "1",
            "F-N",
            parse_timestamp("2020-01-31T03:30:00Z"),
        ): 1,
        (None,) * 5: 1,
    }


@pytest.mark.parametrize(
    "line",
    [
        "2025-06-30,007,1,F-N",
        f"{VALID_LINE},extra",
        VALID_LINE.replace("06-30", "06-31"),
        VALID_LINE[:-6],
    ],
)
def test_malformed_record_raises_even_on_count(spark, tmp_path, line):
    with pytest.raises(PySparkException, match="Malformed record"):
        read_csv(spark, folder(tmp_path, VALID_LINE, line), RELATIONS_SCHEMA).count()


def test_swapped_header_names_raise_only_with_check_header(spark, tmp_path):
    path = folder(
        tmp_path,
        VALID_LINE,
        header="load_date,party_id,account_id,relation_type,relation_start_date",
    )
    assert bag(read_csv(spark, path, RELATIONS_SCHEMA), "account_id") == {("007",): 1}
    with pytest.raises(Exception, match="header"):
        read_csv(spark, path, RELATIONS_SCHEMA, check_header=True).collect()


def test_matching_header_passes_validation(spark, tmp_path):
    assert (
        read_csv(
            spark, folder(tmp_path, VALID_LINE), RELATIONS_SCHEMA, check_header=True
        ).count()
        == 1
    )


def test_load_reports_malformed_records_in_unpublished_columns(spark, tmp_path):
    folder(
        tmp_path,
        "2025-06-30,yes" + "," * 9,
        "2025-06-30,300" + "," * 9,
        name="accounts",
    )
    folder(tmp_path, VALID_LINE)
    folder(tmp_path, "too,few", name="party_address")
    with pytest.raises(MalformedRecordsError) as exc_info:
        load_csv_extract(spark, str(tmp_path))
    assert exc_info.value.counts == {"accounts": 2, "party_address": 1}


def test_write_csv_overwrites_directory_and_supports_single_file(spark, tmp_path):
    df = create_df(spark, [{"party_id": str(n)} for n in range(9)], RELATIONS_SCHEMA)
    write_csv(df.repartition(3), str(tmp_path))
    write_csv(df.filter("party_id = '4'"), str(tmp_path), single_file=True)
    [file] = tmp_path.glob("*.csv")
    assert file.read_text() == f"{header_line(RELATIONS_SCHEMA)}\n,,4,,\n"


def load_configured_formats():
    config_path = Path(__file__).parents[1] / "conf" / "environments.toml"
    return load_environment(str(config_path), "lenient").csv_forms


def test_parses_fallback_date_and_timestamp_formats(spark, tmp_path):
    valid_cases = {
        "2020-01-31T09:00:00.000-05:00": ("strict", "2020-01-31T14:00:00Z"),
        "31/01/2020 09:00": ("other_form", "2020-01-31T03:30:00Z"),
        "2020-01-31 09:00:00": ("other_form", "2020-01-31T03:30:00Z"),
        "2020-01-31T09:00:00Z": ("other_form", "2020-01-31T09:00:00Z"),
        "2020-01-31T09:00:00.5-0500": ("other_form", "2020-01-31T14:00:00.500Z"),
        "2020-01-31T09:00:00.000001": ("other_form", "2020-01-31T03:30:00.000001Z"),
    }
    invalid_cases = [
        "31/02/2020 09:00",
        "1/1/2020 09:00",
        "2020-01-31T24:00:00",
        "2020-01-31t09:00:00",
    ]
    invalid_cases += [
        "2020-01-31T09:00:00.1234567",
        " 31/01/2020 09:00",
        "2020-01-31T09:00:00+25:00",
    ]
    texts = [
        f"2025-06-30,1,1,F-N,{timestamp}"
        for timestamp in [*valid_cases, *invalid_cases]
    ]
    texts += ["30/06/2025,,,,", "31/06/2025,,,,", ",,,,"]
    lines = [
        (date(2025, 7, 1), "parties", "a.csv", line_no, text)
        for line_no, text in enumerate(texts, 2)
    ]
    data_dir = write_tables(tmp_path, {"landing_lines": lines})
    loaded_df = files.csv_load_other_time_forms(spark, data_dir)
    load_date = date(2025, 6, 30)
    malformed_row = ("malformed", None, None)
    assert [
        row[1:]
        for row in sorted(
            bag(loaded_df, "line_no", "status", "load_date", "start_time")
        )
    ] == [
        *(
            (status, load_date, parse_timestamp(timestamp))
            for status, timestamp in valid_cases.values()
        ),
        *[malformed_row] * len(invalid_cases),
        ("other_form", load_date, None),
        malformed_row,
        ("strict", None, None),
    ]


def test_load_csv_extract_accepts_fallback_formats_only_when_configured(
    spark, tmp_path
):
    folder(tmp_path, "30/06/2025,007,1,F-N,2020-01-31T09:00:00Z")
    for name in ("accounts", "party_address"):
        folder(tmp_path, name=name)
    with pytest.raises(MalformedRecordsError):
        load_csv_extract(spark, str(tmp_path))
    relations_df = load_csv_extract(
        spark, str(tmp_path), load_configured_formats()
    ).relations
    assert bag(relations_df) == {
        (
            date(2025, 6, 30),
            "007",
            "1",
            "F-N",
            parse_timestamp("2020-01-31T09:00:00Z"),
        ): 1
    }
