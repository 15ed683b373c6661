"""Fragments reassemble into the exact document, and large arrays are split across fragments."""

from __future__ import annotations

import json
from itertools import accumulate

from pyspark.sql import functions as F

from accountwire.operators import numbering
from accountwire.operators.fragments import (
    build_document_fragments,
    reassemble_fragments,
)
from accountwire.operators.nesting import NestingSpec
from tests.support import bag, create_df, records, session_settings


def to_compact_json(document: dict) -> str:
    return json.dumps(document, ensure_ascii=False, separators=(",", ":"))


def test_hot_key_is_sorted_across_tasks_and_split_into_small_fragments(
    spark, monkeypatch
):
    names = [f'é"😀{n % 900}' for n in range(3000)]
    children = [("hot", name) for name in names] + [
        ("small", "x"),
        ("orphan", "y"),
        (None, "z"),
    ]
    keys = ["hot", "hot", "small", "childless", None]
    parents = [
        (key, n, to_compact_json({"ü": {"no": n}})) for n, key in enumerate(keys)
    ]
    captured, materialize = [], numbering.materialize
    monkeypatch.setattr(
        numbering,
        "materialize",
        lambda df: captured.append(materialize(df)) or captured[0],
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        fragments = build_document_fragments(
            create_df(spark, parents, "key string, no int, value string"),
            create_df(spark, children, "key string, name string"),
            NestingSpec("key", "items", F.struct("name")),
            depth=2,
            fragment_bytes=500,
        )
    assert max(bag(captured[0], "_run").values()) < len(names) / 4

    items = {
        "hot": [{"name": name} for name in sorted(names)],
        "small": [{"name": "x"}],
    }
    rows = sorted(records(fragments), key=lambda row: row["byte_offset"])
    expected = {}
    for doc_no, key in enumerate(keys):
        expected[doc_no] = to_compact_json(
            {"ü": {"no": doc_no} | ({"items": items[key]} if key in items else {})}
        )
        doc_rows = [row for row in rows if row["no"] == doc_no]
        sizes = [len(row["value"].encode()) for row in doc_rows]
        assert (
            "".join(row["value"] for row in doc_rows) == expected[doc_no]
            and max(sizes) < 560
        )
        assert [row["byte_offset"] for row in doc_rows] == [0, *accumulate(sizes[:-1])]
        assert {row["total_bytes"] for row in doc_rows} == {sum(sizes)}

    stored = create_df(spark, rows + rows[:9], fragments.schema).filter(
        "no != 1 OR byte_offset > 0"
    )
    assert set(bag(reassemble_fragments(stored, ["no"]))) == set(
        (expected | {1: None}).items()
    )
