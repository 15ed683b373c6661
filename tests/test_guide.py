"""Check that the query documentation stays in sync with the code."""

from __future__ import annotations

import re
from pathlib import Path

from accountwire.queries.catalog import find_queries

GUIDE_PATH = Path(__file__).parents[1] / "docs" / "queries.md"


def test_every_query_is_documented_under_its_module():
    sections = re.findall(
        r"^## `(\w+)`$(.*?)(?=^## |\Z)", GUIDE_PATH.read_text(), re.M | re.S
    )
    documented = [
        (name, f"accountwire.queries.{module}")
        for module, text in sections
        for name in re.findall(r"^\| `(\w+)` \|", text, re.M)
    ]
    defined = [(name, query.__module__) for name, query in find_queries().items()]
    assert sorted(documented) == sorted(defined)
