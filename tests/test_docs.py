"""Test that the documentation stays in sync with the code."""

from __future__ import annotations

import re
from pathlib import Path

from chainloom.queries.catalog import discover_queries


def test_every_query_is_documented_with_its_docstring_summary():
    markdown = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    documented = dict(re.findall(r"^\| `(\w+)` \| (.*?) \|", markdown, re.MULTILINE))
    assert documented == {
        name: query.__doc__.splitlines()[0]
        for name, query in discover_queries().items()
    }
