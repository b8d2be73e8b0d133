"""Tests that every command and query is documented."""

from pathlib import Path

from tallyloom.commands import COMMANDS
from tallyloom.plans.catalog import all_queries

REPO_ROOT = Path(__file__).parents[1]


def test_readme_lists_every_command():
    readme = (REPO_ROOT / "README.md").read_text("utf-8")
    assert [name for name in COMMANDS if f"`{name}`" not in readme] == []


def test_every_query_is_documented():
    query_docs = (REPO_ROOT / "docs" / "queries.md").read_text("utf-8")
    assert [name for name in all_queries() if f"| `{name}` |" not in query_docs] == []
