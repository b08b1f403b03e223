"""Check that the documentation lists every command and query."""

from pathlib import Path

from paysieve.cli import COMMANDS
from paysieve.plans.catalog import QUERIES

ROOT = Path(__file__).parent.parent


def test_readme_lists_every_command():
    readme = (ROOT / "README.md").read_text()
    assert [
        command.name for command in COMMANDS if f"`{command.name}`" not in readme
    ] == []


def test_docs_list_every_query():
    query_docs = (ROOT / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []
