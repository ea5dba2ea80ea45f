"""Tests that the project structure matches the documentation."""

import re
from pathlib import Path

import pytest

from tripstrata.plans.catalog import all_queries

ROOT = Path(__file__).parents[1]
LAYERS = [
    "functions",
    "sources",
    "operators",
    "trips",
    "models",
    "jobs",
    "streaming",
    "plans",
]


@pytest.mark.parametrize("layer", LAYERS)
def test_package_does_not_import_higher_layers(layer):
    source = "".join(
        path.read_text() for path in (ROOT / "tripstrata" / layer).glob("*.py")
    )
    imported = set(re.findall(r"^from tripstrata\.(\w+)", source, re.MULTILINE))
    assert imported.isdisjoint(LAYERS[LAYERS.index(layer) + 1 :])


def test_documentation_lists_every_query():
    documented = re.findall(
        r"^\| `(\w+)`", (ROOT / "docs" / "queries.md").read_text(), re.MULTILINE
    )
    assert documented == list(all_queries())


def test_llm_package_is_not_imported_by_other_packages():
    other_modules = [
        path
        for path in (ROOT / "tripstrata").rglob("*.py")
        if path.parent.name != "llm"
    ]
    assert not [path for path in other_modules if "tripstrata.llm" in path.read_text()]
