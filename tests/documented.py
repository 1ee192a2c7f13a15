"""Parse each query's documented result schema from docs/queries.md."""

import re
from pathlib import Path
from typing import NamedTuple

_QUERY_DOCS_PATH = Path(__file__).parents[1] / "docs" / "queries.md"


class DocumentedSchema(NamedTuple):
    columns: list[tuple[str, str]]
    key: list[str]


def load_documented_schemas() -> dict[str, DocumentedSchema]:
    _, *sections = _QUERY_DOCS_PATH.read_text(encoding="utf-8").split("\n### ")
    return {
        section.split()[0]: DocumentedSchema(
            columns=[
                tuple(column.split()) for column in _parse_list_item(section, "Columns")
            ],
            key=_parse_list_item(section, "Key"),
        )
        for section in sections
    }


def _parse_list_item(section: str, label: str) -> list[str]:
    item = (
        section.partition(f"\n- {label}: ")[2].partition("\n- ")[0].partition("\n\n")[0]
    )
    return re.findall("`([^`]+)`", item)
