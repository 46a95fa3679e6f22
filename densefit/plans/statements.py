"""Loader for the SQL files stored alongside the query modules."""

from __future__ import annotations

from pathlib import Path


def load_sql_statements(folder: Path = Path(__file__).parent) -> dict[str, str]:
    """Read all ``.sql`` files under ``folder`` recursively, keyed by the matching query's name (the file stem)."""
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in sorted(folder.rglob("*.sql"))
    }
