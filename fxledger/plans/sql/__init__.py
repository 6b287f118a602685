"""DuckDB statements that state what some jobs return, used to test them.

Each ``<job>.sql`` runs over the ledger tables registered as views under
their table names.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text stating what job ``name`` returns."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have a statement."""
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
