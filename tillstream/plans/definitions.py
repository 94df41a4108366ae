"""Reference SQL definitions of the query results, in the DuckDB dialect.

They favor readability over scalability and share no code with the jobs, so they serve as an
independent check. A definition may use the relations defined in ``shared_relations.sql``.
"""

from __future__ import annotations

from importlib.resources import files
from importlib.resources.abc import Traversable


def _find_definition_files() -> dict[str, Traversable]:
    area_dirs = (entry for entry in files(__package__).iterdir() if entry.is_dir())
    sql_files = (
        entry
        for area_dir in area_dirs
        for entry in area_dir.iterdir()
        if entry.name.endswith(".sql")
    )
    return {entry.name.removesuffix(".sql"): entry for entry in sql_files}


def list_defined_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    return sorted(_find_definition_files())


def inline_shared_relations(select_sql: str) -> str:
    """Prepend the shared relations to a statement so that it depends only on the raw tables."""
    shared_sql = (
        files(__package__).joinpath("shared_relations.sql").read_text(encoding="utf-8")
    )
    return f"{shared_sql}\nSELECT * FROM (\n{select_sql}\n)"


def load_definition(name: str) -> str:
    """Load the self-contained SQL statement for a query."""
    return inline_shared_relations(
        _find_definition_files()[name].read_text(encoding="utf-8")
    )
