"""Reference implementations of the reporting jobs in plain DuckDB SQL over the stored tables.

These define the metrics and are written for readability rather than scale. A statement may
reference the views in ``views/``, and views may reference other views.
"""

from __future__ import annotations

import re
from importlib.resources import files
from importlib.resources.abc import Traversable


def load_statements() -> dict[str, str]:
    """Map each job name to its SQL statement, with referenced views inlined as CTEs."""
    views = _read_sql_files(files(__name__) / "views")

    def inline_views(statement: str) -> str:
        referenced_views = [
            name for name in views if re.search(rf"\b{name}\b", statement)
        ]
        ctes = ",\n".join(
            f"{name} AS (\n{inline_views(views[name])})" for name in referenced_views
        )
        return (
            f"WITH {ctes}\nSELECT * FROM (\n{statement})"
            if referenced_views
            else statement
        )

    return {
        job: inline_views(statement)
        for job, statement in _read_sql_files(files(__name__)).items()
    }


def _read_sql_files(folder: Traversable) -> dict[str, str]:
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda entry: entry.name)
        if entry.name.endswith(".sql")
    }
