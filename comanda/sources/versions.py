"""Versioned data folders whose tables are replaced atomically without interrupting readers.

Each replacement is published atomically as a new numbered data folder under ``versions``. Readers
use the highest version number, so they never see a mix of old and new tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from comanda.sources.folders import Folder


def versions(root: Folder) -> list[Folder]:
    """List the published versions under ``root``, oldest first."""
    return [root / "versions" / name for name in (root / "versions").children()]


def resolve_current_version(root: Folder) -> Folder:
    """Return the data folder to read: the latest version, or ``root`` itself if there is none."""
    return [root, *versions(root)][-1]


def replace(root: Folder, source_id: str, tables: Mapping[str, DataFrame]) -> Folder:
    """Publish ``tables`` as the next version, unless the latest has the same ``source_id``."""
    existing = versions(root)
    if existing and existing[-1].path.endswith(f"-{source_id}"):
        return existing[-1]
    version_number = (
        int(existing[-1].path.rpartition("/")[2].partition("-")[0]) + 1
        if existing
        else 0
    )
    version_folder = root / "versions" / f"{version_number:09d}-{source_id}"
    version_folder.save_together(tables)
    return version_folder
