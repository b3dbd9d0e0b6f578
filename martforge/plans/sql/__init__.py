"""DuckDB reference SQL for reports whose result SQL can state exactly.

Each ``<report>.sql`` reads the input tables under their own names and returns the same
rows as the Spark report of that name; tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
