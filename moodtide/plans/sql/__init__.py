"""DuckDB SQL stating the expected result of the jobs that have a plain
SQL statement, over views named like the stored tables.  Used to check the
Spark jobs against an independent engine."""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
