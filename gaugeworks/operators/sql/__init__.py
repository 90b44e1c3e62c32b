"""Reference SQL (DuckDB dialect) stating what some queries return.

Each file is named for the result it computes and reads the stored tables
as views under their own names.  The test suite runs the Spark operators and
these statements over the same tables and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
