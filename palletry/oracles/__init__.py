"""Reference SQL (DuckDB dialect) stating what some reports return, used by the tests.

Each ``<report>.sql`` file states one report.  A file that does not start with ``WITH`` continues the
views of ``shared/tables.sql``: the raw warehouse tables under one- or two-letter names, with the same
case and trailing-space folding as the loader.
"""

from __future__ import annotations

from importlib import resources


def over_tables(body: str) -> str:
    """A complete statement from the text of one report's file."""
    if body.lstrip().startswith("WITH"):
        return body
    views = resources.files(__name__).joinpath("shared", "tables.sql").read_text().rstrip()
    return f"{views}\n{body}" if body.startswith("SELECT") else f"{views},\n{body}"


def reference_sql() -> dict[str, str]:
    """Report name to SQL text, for every report's ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = over_tables(entry.read_text())
    return out
