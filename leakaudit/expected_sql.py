"""Expected-result SQL for DuckDB, one file per query, kept beside the operators it checks.

Each ``<query>.sql`` states in plain SQL what the query of that name returns,
over views named after the source tables. Tests run both and compare. Queries
that must return the same rows share a file, and the audit of a company's own
exports is the SQL of the findings over ``mapped_exports.sql``.
"""

from __future__ import annotations

import re
from importlib import resources

SQL_PACKAGES = ("leakaudit.operators",)

#: Query: the query whose rows it must return too.
SAME_ROWS = {
    "audit_build": "findings",
}

_READERS = {
    "day_of": r"""CASE WHEN regexp_full_match(trim({0}, ' '), '[0-9]{{2}}\.[0-9]{{2}}\.[0-9]{{4}}')
        THEN TRY_CAST(substr(trim({0}, ' '), 7, 4) || '-' || substr(trim({0}, ' '), 4, 2) || '-' || substr(trim({0}, ' '), 1, 2) AS DATE) END""",
    "amount_of": r"""CASE WHEN regexp_full_match(trim({0}, ' '), '-?([0-9]+|[0-9]{{1,3}}(\.[0-9]{{3}})+),[0-9]{{2}}')
        THEN TRY_CAST(replace(replace(trim({0}, ' '), '.', ''), ',', '.') AS DECIMAL(18,2)) END""",
}


def _over_exports(mapped: str, invoices: str, query: str) -> str:
    """A query over the tables that the exports are mapped to."""
    for name, reader in _READERS.items():
        mapped = re.sub(rf"{name}\(([\w.]+)\)", lambda call: f"({reader.format(call[1])})", mapped)
    return f"{mapped}invoices AS ({invoices})\nSELECT DISTINCT * FROM ({query})"


def expected_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for package in SQL_PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text()
    out |= {name: out[same] for name, same in SAME_ROWS.items()}
    return dict(sorted(out.items()))
