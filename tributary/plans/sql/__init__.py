"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<name>.sql`` file reads the typed feeds by their table names and may
refer to the silver and gold building blocks (``fact_claims``, ``dim_patients``,
...) as if they were tables; :func:`reference_sql` adds those as CTEs.  The SQL
is a plain, single-machine statement of the rules, kept as an independent check
of the distributed plans.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent

#: Building blocks other statements may refer to, in dependency order.
BLOCKS = ("fact_claims", "dim_patients", "dim_providers", "claim_status_versions",
          "gold_claim_kpis", "gold_claims_by_provider", "gold_patients_current",
          "gold_patient_insurance_changes", "report_monthly_trend")


def statement(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text().strip().rstrip(";")


def names() -> list[str]:
    """Every query with reference SQL (building blocks included)."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def _uses(sql: str, block: str) -> bool:
    return re.search(rf"\b(FROM|JOIN)\s+{block}\b", sql) is not None


def reference_sql(name: str) -> str:
    """The self-contained statement for ``name``, with the blocks it needs as CTEs."""
    body = statement(name)
    needed: list[str] = []

    def visit(sql: str) -> None:
        for block in BLOCKS:
            if block != name and block not in needed and _uses(sql, block):
                visit(statement(block))
                needed.append(block)

    visit(body)
    if not needed:
        return body
    ctes = ",\n".join(f"{b} AS (\n{statement(b)}\n)" for b in needed)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
