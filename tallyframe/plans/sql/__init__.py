"""Reference results of the reports, written as DuckDB SQL over the input tables.

Each ``<report>.sql`` states what the report returns in plain SQL, mostly in
the long form (self-joins, per-day balances, every pair listed) so that the
Spark versions' shortcuts are checked against it.  A file may start with
``-- needs: <other report>`` lines; :func:`reference_sql` then provides those
reports as named relations.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the reports that have a reference SQL file."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )


def reference_sql(name: str) -> str:
    """Runnable SQL for report ``name``, with the reports it needs as common table expressions."""
    text = _read(name)
    needs = [line.split(":", 1)[1].strip() for line in text.splitlines() if line.startswith("-- needs:")]
    if not needs:
        return text
    ctes = ",\n".join(f"{dep} AS (\n{reference_sql(dep)}\n)" for dep in needs)
    return f"WITH {ctes}\nSELECT * FROM (\n{text}\n) AS report"
