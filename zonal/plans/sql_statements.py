"""SQL statements that state the results of the tabular queries, for checking them in another engine.

The ``sql/`` folder holds one DuckDB statement per result, named for what it
computes, over views named like the raw tables (``mutations``, ``rent_refs``,
...). A file whose first line reads ``-- needs: a, b`` uses the cleaned tables
defined by the files ``a.sql`` and ``b.sql``; :func:`sql_statement` prefixes
them as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _needs(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- needs:"):
        return [n.strip() for n in first[len("-- needs:"):].split(",") if n.strip()]
    return []


def sql_statement(name: str) -> str:
    """Standalone statement for ``name``, with the cleaned tables it needs inlined."""
    text = _read(name)
    ctes, seen = [], set()

    def add(dep: str) -> None:
        if dep in seen:
            return
        body = _read(dep)
        for d in _needs(body):
            add(d)
        seen.add(dep)
        ctes.append(f"{dep} AS (\n{body.strip()}\n)")

    for dep in _needs(text):
        add(dep)
    body = "\n".join(line for line in text.strip().splitlines() if not line.startswith("-- needs:"))
    if not ctes:
        return body
    if body.lstrip().upper().startswith("WITH "):
        return f"WITH {', '.join(ctes)},\n" + body.lstrip()[5:]
    return f"WITH {', '.join(ctes)}\n" + body


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
