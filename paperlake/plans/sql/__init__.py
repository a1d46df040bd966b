"""Expected-result SQL (DuckDB dialect) stating what several jobs return.

Each ``.sql`` file is one SELECT over the landed tables, registered as views
under their own names.  Files may include shared common table expressions
with a ``-- include: <name>`` line, replaced by ``<name>.cte.sql``.  The
test suite runs them with DuckDB and compares the results with the Spark
jobs.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def load(name: str) -> str:
    """The complete SQL text of ``<name>.sql`` with its includes expanded."""
    lines = []
    for line in (HERE / f"{name}.sql").read_text().splitlines():
        if line.strip().startswith("-- include:"):
            include = line.split(":", 1)[1].strip()
            lines.append((HERE / f"{include}.cte.sql").read_text().rstrip())
        else:
            lines.append(line)
    return "\n".join(lines)


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.name.endswith(".cte.sql"))
