"""DuckDB SQL that states what some queries return, used to test them.

Each ``sql/<query>.sql`` file is one query over tables registered under their
own names; ``{staging}``, ``{customers}``, ``{feed}`` and ``{snapshots}`` expand to the
shared preludes, ``{staging_combined}`` to the staging prelude over a ``combined`` table.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


def _body(name: str) -> str:
    return "\n".join(line for line in _read(name).splitlines() if not line.startswith("--"))


def reference_sql(name: str) -> str:
    """The SQL of query ``name`` with its preludes expanded."""
    text = _body(name)
    text = text.replace("{staging_combined}", _body("_staging").replace("FROM order_lines", "FROM combined"))
    for prelude in ("staging", "customers", "feed", "snapshots"):
        text = text.replace(f"{{{prelude}}}", _body(f"_{prelude}"))
    return text


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
