"""DuckDB SQL that states what each deterministic query returns, used by the tests.

Each file holds the body of one query over views named after the tables. ``clean_trips_cte.sql``
defines ``clean`` (the cleaned trips) and ``t`` (clean trips plus calendar and duration
columns); bodies that use them are prefixed with it by :func:`load`.
"""

from __future__ import annotations

import re
from importlib import resources

_USES_CLEAN = re.compile(r"\b(FROM|JOIN)\s+(t|clean)\b", re.IGNORECASE)


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name != "clean_trips_cte.sql")


def load(name: str) -> str:
    """Complete SQL for one query, with the clean-trips CTE prefixed when the body uses it."""
    body = _read(name).strip()
    if not _USES_CLEAN.search(body):
        return body
    cte = "\n".join(ln for ln in _read("clean_trips_cte").splitlines() if not ln.startswith("--"))
    lines = body.splitlines()
    comments = [ln for ln in lines if ln.startswith("--")]
    rest = "\n".join(ln for ln in lines if not ln.startswith("--")).strip()
    head = "\n".join(comments + [""]) if comments else ""
    if rest.upper().startswith("WITH "):
        return f"{head}WITH {cte},\n{rest[5:]}"
    return f"{head}WITH {cte}\n{rest}"
