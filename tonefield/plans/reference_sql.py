"""SQL statements of what some jobs return, for checking them on another engine.

Each ``sql/<job>.sql`` file states one job's result over the raw tables as
DuckDB SQL (tables registered as views under their names).  Shared
fragments (``_*.sql``) are spliced in where a statement names them.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def _fragment(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"_{name}.sql")) as fh:
        return fh.read().strip()


def statement(job: str) -> str:
    """The SQL of one job with its fragments spliced in."""
    with open(os.path.join(SQL_DIR, f"{job}.sql")) as fh:
        text = fh.read()
    for name in ("clean_trades", "kept_filings"):
        text = text.replace("{" + name + "}", _fragment(name))
    return text


def statements() -> dict[str, str]:
    """Every job with a SQL statement."""
    return {f[:-4]: statement(f[:-4]) for f in sorted(os.listdir(SQL_DIR))
            if f.endswith(".sql") and not f.startswith("_")}
