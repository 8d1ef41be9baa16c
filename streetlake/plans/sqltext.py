"""SQL texts kept beside the jobs: the same results stated in plain SQL over the record tables.

Each file in ``plans/sql`` computes one report directly from the record tables
(views named like the tables), decoding values with DuckDB's JSON functions. They
serve as independent statements of what a job returns.
"""

from __future__ import annotations

import os

_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def sql_text(name: str) -> str:
    with open(os.path.join(_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
