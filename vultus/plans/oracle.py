"""Reference SQL for the jobs whose results plain SQL can state.

Each ``sql/<job>.sql`` file computes, over the input tables registered as
views under their own names, the rows the job of that name returns.  The
tests run them with DuckDB and compare.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file beside this module."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name)) as fh:
                out[name[: -len(".sql")]] = fh.read()
    return out
