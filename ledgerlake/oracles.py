"""Reference SQL kept beside the operators it checks.

Each ``<job>.sql`` file next to an operator module states, in plain SQL over
the input tables (one view per table name), what that job returns. Tests run
it with DuckDB and compare the rows with the Spark job.
"""

from __future__ import annotations

import os

_PACKAGE = os.path.dirname(os.path.abspath(__file__))


def _sql_files():
    for folder, _, files in os.walk(_PACKAGE):
        for name in files:
            if name.endswith(".sql"):
                yield name[:-4], os.path.join(folder, name)


def reference_sql(job: str) -> str | None:
    for name, path in _sql_files():
        if name == job:
            with open(path) as fh:
                return fh.read()
    return None


def reference_sql_all() -> dict[str, str]:
    out = {}
    for name, path in sorted(_sql_files()):
        with open(path) as fh:
            out[name] = fh.read()
    return out
