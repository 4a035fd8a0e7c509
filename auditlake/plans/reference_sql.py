"""Reference SQL kept beside the queries: one ``<query>.sql`` file per query in this folder.

Each file states, in DuckDB SQL over the lake's tables (views named after them), what its
query returns. Tests compare the Spark query with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("auditlake.plans")
    return {
        f.name[:-4]: f.read_text(encoding="utf-8")
        for f in folder.iterdir()
        if f.name.endswith(".sql")
    }
