"""DuckDB SQL stating what each exactly-defined query returns.

The SQL files sit beside the code they describe, in the ``sql`` folder of its
package; each reads the incident tables registered as views under their table names.  Approximate queries (quantiles, distinct estimates) and jobs with a
processing-time column have no entry; tests check those another way.
"""

from __future__ import annotations

from importlib import resources

_FOLDERS = ["sources/sql", "operators/sql", "plans/sql", "streaming/sql"]


def load_oracles() -> dict[str, str]:
    root = resources.files("incidentflow")
    out: dict[str, str] = {}
    for folder in _FOLDERS:
        for entry in sorted(root.joinpath(folder).iterdir(), key=lambda p: p.name):
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out


ORACLE_SQL: dict[str, str] = load_oracles()
