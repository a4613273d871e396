"""Reference SQL of the queries, written the direct way for DuckDB over the same tables.

Each ``<query>.sql`` file states what the query of that name returns, without the
distribution tricks of the Spark plan; the tests run both and compare the results.
Files starting with ``_`` are shared CTE fragments: ``/*fragment*/`` in a query is replaced
by ``_fragment.sql`` and ``/*fragment:x_*/`` by the same with every ``{p}`` set to ``x_``.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"/\*(\w+)(?::(\w+))?\*/")


def _fragments() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.startswith("_") and entry.name.endswith(".sql"):
            body = "\n".join(
                line for line in entry.read_text().splitlines() if not line.startswith("--")
            )
            out[entry.name[1 : -len(".sql")]] = body
    return out


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every ``.sql`` file in this package."""
    frags = _fragments()

    def expand(m: re.Match) -> str:
        return frags[m.group(1)].replace("{p}", m.group(2) or "")

    out = {}
    for entry in resources.files(__name__).iterdir():
        name = entry.name
        if name.endswith(".sql") and not name.startswith("_"):
            out[name[: -len(".sql")]] = _INCLUDE.sub(expand, entry.read_text())
    return dict(sorted(out.items()))
