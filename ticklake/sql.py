"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

The statements read the landed tables as views named after them
(``market_trades``, ``price_predictions``) and are used to check the Spark
jobs.  Each lives in ``operators/sql/<job>.sql``.
"""

from __future__ import annotations

from importlib import resources


def oracle_statements() -> dict[str, str]:
    folder = resources.files("ticklake.operators") / "sql"
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text()
    return out
