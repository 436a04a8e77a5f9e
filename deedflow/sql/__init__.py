"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``<job>.sql`` file is written in plain analytical SQL over the input
tables (``mutation_lines``, ``landing_files``) and states what the job of the
same name returns.  Most files continue the CTE list of ``fact_chain.sql``
(staging, residential sales, id ranking, fact, aggregate and the default
report filter), those of ``DEED_QUERIES`` also that of ``deed_chain.sql`` (deeds
and single homes).  The test suite runs them on an embedded engine and compares
the rows with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Files that read the input tables directly instead of continuing the chain.
STANDALONE = {"route_files_to_tables", "normalise_headers"}

# Files that go on from deeds or single homes.
DEED_QUERIES = {"deed_sales_fact", "home_price_index", "comparable_sales"}

CHAINS = {"fact_chain", "deed_chain"}


def reference_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in CHAINS)


def reference_sql(name: str) -> str:
    """The full SQL text of the reference query ``name``."""
    body = (_HERE / f"{name}.sql").read_text()
    if name in STANDALONE:
        return body
    chains = ["fact_chain", "deed_chain"] if name in DEED_QUERIES else ["fact_chain"]
    return "".join((_HERE / f"{chain}.sql").read_text().rstrip() + "\n" for chain in chains) + body
