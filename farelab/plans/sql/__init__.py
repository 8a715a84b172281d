"""Expected-result SQL of the jobs whose result plain SQL can state.

Each `<job>.sql` file computes, over the raw tables registered as views
under their own names, what the job of the same name returns. The tests
run these statements in DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """Map of job name to its expected-result SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
