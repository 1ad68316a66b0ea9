"""Reference SQL for the jobs whose result plain SQL can state.

Each ``<job>.sql`` file computes the same rows as the job of that name in
:mod:`recordflow.jobs`, over the stored tables registered as views under
their table names. The statements are written for DuckDB and serve as an
independent check of the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
