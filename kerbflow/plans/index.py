"""Look up built-in jobs and their reference SQL by name."""

import inspect
from collections.abc import Callable, Sequence
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from kerbflow.plans import (
    cameras,
    enrichment,
    fleet,
    incidents,
    ingest,
    lake,
    live,
    models,
    movement,
    quality,
    weather,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    lake,
    enrichment,
    live,
    quality,
    fleet,
    movement,
    cameras,
    incidents,
    weather,
    models,
)
_SQL_DIR = files("kerbflow.plans") / "sql"
_USES_PREFIX = "-- uses:"


def jobs() -> dict[str, Job]:
    """Return all built-in jobs, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def list_jobs_with_sql() -> list[str]:
    """Return the names of the jobs that have a reference SQL file."""
    return [name for name in jobs() if (_SQL_DIR / f"{name}.sql").is_file()]


def load_reference_sql(name: str) -> str:
    """Load the reference DuckDB query for job ``name``. The query expects views named after the input tables.

    A ``-- uses: a, b`` header on the first line includes the CTEs from ``sql/shared/a.sql`` and ``sql/shared/b.sql``.
    """
    statement = (_SQL_DIR / f"{name}.sql").read_text()
    if not statement.startswith(_USES_PREFIX):
        return statement
    header, _, body = statement.partition("\n")
    return with_shared_ctes(
        body,
        [cte_file.strip() for cte_file in header.removeprefix(_USES_PREFIX).split(",")],
    )


def with_shared_ctes(statement: str, cte_files: Sequence[str]) -> str:
    """Prepend the CTEs from the named files in ``sql/shared`` to ``statement``."""
    ctes = ",\n".join(
        (_SQL_DIR / "shared" / f"{cte_file}.sql").read_text().strip()
        for cte_file in cte_files
    )
    return f"WITH\n{ctes}\nSELECT * FROM (\n{statement})"
