"""Registry of queries and the reference SQL that defines their expected results."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame

# Every public function in these modules takes a SparkSession and a data directory.
QUERY_MODULES = (
    "models.queries",
    "marts.queries",
    "reports.queries",
    "audits.queries",
    "analysis.queries",
    "learning.queries",
    "plans.queries",
    "streaming.queries",
    "models.steps",
    "marts.steps",
)


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    registry = {}
    for module_name in QUERY_MODULES:
        module = import_module(f"{__package__}.{module_name}")
        for function in filter(inspect.isfunction, vars(module).values()):
            if (
                function.__module__ == module.__name__
                and not function.__name__.startswith("_")
            ):
                registry[function.__name__] = function
    return registry


def sql_files() -> dict[str, Path]:
    """Return the paths of the reference SQL files (DuckDB dialect), keyed by name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def read_sql(path: Path) -> str:
    """Read a SQL file, recursively inlining each ``$name`` reference as a subquery."""
    template = Template(path.read_text(encoding="utf-8"))
    sql_paths = sql_files()
    return template.substitute(
        {name: f"({read_sql(sql_paths[name])})" for name in template.get_identifiers()}
    )
