"""Discovery of the predefined queries by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from clicktally import queries


@dataclass(frozen=True)
class Query:
    """A query function and its DuckDB SQL equivalent, if it can be expressed in SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        return inspect.getdoc(self.run).partition("\n")[0]


def all_queries() -> dict[str, Query]:
    """Return a ``Query`` for each public function in this package that takes ``(spark, data_dir)``, keyed by name."""
    modules = [
        import_module(module_info.name)
        for module_info in iter_modules(queries.__path__, f"{queries.__name__}.")
    ]
    return {
        name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
