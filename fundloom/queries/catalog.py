"""Registry of built-in reports, keyed by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fundloom.queries import (
    checks,
    documents,
    drills,
    estimates,
    exports,
    growth,
    loads,
    models,
    performance,
    portfolio,
    prices,
    risk,
    statements,
    streams,
)

MODULES = (
    portfolio,
    prices,
    growth,
    statements,
    performance,
    risk,
    checks,
    documents,
    loads,
    exports,
    streams,
    drills,
    estimates,
    models,
)


@dataclass(frozen=True)
class Report:
    """A report function and its reference SQL, if the result can be expressed in SQL."""

    run: Callable[..., DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        """The first line of the report function's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]


REPORTS = {
    name: Report(function, getattr(module, f"{name.upper()}_SQL", None))
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
