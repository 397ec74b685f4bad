"""Look up plans by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gateclock.plans import (
    airlines,
    airports,
    corrections,
    deliveries,
    distributions,
    headline,
    maps,
    network,
    operations,
    predictions,
    quality,
    routes,
    search,
    streams,
)

_TOPICS = (
    deliveries,
    headline,
    routes,
    maps,
    search,
    quality,
    corrections,
    airlines,
    airports,
    operations,
    distributions,
    network,
    predictions,
    streams,
)


@dataclass(frozen=True)
class Plan:
    """A named query with a one-line description and optional reference SQL."""

    topic: str
    run: Callable[..., DataFrame]
    purpose: str
    sql: str | None

    @property
    def takes_store(self) -> bool:
        """Whether the plan takes a `store_dir`."""
        return "store_dir" in inspect.signature(self.run).parameters


def all_plans() -> dict[str, Plan]:
    """Return all plans keyed by name, in topic order."""
    return {
        name: Plan(
            topic=module.__name__.rpartition(".")[2],
            run=function,
            purpose=inspect.getdoc(function).splitlines()[0],
            sql=getattr(module, f"{name.upper()}_SQL", None),
        )
        for module in _TOPICS
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
