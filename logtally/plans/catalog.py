"""Registry of plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from logtally.plans import (
    bank,
    chains,
    colors,
    customers,
    operations,
    profiles,
    purchases,
    words,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (
        words,
        colors,
        bank,
        profiles,
        purchases,
        customers,
        operations,
        chains,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
