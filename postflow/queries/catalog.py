"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect

from postflow.queries import (
    consuming,
    flows,
    learning,
    live,
    publishing,
    reports,
    upkeep,
)

QUERIES = {
    name: function
    for module in (publishing, consuming, flows, upkeep, reports, live, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
