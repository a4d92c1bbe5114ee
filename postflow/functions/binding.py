"""Let bindings for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once no matter how often it is referenced."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
