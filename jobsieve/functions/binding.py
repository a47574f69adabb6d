"""Let bindings for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once regardless of how `body` references it.

    Catalyst may otherwise inline it at every reference, even in a lambda run per array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]
