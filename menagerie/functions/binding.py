"""Let-bindings for reusing a value within a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Bind an expensive expression to a lambda variable and pass it to ``func``.

    Spark would otherwise re-evaluate it for each reference in a conditional, and for each element within a lambda.
    """
    return transform(array(expr), lambda value: func(value))[0]
