"""Column expressions for integer parsing and division."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, isnotnull, lit, pmod, rlike, when

# A plain decimal with at most 15 integer digits, optionally padded with spaces but no other whitespace.
_NUMBER_PATTERN = r"\A *[+-]?[0-9]{1,15}(?:[.][0-9]+)? *\z"


def is_number(column: Column | str) -> Column:
    """Check whether the string is a plain decimal. Null input yields null."""
    return rlike(column, lit(_NUMBER_PATTERN))


def whole_number(column: str) -> Column:
    """Parse a plain decimal string as bigint, rounding half away from zero. Any other input yields null."""
    return when(is_number(column), col(column).cast("decimal(16,0)").cast("bigint"))


def has_invalid_number(columns: Iterable[Column | str]) -> Column:
    """Check whether any column holds a non-null value that is not a plain decimal."""
    return reduce(
        or_, (isnotnull(column) & ~is_number(column) for column in columns), lit(False)
    )


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))
