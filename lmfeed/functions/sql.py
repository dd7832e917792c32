"""Spark SQL expression helpers. All return SQL strings except ``named``, which returns Columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg`` from ``name="SQL expression"`` pairs."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def quoted(name: str) -> str:
    """Quote a column name with backticks so that it can contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def array_literal(numbers: Iterable[int], element_type: str = "int") -> str:
    """Build a SQL array literal from integers."""
    return f"cast(array({', '.join(str(int(n)) for n in numbers)}) AS array<{element_type}>)"


def is_finite(expression: str) -> str:
    """Build a predicate that is true for finite doubles and false for null, NaN and infinities."""
    return f"coalesce(abs({expression}) < double('inf'), false)"


def ceil_div(dividend: str, divisor: str) -> str:
    """Build a ceiling division that is exact for every bigint. The divisor must be positive."""
    return f"(({dividend}) div ({divisor}) + if(({dividend}) % ({divisor}) > 0, 1, 0))"


def micros_between(
    timestamp: str, since: str = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
) -> str:
    """Compute microseconds between two ``timestamp_ntz`` values, ignoring the session time zone."""
    return f"bigint(cast({timestamp} - {since} AS decimal(18, 6)) * 1000000)"


def from_micros(microseconds: str) -> str:
    """Convert Unix epoch microseconds to ``timestamp_ntz``, ignoring the session time zone."""
    return f"(TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL 1 MICROSECOND * ({microseconds}))"


def has_null(numbers: str) -> str:
    """Build a predicate that is true if a numeric array is null or contains a null.

    Searching for an absent value with ``array_contains`` returns null in exactly those cases and,
    unlike ``exists``, supports codegen.
    """
    return f"(array_contains(array_remove({numbers}, 0), 0) IS NULL)"
