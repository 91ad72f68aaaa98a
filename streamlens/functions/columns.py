"""Small helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str | int


def as_column(value: ColumnLike) -> Column:
    """Convert to a Column, treating a string as a column name and a number as a literal."""
    return F.col(value) if isinstance(value, str) else F.lit(value)


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row.

    Catalyst inlines a projected expression into every downstream filter that references it. It does
    not push filters through a generator, so ``expr`` is exploded from a single-element array.
    """
    return F.explode(F.array(expr))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]
