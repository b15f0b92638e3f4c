"""Fixed-threshold class schemes.

A value falls in the first class whose upper bound is strictly greater than
the value. Values at or above the last bound overflow: they get NULL by
default, or a chosen class id. NULL input always stays NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds of the six height classes, in metres.
HEIGHT_BOUNDS: tuple[float, ...] = (5.0, 100.0, 500.0, 1200.0, 2800.0, 8000.0)

# Upper bounds of the six growth (gradient) classes, in metres per pixel.
GRADIENT_BOUNDS: tuple[float, ...] = (2.0, 10.0, 50.0, 150.0, 500.0, 5000.0)


def classify(value: Column, bounds: Sequence[float], overflow: int | None = None) -> Column:
    """Class id 0..len(bounds)-1 of `value` as a chained CASE WHEN (INT)."""
    expr = None
    for class_id, bound in enumerate(bounds):
        cond = value < F.lit(float(bound))
        expr = F.when(cond, F.lit(class_id)) if expr is None else expr.when(cond, F.lit(class_id))
    if overflow is not None:
        expr = expr.when(value.isNotNull(), F.lit(int(overflow)))
    return expr.otherwise(F.lit(None)).cast("int")


def height_class(value: Column, overflow: int | None = None) -> Column:
    return classify(value, HEIGHT_BOUNDS, overflow)


def gradient_class(value: Column, overflow: int | None = None) -> Column:
    return classify(value, GRADIENT_BOUNDS, overflow)


def classify_sql(value_sql: str, bounds: Sequence[float]) -> str:
    """The same rule as SQL text, for engines reading plain SQL."""
    arms = " ".join(f"WHEN {value_sql} < {float(b)!r} THEN {i}" for i, b in enumerate(bounds))
    return f"CAST(CASE {arms} ELSE NULL END AS INTEGER)"
