"""One-dimensional k-means per group (Lloyd's algorithm) on a value histogram.

Values are whole multiples of a small step, so a group has a bounded number of
distinct ones and its histogram fits in one task, however many cells it counts.
Sorted values make every cluster a range, and running sums in whole numbers give
its mean exactly. Rounds go on until no value changes its cluster; each one
lowers the total squared distance, so they end. A cluster that loses all its
values is replaced by splitting the one with the largest squared distance.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Gradients are half of a difference of heights, which are multiples of 1/256 metre.
STEPS = 512


def _split(cuts: list[int], units: np.ndarray, n: np.ndarray) -> list[int]:
    """Add a cut at the mean of the range with the largest squared distance that has two values."""
    def spread(a: int, b: int) -> float:
        mean = np.average(units[a:b], weights=n[a:b])
        return float((n[a:b] * (units[a:b] - mean) ** 2).sum())

    a, b = max(((a, b) for a, b in zip(cuts, cuts[1:]) if b - a > 1), key=lambda r: spread(*r))
    mean = np.average(units[a:b], weights=n[a:b])
    return sorted([*cuts, min(b - 1, max(a + 1, int(np.searchsorted(units, mean, "right"))))])


def fixed_point(units: np.ndarray, n: np.ndarray, k: int) -> list[int]:
    """Cuts between min(k, len(units)) non-empty ranges of ascending values, each value nearest to its own mean.

    A value exactly between two means belongs to the lower one.
    """
    k = min(k, len(units))
    total, count = np.r_[0, np.cumsum(units * n)].tolist(), np.r_[0, np.cumsum(n)].tolist()
    shares = np.searchsorted(count[1:], [count[-1] * j // k for j in range(1, k)], "right")
    cuts = sorted({0, len(units), *(int(s) for s in shares if 0 < s < len(units))})
    while True:
        while len(cuts) < k + 1:
            cuts = _split(cuts, units, n)
        means = [Fraction(total[b] - total[a], count[b] - count[a]) for a, b in zip(cuts, cuts[1:])]
        middles = [(low + high) / 2 for low, high in zip(means, means[1:])]
        new = [0, *(int(np.searchsorted(units, m.numerator // m.denominator, "right")) for m in middles), len(units)]
        if new == cuts:
            return cuts
        cuts = sorted(set(new))


def lloyd(cells: DataFrame, group: str, value: str, k: int = 6) -> DataFrame:
    """group, group_id, centre, n_cells, min_v, max_v at a k-means fixed point; nulls take no part.

    `value` holds multiples of 1 / STEPS. A group with fewer than k distinct
    values gets one cluster for each.
    """
    counts = cells.where(F.col(value).isNotNull()).groupBy(
        F.col(group).alias("part"), F.round(F.col(value) * STEPS).cast("long").alias("unit")).agg(F.count(F.lit(1)).alias("n"))

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("unit")
        units, n = rows["unit"].to_numpy(), rows["n"].to_numpy()
        cuts = fixed_point(units, n, k)
        ranges = list(zip(cuts, cuts[1:]))
        return pd.DataFrame({
            "part": rows["part"].iloc[0], "group_id": range(len(ranges)),
            "centre": [int((units[a:b] * n[a:b]).sum()) / (int(n[a:b].sum()) * STEPS) for a, b in ranges],
            "n_cells": [n[a:b].sum() for a, b in ranges],
            "min_v": [units[a] / STEPS for a, _ in ranges], "max_v": [units[b - 1] / STEPS for _, b in ranges]})

    kind = dict(cells.dtypes)[group]
    found = counts.groupBy("part").applyInPandas(
        solve, f"part {kind}, group_id int, centre double, n_cells long, min_v double, max_v double")
    return found.withColumnRenamed("part", group)
