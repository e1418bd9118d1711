"""Helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, also where `use` names it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each entry of an array combined with all before it, such as running sums or maxima.

    Every step doubles how far back an entry reaches, so n entries take n log n steps. (Appending to
    an array entry by entry copies it each time.) Arrays may have up to 2^30 entries.
    """
    steps = F.lit([1 << k for k in range(30)])
    further = lambda v, s: F.concat(F.slice(v, 1, s), F.zip_with(F.slice(v, 1, F.size(v) - s), F.slice(v, s + 1, F.size(v) - s), combine))
    return let(values, lambda start: F.aggregate(F.filter(steps, lambda s: s < F.size(start)), start, further))
