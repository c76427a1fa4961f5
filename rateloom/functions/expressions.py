"""General helpers for building column expressions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row no matter how often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def map_lookup(mapping: Mapping, key: Column) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is missing."""
    return F.try_element_at(
        F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair)), key
    )
