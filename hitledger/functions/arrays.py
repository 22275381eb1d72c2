"""Helpers for building and searching array literals."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit, when
from pyspark.sql.types import ArrayType, DataType


def constant_array(elements: list, element_type: DataType) -> Column:
    """Build an array literal from numbers or JSON text, avoiding ``lit``'s JVM call per element."""
    return from_json(lit(f"[{','.join(map(str, elements))}]"), ArrayType(element_type))


def bucket_index(value: Column, bounds: list, bound_type: DataType) -> Column:
    """Count the ``bounds`` <= ``value`` by binary search. Bounds must be in ascending order."""
    bounds_array = constant_array(bounds, bound_type)

    def advance(index: Column, step: Column) -> Column:
        return index + when(
            get(bounds_array, index + step - 1) <= value, step
        ).otherwise(0)

    steps = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
    return aggregate(lit(steps or [1]), lit(0), advance)
