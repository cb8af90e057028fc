"""Vector operations on numeric array columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    greatest,
    lit,
    size,
    sqrt,
    zip_with,
)


def is_valid_vector(vector: Column, dimensions: int) -> Column:
    """Check that the vector has ``dimensions`` elements, all finite and at least one nonzero."""
    max_abs = greatest(array_max(vector), -array_min(vector))
    # A null element makes the NaN check return null, so this rejects nulls as well.
    has_no_nan_or_null = array_contains(vector, lit(math.nan).cast("float")).eqNullSafe(
        False
    )
    return (
        (size(vector) == dimensions)
        & has_no_nan_or_null
        & (max_abs > 0)
        & (max_abs < math.inf)
    )


def total(vector: Column) -> Column:
    """Sum the elements in double precision."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product in double precision."""
    return total(zip_with(left, right, lambda a, b: a.cast("double") * b))


def l2_norm(vector: Column) -> Column:
    return sqrt(dot(vector, vector))


def vector_sum(vector: Column, weight: Column, dimensions: int) -> Column:
    """Aggregate function: compute the element-wise weighted sum, with map-side aggregation."""
    return array(
        *[F.sum(vector[index] * weight.cast("double")) for index in range(dimensions)]
    )
