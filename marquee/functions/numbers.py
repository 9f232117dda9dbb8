"""Column expressions for scores and factor vectors."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Round scores to this many decimals before ranking, so that floating-point summation order can't break a tie.
DECIMALS = 9


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. NaN (which Spark sorts above infinity) returns false; null returns null."""
    return F.abs(value) < math.inf


def finite_score() -> Column:
    """Return the `score` column with NaN and infinities replaced by nulls, which aggregates skip."""
    return F.when(is_finite("score"), F.col("score"))


def rounded(value: Column) -> Column:
    """Round a score to the precision used for ranking, rounding half away from zero.

    Spark's `round` converts every double to a decimal string, which costs more than computing most scores.
    """
    scaled = F.abs(value) * 10.0**DECIMALS
    scaled_int = F.floor(scaled + 0.5) * F.signum(value).cast("int")
    return F.when(scaled < 2.0**52, scaled_int / 10.0**DECIMALS).otherwise(value)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two equal-length arrays."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def is_valid_vector(vector: Column | str, size: int) -> Column:
    """Return true if the array contains exactly `size` elements, all finite.

    These checks support codegen, whereas `forall` is interpreted. The NaN check returns null if an element is null.
    """
    has_no_nan = ~F.array_contains(vector, math.nan)
    return (
        (F.size(vector) == size)
        & has_no_nan
        & is_finite(F.array_min(vector))
        & is_finite(F.array_max(vector))
    )
