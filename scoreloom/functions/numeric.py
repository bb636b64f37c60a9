"""Column expressions for ratios, score bounds and error metrics."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, isnan, lit, signum, sqrt, when

# Inclusive bounds of the rating scale.
MIN_SCORE = 1.0
MAX_SCORE = 10.0


def ratio(count: Column, base: Column) -> Column:
    """Return ``count / base``. 0/0 is null, and any other division by zero is infinity with the sign of ``count``."""
    return when(base != 0, count / base).when(
        (base == 0) & (count != 0), signum(count) * math.inf
    )


def clamp_score(prediction: Column) -> Column:
    """Clamp a prediction to the rating scale without rounding it. Null and NaN pass through."""
    exceeds_max = (prediction > MAX_SCORE) & ~isnan(prediction)
    return (
        when(prediction < MIN_SCORE, MIN_SCORE)
        .when(exceeds_max, MAX_SCORE)
        .otherwise(prediction)
    )


def is_valid_score(score: Column) -> Column:
    """Return whether a score is within the rating scale, or false if it is null."""
    return coalesce(score.between(MIN_SCORE, MAX_SCORE), lit(False))


def is_finite(value: Column) -> Column:
    """Return whether a value is neither NaN nor infinite, or null if it is null."""
    return F.abs(value) < math.inf


def rmse(label: Column, prediction: Column) -> Column:
    """Compute the root mean squared error as an aggregate over the rows where both values are non-null."""
    error = label.cast("double") - prediction
    return sqrt(avg(error * error))


def array_mean(values: Column, length: int) -> Column:
    """Return the mean of a fixed-length array. The sum is unrolled because Spark has no codegen for ``aggregate``."""
    return sum(values[i] for i in range(length)) / length
