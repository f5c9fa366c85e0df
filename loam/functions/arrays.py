"""Column functions for score vectors: the best position and the log of summed exponentials."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def argmax_first(a: Column) -> Column:
    """0-based position of the largest value; the first wins ties."""
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")


def log_sum_exp(a: Column) -> Column:
    """``ln(sum(e^x))`` of an array; subtracting the largest value first keeps large scores from overflowing."""
    m = F.array_max(a).cast("double")
    return m + F.ln(F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, x: acc + F.exp(x.cast("double") - m)))
