"""Exact integer arithmetic for money (cents) and counts.

Spark's ``/`` yields a double; these helpers divide only numbers that are
already exact multiples, through ``DECIMAL(38,0)``, so results stay exact for
any sum that fits a ``BIGINT``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _exact_div(multiple: Column, divisor: Column) -> Column:
    return (multiple.cast("decimal(38,0)") / divisor.cast("decimal(38,0)")).cast("bigint")


def floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for b > 0."""
    return _exact_div(a - F.pmod(a, b), b)


def ratio_half_up(total: Column, count: Column) -> Column:
    """total / count rounded to the nearest integer, halves toward +inf; 0 when count is 0."""
    safe = F.when(count == 0, F.lit(1)).otherwise(count)
    rounded = floor_div(total * 2 + safe, safe * 2)
    return F.when(count == 0, F.lit(0).cast("bigint")).otherwise(rounded)


def ratio_truncated(total: Column, count: Column) -> Column:
    """total / count truncated toward zero; 0 when count is 0."""
    safe = F.when(count == 0, F.lit(1)).otherwise(count)
    quotient = _exact_div(total - total % safe, safe)
    return F.when(count == 0, F.lit(0).cast("bigint")).otherwise(quotient)
