"""Adding columns that are costly to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_value(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with one more column, computed once a row however many later expressions read it.

    Spark copies the expression of an ordinary column into each expression and filter that reads it,
    so a parsed document would be parsed again for each of its fields. It never does so with the
    output of ``explode``.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))
