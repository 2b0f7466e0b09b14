"""Text helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(col: Column | str) -> Column:
    """The loader's falsy default for text: an empty string becomes NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(c, F.lit(""))
