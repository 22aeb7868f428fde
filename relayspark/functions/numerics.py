"""Numbers written to the catalogue: missing values become zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def default_zero(c: Column, type_: str = "decimal(12,2)") -> Column:
    """Null or empty text becomes 0; anything else is converted to ``type_``.

    Empty text is turned into null before the conversion, because casting
    ``''`` to a number fails under ANSI mode.
    """
    as_text = c.cast("string")
    return F.coalesce(F.nullif(as_text, F.lit("")).cast(type_), F.lit(0).cast(type_))
