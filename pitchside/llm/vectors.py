"""Vector columns as whole numbers, so that sums and distances are exact and alike on every cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def usable(vector: str) -> Column:
    """Whether a vector has entries and all of them are finite numbers."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def fixed_point(df: DataFrame, vector: str, name: str, factor: int, offset: int = 0) -> DataFrame:
    """Add ``name``: floor(factor * entry) + offset for each entry; rows without a usable vector go."""
    whole = F.transform(vector, lambda c: F.floor(F.lit(float(factor)) * c.cast("double")) + F.lit(offset).cast("long"))
    return df.filter(usable(vector)).withColumn(name, whole)
