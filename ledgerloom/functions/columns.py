"""Evaluating an expensive column once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_evaluated(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``name`` = ``expr`` computed exactly once per row.

    The optimiser inlines a column into every later expression that reads
    it, so a parse read by three expressions would run three times. Producing
    the value from a one-element generator keeps a single evaluation: later
    projections read the generator's output and cannot be merged into it.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
