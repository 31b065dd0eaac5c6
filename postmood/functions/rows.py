"""Keeping rows by a flag that is expensive to compute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_where(df: DataFrame, flag: str, columns: list[str]) -> DataFrame:
    """The ``columns`` of the rows of ``df`` whose boolean column ``flag`` is true.

    A plain ``filter`` on a derived flag is pushed below the projections that
    derive it, and the optimizer then inlines the flag's whole expression into
    the filter and evaluates it again for the output columns. Packing each
    kept row into a one-element array (null for dropped rows) and exploding it
    keeps every expression in one projection, evaluated once per row. Later
    filters on the output cannot cross the generator either.
    """
    kept = F.when(F.col(flag), F.array(F.struct(*[F.col(c) for c in columns])))
    return df.select(F.explode(kept).alias("_row")).select(*[F.col(f"_row.{c}").alias(c) for c in columns])
