"""Rendering labelled records as one line of text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def float_text(value: Column) -> Column:
    """A ratio as a 32-bit float in its shortest round-trip text; null gives 'NaN'.

    Spark renders floats like the JVM does: ``0.0``, ``0.33333334``, ``5.0E-4``.
    """
    return F.coalesce(value.cast("float").cast("string"), F.lit("NaN"))


def result_line(id_col: Column, text: Column, pos: Column, neg: Column, label: Column) -> Column:
    """``(id,text,pos,neg,label)`` with CR and LF in the text turned into spaces."""
    flat = F.translate(text, "\r\n", "  ")
    return F.concat(
        F.lit("("),
        F.concat_ws(",", id_col.cast("string"), flat, float_text(pos), float_text(neg), label),
        F.lit(")"),
    )
