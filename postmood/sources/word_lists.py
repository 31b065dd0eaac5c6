"""Word lists kept as text files, one entry per line."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.operators.lexicon import scan_lexicon


def read_word_lists(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """(``list_name``, ``word``): the distinct words of each list, from the file that ``files`` names for it.

    Files are UTF-8. A line ends at LF, CR or CR LF and at no other character.
    White space around an entry goes, and so do lines without anything else;
    comment lines stay. A missing file is an error that names it.
    """
    lines = [spark.read.text(path).select(F.lit(name).alias("list_name"), F.col("value").alias("entry")) for name, path in files.items()]
    return scan_lexicon(reduce(DataFrame.unionByName, lines))
