"""Tables of files that a stream keeps up to date, part by part.

A table is cut into parts, such as the hours of a feed. An update joins new
rows with the stored ones of the parts they fall into and writes those parts
anew, each as its next version; other parts aren't touched. A version appears
by the renaming of its folder, so readers see a part before or after an update
and never in between (on file systems that rename at once, such as HDFS).

The way rows are merged must not mind repetition. Then an update that was cut
short is simply done again: parts that already have it don't change.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class StoredTable:
    """Rows of ``schema`` under ``path``; ``part`` gives a row's part as a whole number.

    ``merge`` takes old and new rows of whole parts and returns the rows to
    keep. Only one writer may update a table at a time.
    """

    spark: SparkSession
    path: str
    schema: str
    part: Column
    merge: Callable[[DataFrame], DataFrame]
    _made: dict[int, list[str]] = field(default_factory=dict)

    def read(self, parts: Iterable[int] | None = None) -> DataFrame:
        """The rows of some parts, or all, each in its newest version."""
        newest = [folder for folder, _ in self._newest(parts).values()]
        return self.spark.read.schema(self.schema).parquet(*newest) if newest else self.spark.createDataFrame([], self.schema)

    def update(self, rows: DataFrame) -> list[int]:
        """Merge ``rows`` into the table; returns the parts that they fall into."""
        parts = self.parts_of(rows)
        self.write(self.merge(rows.unionByName(self.read(parts))) if parts else rows, parts)
        return parts

    def parts_of(self, rows: DataFrame) -> list[int]:
        return [row[0] for row in rows.select(self.part.cast("long")).distinct().collect()]

    def write(self, rows: DataFrame, parts: list[int]) -> None:
        """Write ``rows``, all that is to be stored of these parts, as their next version."""
        if not parts:
            return
        version = 1 + max((number for _, number in self._newest(parts).values()), default=0)
        placed = rows.withColumn("part", self.part.cast("long")).hint("rebalance", "part").withColumn("version", F.lit(version))
        placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part", "version").parquet(self.path)
        for part in parts:
            made = self._made.setdefault(part, [])
            made.append(f"{self.path}/part={part}/version={version}")
            if len(made) > 2:  # the version before stays for those who are reading it
                self._files(made[0])[0].delete(self._files(made.pop(0))[1], True)

    def _files(self, path: str):
        name = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return name.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), name

    def _newest(self, parts: Iterable[int] | None = None) -> dict[int, tuple[str, int]]:
        """The folder and number of each part's newest version."""
        wanted = "*" if parts is None else "{" + ",".join(map(str, parts)) + "}"
        files, pattern = self._files(f"{self.path}/part={wanted}/version=*")
        found: dict[int, tuple[str, int]] = {}
        for status in files.globStatus(pattern) or ():
            folder = status.getPath().toString()
            part, version = (int(name.rpartition("=")[2]) for name in folder.split("/")[-2:])
            found[part] = max(found.get(part, ("", 0)), (folder, version), key=lambda own: own[1])
        return found


def latest(rows: DataFrame, key: str, by: list[str]) -> DataFrame:
    """Of all rows with one ``key``, that with the greatest values in ``by``."""
    rest = [c for c in rows.columns if c != key and c not in by]
    return rows.groupBy(key).agg(F.max(F.struct(*by, *rest)).alias("_row")).select(key, *[F.col(f"_row.{c}") for c in (*by, *rest)]).select(rows.columns)
