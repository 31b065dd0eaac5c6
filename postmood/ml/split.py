"""Train/test splits.

``hash_split`` derives the side from the MD5 digest of the id, so it depends
on neither partitioning nor row order, survives recomputation after a lost
executor, and keeps all copies of a post on one side. ``random_split`` is the
seeded random alternative: a seeded 64-bit hash of each row's key stands in
for a random draw, so a retried task or a rerun with the same seed gives the
same sides, whatever order rows arrive in after a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN_BELOW = 70


def id_bucket(id_col: Column | str) -> Column:
    """First 8 hex digits of MD5(id in decimal), read as an unsigned number, modulo 100."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    head = F.substring(F.md5(c.cast("string")), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % 100).cast("int")


def hash_split(rows: DataFrame, id_col: str = "id", train_below: int = TRAIN_BELOW) -> DataFrame:
    """Add ``bucket`` and ``side`` ('train' when bucket < ``train_below``, else 'test')."""
    bucket = id_bucket(id_col)
    return rows.withColumn("bucket", bucket).withColumn(
        "side", F.when(F.col("bucket") < train_below, F.lit("train")).otherwise(F.lit("test"))
    )


def train_side(rows: DataFrame, id_col: str = "id") -> DataFrame:
    return rows.filter(id_bucket(id_col) < TRAIN_BELOW)


def test_side(rows: DataFrame, id_col: str = "id") -> DataFrame:
    return rows.filter(id_bucket(id_col) >= TRAIN_BELOW)


# Resolution of the uniform draw derived from a row's hash.
_DRAW_STEPS = 1 << 30


def seeded_draw(seed: int, key_cols: list[str]) -> Column:
    """A value in [0, 1) per row, uniform over rows, fixed by ``seed`` and the row's key."""
    h = F.xxhash64(F.lit(seed).cast("bigint"), *[F.col(c) for c in key_cols])
    return F.pmod(h, F.lit(_DRAW_STEPS)).cast("double") / _DRAW_STEPS


def random_split(rows: DataFrame, seed: int, train_share: float = 0.7, key_cols: list[str] | None = None) -> DataFrame:
    """Add ``side``: each row is 'train' with probability ``train_share``, in one pass.

    ``key_cols`` identify a row (default ``line_no``). The same seed on the
    same rows gives the same sides, independent of partitioning.
    """
    draw = seeded_draw(seed, key_cols or ["line_no"])
    return rows.withColumn("side", F.when(draw < train_share, F.lit("train")).otherwise(F.lit("test")))
