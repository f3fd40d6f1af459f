"""Salts and hash-partition arithmetic."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_salt(df: DataFrame, key: str, hot: Sequence, buckets: int,
             columns: Sequence[str] | None = None) -> Column:
    """Salt in 0..buckets-1 for rows of a hot key, 0 otherwise.

    The salt is a hash of the row's own values, so reruns and retried tasks
    give the same salt for the same row.
    """
    cols = list(columns or df.columns)
    h = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in cols]), F.lit(buckets)).cast("int")
    if not hot:
        return F.lit(0).cast("int")
    return F.when(F.col(key).isin(list(hot)), h).otherwise(F.lit(0)).cast("int")


def hash_partition(c, n: int) -> Column:
    """Partition Spark's ``repartition(n, c)`` sends a row to: pmod(murmur3(c), n)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.pmod(F.hash(col), F.lit(n)).cast("int")
