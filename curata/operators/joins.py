"""Joins of a fact table to a dimension, with an explicit choice of strategy.

``auto`` gives no hint: Spark broadcasts the dimension if its size in bytes is
below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.  Keys of different integer widths are
compared by value (the narrower side is widened).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.functions.salting import row_salt

STRATEGIES = ("auto", "broadcast", "merge", "shuffle_hash", "shuffle_merge")

def _dim_side(dim: DataFrame, dim_key: str, key_alias: str) -> DataFrame:
    others = [c for c in dim.columns if c != dim_key]
    return dim.select(F.col(dim_key).alias(key_alias), *others)


def _hinted(dim: DataFrame, strategy: str) -> DataFrame:
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy!r}; choose from {STRATEGIES}")
    if strategy == "broadcast":
        return F.broadcast(dim)
    if strategy == "auto":
        return dim
    return dim.hint(strategy)


def enrich(fact: DataFrame, dim: DataFrame, fact_key: str = "product_id",
           dim_key: str = "product_id", how: str = "left", strategy: str = "auto",
           keep_dim_key: str | None = None) -> DataFrame:
    """Attach the dimension's non-key columns to each fact row.

    ``strategy`` picks the physical join: ``broadcast`` (dimension sent whole
    to every task, fact not shuffled), ``merge`` (both sides shuffled and
    sorted), ``shuffle_hash`` (both shuffled, dimension hashed per
    partition) or ``auto``.  ``keep_dim_key`` names an output column holding
    the matched dimension key (NULL when unmatched).
    """
    kalias = "__dim_key"
    d = _hinted(_dim_side(dim, dim_key, kalias), strategy)
    dtype = dim.schema[dim_key].dataType
    joined = fact.join(d, F.col(fact_key).cast(dtype) == F.col(kalias), how)
    extra = [F.col(kalias).alias(keep_dim_key)] if keep_dim_key else []
    others = [c for c in dim.columns if c != dim_key]
    return joined.select(*[F.col(f"`{c}`") for c in fact.columns], *extra, *others)


def hot_values(df: DataFrame, key: str, min_share: float) -> list:
    """Values of ``key`` holding at least ``min_share`` of the rows.

    At most ``1 / min_share`` values can qualify, so the list returned to
    the driver has a proven size bound.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be in (0, 1]")
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    # The total comes from the per-value counts, so the input is aggregated once.
    total = counts.select(F.sum("n")).scalar()
    rows = (counts.filter((F.col("n") >= total * F.lit(min_share)) & F.col(key).isNotNull())
            .select(key).collect())
    return [r[0] for r in rows]


def salted_join(fact: DataFrame, dim: DataFrame, fact_key: str = "product_id",
                dim_key: str = "product_id", hot: Sequence | None = None,
                buckets: int = 64, how: str = "left", min_share: float = 0.05,
                salt_columns: Sequence[str] | None = None) -> DataFrame:
    """Shuffle join with hot keys spread over ``buckets`` salt values.

    Fact rows of a hot key get a salt derived from their own values (stable
    across reruns); only the hot dimension rows are copied once per bucket.
    Right and full joins are rejected: they would emit an unmatched
    dimension row once per bucket.  The result equals the plain join.
    """
    if how not in ("left", "inner", "left_outer"):
        raise ValueError("salted joins support only inner and left joins")
    if hot is None:
        hot = hot_values(fact, fact_key, min_share)
    hot = list(hot)
    dtype = dim.schema[dim_key].dataType
    salted_fact = fact.withColumn("__salt", row_salt(fact, fact_key, hot, buckets, salt_columns))
    dim_side = _dim_side(dim, dim_key, "__dim_key")
    is_hot = F.col("__dim_key").isin(hot) if hot else F.lit(False)
    # Only hot dimension rows are copied, once per salt value.
    salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_dim = dim_side.withColumn("__dim_salt", F.explode(salts))
    joined = salted_fact.join(salted_dim.hint("merge"),
                              (F.col(fact_key).cast(dtype) == F.col("__dim_key"))
                              & (F.col("__salt") == F.col("__dim_salt")), how)
    others = [c for c in dim.columns if c != dim_key]
    return joined.select(*[salted_fact[f"`{c}`"] for c in fact.columns], *others)


def band_join(fact: DataFrame, bands: DataFrame, value: str,
              lower: str = "lower", upper: str = "upper") -> DataFrame:
    """Attach the band whose ``lower <= value < upper`` (NULL upper = unbounded; NaN: none).

    A non-equi join: a short band table goes to every task, so the fact side
    isn't shuffled.
    """
    v = F.col(value)
    # NaN compares above every number in Spark; it belongs to no band.
    cond = ~F.isnan(v) & (v >= bands[lower]) & (bands[upper].isNull() | (v < bands[upper]))
    return fact.join(bands, cond, "inner")


def join_on(left: DataFrame, right: DataFrame, on: Column | str | list, how: str = "inner",
            strategy: str = "auto") -> DataFrame:
    """Generic join with a strategy hint on the right side."""
    return left.join(_hinted(right, strategy), on, how)
