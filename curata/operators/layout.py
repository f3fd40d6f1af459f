"""Partition layout: inspection, hash and salted repartitioning, skew profiles.

Predicted layouts use the same arithmetic as Spark's hash partitioner,
``pmod(murmur3(keys), n)``, so a candidate layout can be measured with one
aggregate instead of a trial shuffle.  Note that the hash depends on the
key's type: cast keys to the type they will have when repartitioned.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.functions.salting import row_salt


def partition_count(df: DataFrame) -> int:
    """Number of partitions of the plan, empty ones included."""
    return df.rdd.getNumPartitions()


def partition_histogram(df: DataFrame) -> DataFrame:
    """(partition_id, rows) for every non-empty partition of ``df`` as laid out."""
    return (df.groupBy(F.spark_partition_id().alias("partition_id"))
            .agg(F.count(F.lit(1)).alias("rows")))


def repartition_by(df: DataFrame, n: int, keys: Sequence[str]) -> DataFrame:
    """Full shuffle into ``n`` hash partitions on ``keys``.

    A key holding a large share of rows stays in one partition; use
    ``salted_repartition`` for skewed keys.
    """
    return df.repartition(n, *keys)


def salted_repartition(df: DataFrame, key: str, hot: Sequence, buckets: int = 64,
                       n: int = 8, salt_name: str = "salt",
                       salt_columns: Sequence[str] | None = None) -> DataFrame:
    """Add a salt (0 for cold keys) and hash-partition by (key, salt).

    Hot keys' rows spread over ``buckets`` salts, so with many more salts
    than partitions no partition holds a hot key alone.
    """
    salted = df.withColumn(salt_name, row_salt(df, key, hot, buckets, salt_columns))
    return salted.repartition(n, key, salt_name)


def coalesce_partitions(df: DataFrame, n: int) -> DataFrame:
    """At most ``n`` partitions by merging neighbours; no shuffle."""
    return df.coalesce(n)


def _key_pairs(df: DataFrame, columns: Sequence[str]) -> Column:
    return F.explode(F.array(*[F.struct(F.lit(c).alias("key_column"),
                                        F.col(c).cast("string").alias("key_value"))
                               for c in columns])).alias("kv")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(key_column, key_value, rows) for every value of every candidate column.

    One scan: each row is expanded into one (column, value) pair per
    candidate before a single aggregate, which combines map-side.
    """
    return (df.select(_key_pairs(df, columns)).select("kv.*")
            .groupBy("key_column", "key_value").agg(F.count(F.lit(1)).alias("rows")))


def _total_rows(counts: DataFrame, columns: Sequence[str]) -> Column:
    """Input row count as a scalar subquery over the value counts (no second pass over the input)."""
    return counts.filter(F.col("key_column") == F.lit(columns[0])).select(F.sum("rows")).scalar()


def hot_keys(df: DataFrame, columns: Sequence[str], min_share: float = 0.05) -> DataFrame:
    """Values whose share of rows is at least ``min_share``, per candidate column."""
    counts = value_counts(df, columns)
    total = _total_rows(counts, columns)
    return (counts
            .withColumn("share", F.col("rows") / total)
            .filter((F.col("share") >= F.lit(min_share)) & F.col("key_value").isNotNull())
            .select("key_column", "key_value", F.col("rows").cast("bigint"), F.col("share").cast("double")))


def skew_profile(df: DataFrame, columns: Sequence[str], n: int = 8) -> DataFrame:
    """How unevenly each candidate key must split the rows over ``n`` partitions.

    ``min_max_over_mean`` = top_rows / (rows / min(n, distinct_values)) is a
    lower bound on the largest-to-mean partition ratio of any layout by
    that key alone; near 1 means the key can balance well.
    """
    all_counts = value_counts(df, columns)
    total = _total_rows(all_counts, columns)
    counts = all_counts.filter(F.col("key_value").isNotNull())
    # Most frequent value; ties go to the smallest text.
    top = F.min(F.struct((-F.col("rows")).alias("neg"), F.col("key_value").alias("v")))
    prof = counts.groupBy("key_column").agg(F.count(F.lit(1)).alias("distinct_values"), top.alias("top"))
    top_rows = -F.col("top.neg")
    return prof.select(
        "key_column", F.col("distinct_values").cast("bigint"),
        F.col("top.v").alias("top_value"), top_rows.cast("bigint").alias("top_rows"),
        (top_rows / total).cast("double").alias("top_share"),
        (top_rows / (total / F.least(F.lit(n), F.col("distinct_values")))).cast("double")
        .alias("min_max_over_mean"))


def salt_bucket_trials(df: DataFrame, key: str, hot: Sequence, candidates: Sequence[int],
                       n: int, salt_columns: Sequence[str] | None = None) -> DataFrame:
    """Predicted partition sizes of a (key, salt) layout for each candidate bucket count.

    All candidates are measured in one scan: each row is expanded into one
    (buckets, partition) pair per candidate, using the partitioner's own hash.
    """
    key_col = F.col(key)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(b).alias("buckets"),
                 F.pmod(F.hash(key_col, row_salt(df, key, hot, b, salt_columns)), F.lit(n))
                 .cast("int").alias("partition_id"))
        for b in candidates])).alias("p")
    sizes = (df.select(pairs).select("p.*")
             .groupBy("buckets", "partition_id").agg(F.count(F.lit(1)).alias("rows")))
    return (sizes.groupBy("buckets")
            .agg(F.max("rows").alias("max_partition_rows"), F.sum("rows").alias("rows"))
            .select("buckets", F.col("max_partition_rows").cast("bigint"),
                    (F.col("rows") / F.lit(n)).alias("mean_partition_rows"),
                    (F.col("max_partition_rows") / (F.col("rows") / F.lit(n))).alias("max_over_mean")))


def compare_salted_layout(df: DataFrame, key: str, hot: Sequence, buckets: int, n: int,
                          salt_columns: Sequence[str] | None = None) -> DataFrame:
    """Fullest of ``n`` partitions laid out by ``key`` alone and by (key, salt), in one scan (one row)."""
    parts = {"plain": F.hash(key), "salted": F.hash(key, row_salt(df, key, hot, buckets, salt_columns))}
    place = F.explode(F.array(*[F.struct(F.lit(name).alias("layout"), F.pmod(h, F.lit(n)).alias("part"))
                                for name, h in parts.items()])).alias("p")
    sizes = df.select(place).groupBy("p.layout", "p.part").agg(F.count(F.lit(1)).alias("rows"))

    def largest(name: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("layout") == name, F.col("rows"))), F.lit(0)).alias(f"{name}_largest_rows")

    total = F.coalesce(F.sum(F.when(F.col("layout") == "plain", F.col("rows"))), F.lit(0))
    out = sizes.agg(total.alias("clean_rows"), largest("plain"), largest("salted")).withColumn(
        "mean_rows", F.col("clean_rows") / F.lit(n))

    def ratio(name: str) -> Column:
        return F.when(F.col("clean_rows") > 0, F.col(f"{name}_largest_rows") / F.col("mean_rows")).alias(f"{name}_ratio")

    return out.select(F.lit(n).alias("partitions"), "clean_rows", "mean_rows", "plain_largest_rows", ratio("plain"),
                      "salted_largest_rows", ratio("salted"))
