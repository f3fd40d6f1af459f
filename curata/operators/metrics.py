"""Business aggregates over clean orders."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def revenue_by(df: DataFrame, by: Sequence[str], measure: str = "amount",
               count_name: str = "order_count", total_name: str = "total_amount") -> DataFrame:
    """Row count and total per group (partial + final hash aggregate)."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(count_name),
                               F.sum(measure).alias(total_name))


def top_groups(df: DataFrame, k: int, order_by: Sequence, rank_name: str = "rank") -> DataFrame:
    """First ``k`` rows by a total order, with their 1-based rank.

    ``orderBy().limit(k)`` plans as a TakeOrderedAndProject: each task keeps
    its own top k and only k rows per task reach the final merge.
    """
    top = df.orderBy(*order_by).limit(k)
    w = Window.orderBy(*order_by)
    return top.withColumn(rank_name, F.row_number().over(w).cast("int"))
