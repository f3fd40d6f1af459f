"""Connected components of a link table that may be far larger than one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: (id, component).

    ``links`` holds pairs (a, b) of longs; order and repeats don't matter.
    Each round hangs all larger neighbours of an id under its smallest one,
    then all smaller ones; the depth of the trees shrinks by a constant factor,
    and no neighbour list is ever gathered.  Rounds start from written tables.
    Ids without links are not in the result.
    """
    tree = (links.where("a != b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("up"))
            .distinct())
    tree, seen = stored(tree, "links"), None
    while True:
        count, mark = tree.select(F.count("*"), F.sum(F.xxhash64("id", "up").cast("decimal(38,0)"))).first()
        if (count, mark) == seen or not count:
            return tree.select("id", F.col("up").alias("component")).union(
                tree.select("up", "up").distinct())
        seen = (count, mark)
        both = tree.union(tree.select("up", "id"))
        least = both.groupBy("id").agg(F.min("up").alias("least"))
        larger = (both.join(least, "id").where("up > id")
                  .select(F.col("up").alias("id"), F.least("id", "least").alias("up")).distinct())
        least = larger.groupBy("id").agg(F.min("up").alias("least"))
        smaller = (larger.join(least, "id")
                   .select(F.when(F.col("up") == F.col("least"), F.col("id")).otherwise(F.col("up")).alias("id"),
                           F.col("least").alias("up")).where("id != up").distinct())
        tree = stored(smaller, "links")
