"""Run-time skew splitting in shuffle joins."""

from pyspark.sql import functions as F

from curata.operators import joins

SKEW_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_shuffle_join_splits_the_hot_partition(spark):
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        # Made-up orders: 90% of them reference product 1.
        fact = (spark.range(40000).withColumn("product_id", F.when(F.col("id") % 10 < 9, 1)
                                              .otherwise(F.col("id") % 100).cast("int"))
                .withColumn("amount", (F.col("id") % 500).cast("double")))
        dim = spark.range(100).select(F.col("id").alias("product_id"), F.concat(F.lit("c"), F.col("id")).alias("category"))
        out = joins.enrich(fact, dim, strategy="shuffle_merge")
        assert len(out.collect()) == 40000
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "skew=true" in plan
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)

