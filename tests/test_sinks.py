"""Zone sinks, manifests, the raw archive and the zone-balance check."""

from pyspark.sql import functions as F

from curata.operators.quality import clean_rows
from curata.plans import inputs
from curata.plans.inputs import CONTRACT_COLUMNS
from curata.sources.zones import ZONE_CLEAN, ZONE_QUARANTINE, write_table


def test_overwrite_round_trip(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.range(10).withColumn("x", F.col("id") * 2)
    assert write_table(df, path) == 10
    assert write_table(df.filter("id < 3"), path) == 3
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [0, 1, 2]


def test_even_files(spark, tmp_path):
    path = str(tmp_path / "even")
    skewed = spark.range(1000).withColumn("k", F.when(F.col("id") < 900, 1).otherwise(F.col("id")))
    write_table(skewed.repartition(4, "k"), path, files=5)
    sizes = [r.n for r in spark.read.parquet(path).groupBy(F.col("_metadata.file_path"))
             .agg(F.count(F.lit(1)).alias("n")).collect()]
    assert len(sizes) == 5 and sum(sizes) == 1000
    assert max(sizes) <= 2 * 200 and max(sizes) / min(sizes) < 1.1


def test_publish_requires_shared_folder_on_a_cluster(spark):
    from curata.session import shared_dir
    assert shared_dir(spark)


def test_shuffle_partitions_follow_input_size(spark, data_dir):
    from curata.session import input_bytes, size_shuffle_partitions
    import os
    root = os.path.join(data_dir, "sf0.1")
    path = os.path.join(root, "order_landing.parquet")
    assert input_bytes(spark, path) == os.path.getsize(path)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        n = size_shuffle_partitions(spark, path, target_bytes=64 * 1024, minimum=1)
        assert n == int(os.path.getsize(path) * 3.0 / (64 * 1024)) + 1
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(n)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_conforming_source_passes_the_strict_check(spark, sf0001, tmp_path):
    from curata.plans import orders

    inputs.landing(spark, sf0001).select(*CONTRACT_COLUMNS).write.parquet(str(tmp_path / "in/order_landing.parquet"))
    inputs.feed_v2(spark, sf0001).write.parquet(str(tmp_path / "in/order_feed_v2.parquet"))
    rejected = orders.strict_schema_check(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert {r.source for r in rejected.collect()} == {"feed_v2"}
    zones = [spark.read.parquet(str(tmp_path / "out/landing" / z)).count() for z in (ZONE_CLEAN, ZONE_QUARANTINE)]
    assert sum(zones) == inputs.landing(spark, sf0001).count()


def test_a_second_run_replaces_the_zones(spark, sf0001):
    from curata.plans import orders

    paths = [orders.clean_orders(spark, sf0001).inputFiles()[0].rsplit("/", 1)[0] for _ in range(2)]
    assert paths[0] == paths[1]
