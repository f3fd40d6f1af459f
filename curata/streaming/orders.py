"""Streaming order curation and per-batch quality counts.

Curation runs the batch split on every micro-batch and then looks up which of
its orders already have a clean row.  The clean zone itself is the memory of
seen order ids, so there is no other state to keep.  The first valid row of an
order (by arrival time, then values) becomes clean, every later one is
quarantined as a duplicate, and a clean row is never replaced.  Files must land
in arrival order for "first" to mean "earliest".

Each micro-batch writes its own folder in both zones.  One that is run again
after a failure overwrites its folder, so no row is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.functions.rules import DUPLICATE_REASON, ORDER_CHECK_RULES
from curata.operators.quality import ROW_TAG, split_clean_quarantine, with_row_tag
from curata.operators.schema import ORDER_CONTRACT, align

CONTRACT_COLUMNS = [f.name for f in ORDER_CONTRACT.fields]


def publish_batch(batch: DataFrame, epoch: int, out_root: str) -> None:
    """Split one micro-batch of aligned, tagged orders and add it to both zones."""
    split = split_clean_quarantine(batch).persist()
    try:
        first, again = split.clean, None
        if epoch:
            low, high = first.agg(F.min("order_id"), F.max("order_id")).first()
            known = (read_zone(batch.sparkSession, out_root, "clean", before=epoch)
                     .where(F.col("order_id").between(F.lit(low), F.lit(high))).select("order_id"))
            # Only ids of this micro-batch are taken from the zone, however large it is.
            seen = known.join(first.select("order_id"), "order_id", "left_semi")
            first, again = (first.join(seen, "order_id", how) for how in ("left_anti", "left_semi"))
        quarantine = split.quarantine
        if again is not None:
            quarantine = quarantine.unionByName(again.withColumn("reasons", F.array(F.lit(DUPLICATE_REASON))))
        for zone, rows in (("clean", first.select(*CONTRACT_COLUMNS)),
                           ("quarantine", quarantine.select(*CONTRACT_COLUMNS, "reasons"))):
            rows.write.mode("overwrite").parquet(f"{out_root}/{zone}/epoch={epoch}")
    finally:
        split.unpersist()


def start_curation_stream(spark: SparkSession, source_dir: str, out_root: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the curation stream from a landing folder; returns the StreamingQuery.

    The zones are Parquet folders below ``out_root``; see ``read_zone``.
    """
    raw = _landed(spark, source_dir, max_files_per_trigger)
    aligned = align(with_row_tag(raw), ORDER_CONTRACT, carry=("ingested_at", ROW_TAG))
    return _start(aligned.writeStream.foreachBatch(lambda batch, epoch: publish_batch(batch, epoch, out_root)),
                  checkpoint, available_now)


def read_zone(spark: SparkSession, out_root: str, zone: str, before: int | None = None) -> DataFrame:
    """Read the clean or quarantine zone of the stream, or what micro-batches ``before`` one wrote."""
    df = spark.read.parquet(f"{out_root}/{zone}")
    return (df if before is None else df.where(F.col("epoch") < before)).drop("epoch")


def _landed(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(spark.read.parquet(source_dir).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _start(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


# --- per-batch quality -----------------------------------------------------

CHECK_NAMES = [r.name for r in ORDER_CHECK_RULES]


def quality_by_batch_streams(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two streaming aggregates per batch_id: row checks, and distinct order_ids.

    The distinct count is a streaming dedup on (batch_id, order_id) followed
    by a count, because distinct aggregates are not available on streams.
    """
    aligned = align(raw, ORDER_CONTRACT, carry=("batch_id",))
    checks = aligned.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("total_count"),
        *[F.count_if(F.coalesce(r.column(), F.lit(False))).alias(r.name) for r in ORDER_CHECK_RULES])
    keys = (aligned.select("batch_id", "order_id").dropDuplicates(["batch_id", "order_id"])
            .groupBy("batch_id").agg(F.count(F.lit(1)).alias("distinct_keys")))
    return checks, keys


def _overwrite(path: str):
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def start_quality_streams(spark: SparkSession, source_dir: str, out_root: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start both per-batch aggregates; each micro-batch rewrites the current counts."""
    aggregates = quality_by_batch_streams(_landed(spark, source_dir, max_files_per_trigger))
    return [_start(agg.writeStream.outputMode("complete").foreachBatch(_overwrite(f"{out_root}/{name}")),
                   f"{checkpoint}/{name}", available_now)
            for name, agg in zip(("checks", "keys"), aggregates)]


def read_quality_by_batch(spark: SparkSession, out_root: str) -> DataFrame:
    """Combine the two aggregates into the per-batch quality table."""
    checks = spark.read.parquet(f"{out_root}/checks")
    keys = spark.read.parquet(f"{out_root}/keys")
    return checks.join(keys, "batch_id", "left").select(
        F.col("batch_id").cast("int"), F.col("total_count").cast("bigint"),
        *[F.col(n).cast("bigint") for n in CHECK_NAMES],
        (F.col("total_count") - F.coalesce("distinct_keys", F.lit(0))).cast("bigint").alias("duplicate_order_id"))
