"""Streaming task rows from event-log lines, runs in progress included.

Lines are deduplicated on (log_file, line_no) by the streaming dedup operator
and parsed as in the batch reader.  A task line needs the App ID of its run's
ApplicationStart, which may not have arrived yet: such tasks wait in a table of
their own, spread over files like any other rows, and are read again only by the
micro-batch that brings the start of a run.

Each micro-batch writes its own folder in every table, and one that is run again
overwrites it, so no task row is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.sources import event_log as L


def parsed_stream(lines: DataFrame, rolled: bool = False) -> DataFrame:
    """One narrow row per line: its run, validity, App ID if it starts an application, and task figures."""
    parsed = L.parse_lines(lines.dropDuplicates(["log_file", "line_no"]), [*L.TASK_FIELDS, "App ID"])
    return parsed.select((L.run_of() if rolled else F.col("log_file")).alias("run"), "valid", (F.col("event") == L.TASK_END).alias("is_task"),
                         F.when(F.col("event") == L.APP_START, F.col("e.`App ID`")).alias("app_id"),
                         F.struct(*L.task_fields()).alias("task"))


def publish_batch(batch: DataFrame, epoch: int, out_root: str) -> None:
    """Write the task rows that one micro-batch completes, and keep those that still wait."""
    spark = batch.sparkSession

    def write(table: str, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(f"{out_root}/{table}/epoch={epoch}")

    batch = batch.persist()
    try:
        write("lines", batch.agg(F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("valid")).alias("unparseable_lines")))
        write("starts", batch.where("app_id is not null").groupBy("run").agg(F.min("app_id").alias("app_id")))
        apps = (spark.read.parquet(f"{out_root}/starts").where(F.col("epoch") <= epoch)
                .groupBy("run").agg(F.min_by("app_id", "epoch").alias("app_id"), F.min("epoch").alias("since")))
        tasks = batch.where("is_task").select("run", "task")
        write("waiting", tasks.join(apps, "run", "left_anti"))
        ready = tasks.join(apps.drop("since"), "run")
        new = apps.where(F.col("since") == epoch).drop("since")
        if epoch and not new.isEmpty():
            waiting = spark.read.parquet(f"{out_root}/waiting").where(F.col("epoch") < epoch).drop("epoch")
            ready = ready.unionByName(waiting.join(new, "run"))
        write("tasks", ready.select("app_id", "task.*"))
    finally:
        batch.unpersist()


def start_task_stream(spark: SparkSession, source_dir: str, out_root: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True, rolled: bool = False):
    """Start the task-row stream from a folder of line files into tables below ``out_root``.

    ``rolled``: files of one folder ``eventlog_v2_...`` are one log.
    """
    reader = spark.readStream.schema(spark.read.parquet(source_dir).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    w = (parsed_stream(reader.parquet(source_dir), rolled).writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda batch, epoch: publish_batch(batch, epoch, out_root)))
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")).start()


def read_tasks(spark: SparkSession, out_root: str) -> DataFrame:
    """All task rows written so far."""
    return spark.read.parquet(f"{out_root}/tasks").drop("epoch")


def line_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Lines seen and unparseable lines skipped since the stream first started (one row)."""
    return spark.read.parquet(f"{out_root}/lines").agg(
        F.sum("lines").alias("lines"), F.sum("unparseable_lines").alias("unparseable_lines"))
