"""Diagnostic jobs over the collected Spark event-log lines below ``root``.

They replace reading the Spark UI by hand: stragglers, spill, GC, tiny or
huge tasks, plan choices, cache fit and settings become tables that scale
to the logs of many runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.operators import diagnostics as D
from curata.plans.inputs import EVENT_LOG
from curata.session import small_scan_tasks
from curata.sources import event_log as L
from curata.sources.tables import read_table, written_once


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, EVENT_LOG)


def _events(spark: SparkSession, root: str, kinds=L.EVENTS, fields=None) -> DataFrame:
    return L.events(_lines(spark, root), kinds, fields)


def _events_once(spark: SparkSession, root: str, kinds=L.EVENTS, fields=None) -> DataFrame:
    """The parsed events as a written table, for jobs that go over them more than once."""
    with small_scan_tasks(spark):
        return written_once(_events(spark, root, kinds, fields), "log-events")


def _tasks(spark: SparkSession, root: str) -> DataFrame:
    return L.task_rows(L.events(_lines(spark, root), [L.TASK_END], L.TASK_FIELDS))


def event_log_tasks(spark: SparkSession, root: str) -> DataFrame:
    """One row per task attempt with its timing, input, shuffle and spill figures."""
    return _tasks(spark, root)


def event_log_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Unusable lines (unparseable, no Event) and lines collected more than once."""
    p = L.line_report(_lines(spark, root))
    reason = (F.when(~F.col("valid"), F.lit("unparseable"))
              .when(F.col("event").isNull(), F.lit("no_event"))
              .when(F.col("copies") > 1, F.lit("repeated")))
    return (p.select("log_file", "line_no", reason.alias("reason"),
                     F.col("copies").cast("bigint"), F.col("chars").cast("int"))
            .filter(F.col("reason").isNotNull()))


def application_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run: name, run label, start, end, finished, duration, jobs, tasks, failed tasks."""
    return D.application_summary(_events(spark, root, [L.APP_START, L.APP_END, L.ENV_UPDATE, L.JOB_START, L.TASK_END],
                                         ["App Name", "Spark Properties", "Timestamp", "Task Info"]))


def job_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per Spark job: description, duration, stage count and result."""
    return D.job_summary(_events(spark, root, [L.JOB_START, L.JOB_END]))


def stage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per stage attempt: tasks, duration, input, shuffle, spill, GC and failure reason."""
    ev = _events_once(spark, root)
    return D.stage_summary(ev, L.task_rows(ev))


def task_skew(spark: SparkSession, root: str, factor: float = 5.0) -> DataFrame:
    """Straggler stages: slowest task and largest shuffle read against the exact median."""
    return D.task_skew(_tasks(spark, root), factor)


def task_skew_approx(spark: SparkSession, root: str, factor: float = 5.0,
                     accuracy: int = 10_000) -> DataFrame:
    """Straggler stages with medians from a bounded-size quantile sketch."""
    return D.task_skew(_tasks(spark, root), factor, approx_accuracy=accuracy)


def stage_shuffle_balance(spark: SparkSession, root: str, factor: float = 5.0,
                          large_bytes: int = 134_217_728) -> DataFrame:
    """Per stage attempt: shuffle read per task, and whether keys or the partition count are at fault."""
    ev = _events_once(spark, root)
    return D.shuffle_balance(L.task_rows(ev), D.app_cores(ev), factor, large_bytes)


def core_saturation(spark: SparkSession, root: str) -> DataFrame:
    """Per run: how long all cores were busy or idle, to tell whether more workers could have helped."""
    ev = _events_once(spark, root)
    labels = D.application_summary(ev).select("app_id", "run_label")
    return D.core_saturation(L.task_rows(ev), D.app_cores(ev).join(labels, "app_id"))


def executor_health(spark: SparkSession, root: str) -> DataFrame:
    """Per executor: share of the work, GC share, failed tasks, input and shuffle."""
    return D.executor_health(_tasks(spark, root))


def failed_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Failed task attempts with their error and whether the task later succeeded."""
    return D.failed_tasks(_events_once(spark, root, [L.TASK_END], L.FAILURE_FIELDS))


def stage_retries(spark: SparkSession, root: str) -> DataFrame:
    """Failed stage attempts and whether a retry ran and succeeded."""
    return D.stage_retries(_events(spark, root, [L.STAGE_COMPLETED]))


def plan_census(spark: SparkSession, root: str) -> DataFrame:
    """Operator counts in each query's final physical plan."""
    return D.plan_census(_events(spark, root, [L.SQL_START, L.SQL_ADAPTIVE]))


def adaptive_plan_changes(spark: SparkSession, root: str) -> DataFrame:
    """Queries whose join strategy changed between the initial and final adaptive plan."""
    return D.adaptive_plan_changes(_events(spark, root, [L.SQL_START, L.SQL_ADAPTIVE]))


def cache_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Cached bytes per run and RDD in memory and on disk, and whether it fitted."""
    return D.cache_footprint(_events(spark, root, [L.BLOCK_UPDATED]))


def config_audit(spark: SparkSession, root: str) -> DataFrame:
    """The five audited settings per run: configured, overridden and effective value."""
    return D.config_audit(_events(spark, root, [L.APP_START, L.ENV_UPDATE, L.SQL_START]))


def tuning_advice(spark: SparkSession, root: str) -> DataFrame:
    """Symptoms of each stage attempt mapped to tuning advice."""
    ev = _events_once(spark, root)
    tasks = L.task_rows(ev)
    return D.tuning_advice(D.stage_summary(ev, tasks), D.task_skew(tasks), D.app_cores(ev))


def run_comparison(spark: SparkSession, root: str, baseline: str = "baseline") -> DataFrame:
    """Runs of each configuration label against the baseline label."""
    ev = _events_once(spark, root)
    return D.run_comparison(D.application_summary(ev), L.task_rows(ev), baseline)


DEFAULT_BROADCAST_THRESHOLD = 10 * 1024 * 1024


def small_lookup_sort_merge(spark: SparkSession, root: str) -> DataFrame:
    """Sort-merge joins whose smaller input was small enough to broadcast.

    For each SQL execution whose final plan still has a SortMergeJoin, the
    smallest shuffle written by one of its stages (its jobs are found
    through ``spark.sql.execution.id``) approximates the smaller join side;
    it is compared with the run's effective broadcast threshold.
    """
    ev = _events_once(spark, root)
    tasks = L.task_rows(ev)
    plans = (D.sql_plans(ev)
             .select("app_id", "execution_id", "description",
                     D.count_nodes(F.col("final_plan"), "SortMergeJoin").alias("sort_merge_joins"))
             .filter(F.col("sort_merge_joins") > 0))
    job_stages = (ev.filter(F.col("event") == L.JOB_START)
                  .select("app_id", F.col("e.Properties")["spark.sql.execution.id"].try_cast("bigint")
                          .alias("execution_id"), F.explode("e.`Stage IDs`").alias("stage_id"))
                  .filter(F.col("execution_id").isNotNull()).distinct())
    stage_writes = (tasks.groupBy("app_id", "stage_id")
                    .agg(F.sum("shuffle_write_bytes").alias("written"))
                    .filter(F.col("written") > 0))
    smallest = (job_stages.join(stage_writes, ["app_id", "stage_id"])
                .groupBy("app_id", "execution_id").agg(F.min("written").alias("smallest_shuffle_bytes")))
    threshold = (D.config_audit(ev, ["spark.sql.autoBroadcastJoinThreshold"])
                 .select("app_id", F.coalesce(F.col("effective_value").try_cast("bigint"),
                                              F.lit(DEFAULT_BROADCAST_THRESHOLD))
                         .alias("broadcast_threshold_bytes")))
    flagged = (plans.join(smallest, ["app_id", "execution_id"]).join(threshold, "app_id", "left")
               .filter((F.col("broadcast_threshold_bytes") > 0)
                       & (F.col("smallest_shuffle_bytes") <= F.col("broadcast_threshold_bytes"))))
    return flagged.select(
        "app_id", "execution_id", "description", "sort_merge_joins",
        F.col("smallest_shuffle_bytes").cast("bigint"), F.col("broadcast_threshold_bytes").cast("bigint"),
        F.lit("smaller side fits the broadcast threshold: broadcast it instead of sort-merge").alias("advice"))
