"""Run diagnostics over parsed Spark event logs.

Every operator is an aggregate keyed by application (and stage, job,
executor, ...), so the work spreads over the cluster however many runs the
logs hold.  Events of one kind are combined with conditional aggregates in
a single pass instead of joining one event type to another where possible.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curata.sources.event_log import (APP_END, APP_START, BLOCK_UPDATED, ENV_UPDATE, JOB_END,
                                      JOB_START, SQL_ADAPTIVE, SQL_START, STAGE_COMPLETED, TASK_END,
                                      ms_to_ts)

RUN_LABEL_KEY = "spark.curation.run_label"

# Settings the tuning guide checks, per run.
AUDITED_SETTINGS = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled",
                    "spark.executor.memory", "spark.driver.memory",
                    "spark.sql.autoBroadcastJoinThreshold")

# Physical operators counted in each plan.
PLAN_NODES = {"broadcast_hash_joins": "BroadcastHashJoin", "sort_merge_joins": "SortMergeJoin",
              "exchanges": "Exchange", "hash_aggregates": "HashAggregate", "sorts": "Sort"}


def _is(event: str) -> Column:
    return F.col("event") == F.lit(event)


def _when(event: str, value) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return F.when(_is(event), v)


def application_summary(ev: DataFrame) -> DataFrame:
    """Per app: name, run label, start, end, finished, duration, jobs, tasks, failed tasks."""
    failed = F.coalesce(F.col("e.`Task Info`.`Failed`"), F.lit(False))
    agg = ev.groupBy("app_id").agg(
        F.min(_when(APP_START, "e.`App Name`")).alias("app_name"),
        F.max(_when(ENV_UPDATE, F.col("e.`Spark Properties`")[RUN_LABEL_KEY])).alias("run_label"),
        F.min(_when(APP_START, "e.Timestamp")).alias("start_ms"),
        F.max(_when(APP_END, "e.Timestamp")).alias("end_ms"),
        F.count_if(_is(JOB_START)).alias("jobs"),
        F.count_if(_is(TASK_END)).alias("tasks"),
        F.count_if(_is(TASK_END) & failed).alias("failed_tasks"))
    return agg.select(
        "app_id", "app_name", "run_label",
        ms_to_ts(F.col("start_ms")).alias("start_time"), ms_to_ts(F.col("end_ms")).alias("end_time"),
        F.col("end_ms").isNotNull().alias("finished"),
        (F.col("end_ms") - F.col("start_ms")).cast("bigint").alias("duration_ms"),
        F.col("jobs").cast("bigint"), F.col("tasks").cast("bigint"), F.col("failed_tasks").cast("bigint"))


def job_summary(ev: DataFrame) -> DataFrame:
    """Per (app, job) with a start: description, times, duration, stage count, result."""
    jobs = ev.filter(_is(JOB_START) | _is(JOB_END))
    agg = jobs.groupBy("app_id", F.col("e.`Job ID`").alias("job_id")).agg(
        F.count_if(_is(JOB_START)).alias("starts"),
        F.min(_when(JOB_START, F.col("e.Properties")["spark.job.description"])).alias("description"),
        F.min(_when(JOB_START, "e.`Submission Time`")).alias("sub_ms"),
        F.max(_when(JOB_END, "e.`Completion Time`")).alias("end_ms"),
        F.max(_when(JOB_START, F.size("e.`Stage IDs`"))).alias("stage_count"),
        F.max(_when(JOB_END, "e.`Job Result`.Result")).alias("result"))
    return agg.filter(F.col("starts") > 0).select(
        "app_id", F.col("job_id").cast("int"), "description",
        ms_to_ts(F.col("sub_ms")).alias("submission_time"),
        ms_to_ts(F.col("end_ms")).alias("completion_time"),
        (F.col("end_ms") - F.col("sub_ms")).cast("bigint").alias("duration_ms"),
        F.col("stage_count").cast("int"), "result")


_TASK_SUMS = ("run_ms", "gc_ms", "input_bytes", "shuffle_read_bytes", "shuffle_write_bytes",
              "memory_spill_bytes", "disk_spill_bytes")
STAGE_KEY = ("app_id", "stage_id", "stage_attempt")


def stage_summary(ev: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per stage attempt: task count and sums, duration and failure reason of its completion."""
    t = tasks.groupBy(*STAGE_KEY).agg(
        F.count(F.lit(1)).alias("tasks"), F.count_if("failed").alias("failed_tasks"),
        *[F.sum(c).alias(c) for c in _TASK_SUMS])
    done = (ev.filter(_is(STAGE_COMPLETED))
            .select("app_id", F.col("e.`Stage Info`.`Stage ID`").cast("int").alias("stage_id"),
                    F.col("e.`Stage Info`.`Stage Attempt ID`").cast("int").alias("stage_attempt"),
                    (F.col("e.`Stage Info`.`Completion Time`") - F.col("e.`Stage Info`.`Submission Time`"))
                    .alias("dur"), F.col("e.`Stage Info`.`Failure Reason`").alias("reason"))
            .groupBy(*STAGE_KEY).agg(F.max("dur").alias("duration_ms"), F.max("reason").alias("failure_reason")))
    j = t.join(done, list(STAGE_KEY), "full")
    return j.select(
        *STAGE_KEY, F.coalesce("tasks", F.lit(0)).cast("bigint").alias("tasks"),
        F.coalesce("failed_tasks", F.lit(0)).cast("bigint").alias("failed_tasks"),
        F.col("duration_ms").cast("bigint"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in _TASK_SUMS],
        "failure_reason")


def exact_medians(df: DataFrame, keys: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Exact medians of several metrics per group (mean of the two middle values when even).

    Values are first counted per (group, metric, value), which combines
    map-side; a running sum over each group's distinct values, ordered, then
    locates the middle position(s).  The window buffers rows on disk when a
    group is very large, so a stage with a huge number of tasks cannot run a
    task out of memory the way an in-memory value map could.
    """
    from pyspark.sql import Window

    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v"))
                                for m in metrics])).alias("mv")
    counts = (df.select(*keys, pairs).select(*keys, "mv.*").filter(F.col("v").isNotNull())
              .groupBy(*keys, "metric", "v").agg(F.count(F.lit(1)).alias("c")))
    group = [*keys, "metric"]
    running = Window.partitionBy(*group).orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*group)
    cum = counts.withColumn("upto", F.sum("c").over(running)).withColumn("n", F.sum("c").over(whole))
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.ceil((F.col("n") + 1) / 2)
    per_metric = cum.groupBy(*group).agg(
        ((F.min(F.when(F.col("upto") >= lo, F.col("v"))) + F.min(F.when(F.col("upto") >= hi, F.col("v"))))
         / 2).alias("median"))
    return per_metric.groupBy(*keys).agg(
        *[F.max(F.when(F.col("metric") == F.lit(m), F.col("median"))).alias(f"median_{m}") for m in metrics])


def task_skew(tasks: DataFrame, factor: float = 5.0, approx_accuracy: int | None = None,
              spillable_median: bool = False) -> DataFrame:
    """Per stage attempt: slowest task and largest shuffle read against the median.

    The exact median interpolates between the two middle values.  By default
    it is Spark's ``percentile``, whose buffer holds a stage attempt's distinct
    values (bounded by its task count, which the Spark driver itself tracks);
    ``spillable_median`` uses ``exact_medians`` instead, which can spill.  With
    ``approx_accuracy`` the median is ``percentile_approx`` (a sketch of
    bounded size whose rank error is at most ``tasks / accuracy``).
    """
    base = [F.count(F.lit(1)).alias("tasks"), F.max("run_ms").alias("max_run_ms"),
            F.max("shuffle_read_bytes").alias("max_shuffle_read_bytes")]
    if approx_accuracy:
        agg = tasks.groupBy(*STAGE_KEY).agg(
            *base,
            F.percentile_approx("run_ms", 0.5, approx_accuracy).cast("double").alias("median_run_ms"),
            F.percentile_approx("shuffle_read_bytes", 0.5, approx_accuracy).cast("double")
            .alias("median_shuffle_read_bytes"))
    elif spillable_median:
        medians = exact_medians(tasks, STAGE_KEY, ["run_ms", "shuffle_read_bytes"])
        agg = tasks.groupBy(*STAGE_KEY).agg(*base).join(medians, list(STAGE_KEY))
    else:
        agg = tasks.groupBy(*STAGE_KEY).agg(
            *base,
            F.percentile("run_ms", F.lit(0.5)).cast("double").alias("median_run_ms"),
            F.percentile("shuffle_read_bytes", F.lit(0.5)).cast("double").alias("median_shuffle_read_bytes"))
    ratio = F.when(F.col("median_run_ms") != 0, F.col("max_run_ms") / F.col("median_run_ms"))
    return agg.select(
        *STAGE_KEY, F.col("tasks").cast("bigint"), F.col("max_run_ms").cast("bigint"), "median_run_ms",
        ratio.alias("run_ratio"), F.col("max_shuffle_read_bytes").cast("bigint"),
        "median_shuffle_read_bytes",
        F.coalesce(ratio >= F.lit(factor), F.lit(False)).alias("straggler"))


def executor_health(tasks: DataFrame) -> DataFrame:
    """Per (app, executor): tasks, failures, time, GC share and share of the app's work."""
    per = tasks.groupBy("app_id", "executor_id").agg(
        F.count(F.lit(1)).alias("tasks"), F.count_if("failed").alias("failed_tasks"),
        F.sum("run_ms").alias("run_ms"), F.sum("gc_ms").alias("gc_ms"),
        F.sum("input_bytes").alias("input_bytes"), F.sum("shuffle_read_bytes").alias("shuffle_read_bytes"))
    app_total = per.groupBy("app_id").agg(F.sum("run_ms").alias("app_run_ms"))
    return per.join(app_total, "app_id").select(
        "app_id", "executor_id", F.col("tasks").cast("bigint"), F.col("failed_tasks").cast("bigint"),
        F.col("run_ms").cast("bigint"), F.col("gc_ms").cast("bigint"),
        F.when(F.col("run_ms") != 0, F.col("gc_ms") / F.col("run_ms")).alias("gc_share"),
        F.col("input_bytes").cast("bigint"), F.col("shuffle_read_bytes").cast("bigint"),
        F.when(F.col("app_run_ms") != 0, F.col("run_ms") / F.col("app_run_ms")).alias("work_share"))


def failed_tasks(ev: DataFrame) -> DataFrame:
    """Failed task attempts, their error, and whether a later attempt of the task succeeded."""
    info = "e.`Task Info`"
    t = ev.filter(_is(TASK_END)).select(
        "app_id", F.col(f"{info}.`Task ID`").cast("bigint").alias("task_id"),
        F.col("e.`Stage ID`").cast("int").alias("stage_id"),
        F.col("e.`Stage Attempt ID`").cast("int").alias("stage_attempt"),
        F.col(f"{info}.`Index`").cast("int").alias("task_index"),
        F.col(f"{info}.`Executor ID`").alias("executor_id"),
        F.col("e.`Task End Reason`.Reason").alias("reason"),
        F.col("e.`Task End Reason`.`Class Name`").alias("error_class"),
        F.col(f"{info}.`Launch Time`").alias("launch_ms"),
        F.coalesce(F.col(f"{info}.Failed"), F.lit(False)).alias("failed"))
    key = ["app_id", "stage_id", "stage_attempt", "task_index"]
    ok = t.filter(~F.col("failed")).groupBy(*key).agg(F.max("launch_ms").alias("last_ok_ms"))
    bad = t.filter(F.col("failed"))
    return bad.join(ok, key, "left").select(
        "app_id", "task_id", "stage_id", "stage_attempt", "task_index", "executor_id", "reason",
        "error_class", F.coalesce(F.col("last_ok_ms") > F.col("launch_ms"), F.lit(False)).alias("recovered"))


def stage_retries(ev: DataFrame) -> DataFrame:
    """Failed stage attempts and whether a later attempt ran, and succeeded."""
    s = ev.filter(_is(STAGE_COMPLETED)).select(
        "app_id", F.col("e.`Stage Info`.`Stage ID`").cast("int").alias("stage_id"),
        F.col("e.`Stage Info`.`Stage Attempt ID`").cast("int").alias("stage_attempt"),
        F.col("e.`Stage Info`.`Failure Reason`").alias("failure_reason"),
        F.col("e.`Stage Info`.`Number of Tasks`").cast("int").alias("tasks"))
    later = s.groupBy("app_id", "stage_id").agg(
        F.max("stage_attempt").alias("max_attempt"),
        F.max(F.when(F.col("failure_reason").isNull(), F.col("stage_attempt"))).alias("max_ok_attempt"))
    return (s.filter(F.col("failure_reason").isNotNull()).join(later, ["app_id", "stage_id"])
            .select("app_id", "stage_id", "stage_attempt", "failure_reason", "tasks",
                    (F.col("max_attempt") > F.col("stage_attempt")).alias("retried"),
                    F.coalesce(F.col("max_ok_attempt") > F.col("stage_attempt"), F.lit(False))
                    .alias("retry_succeeded")))


def count_nodes(plan_json: Column, node_name: str) -> Column:
    """Number of plan nodes named exactly ``node_name`` in a plan tree's JSON text."""
    return F.regexp_count(plan_json, F.lit(f'"nodeName"\\s*:\\s*"{node_name}"')).cast("int")


def sql_plans(ev: DataFrame) -> DataFrame:
    """Per (app, execution) with a start event: description, initial and final plan JSON.

    The final plan is that of the adaptive update with the highest line
    number, else the start event's plan.
    """
    sql = ev.filter(_is(SQL_START) | _is(SQL_ADAPTIVE))
    plan = F.col("e.sparkPlanInfo")
    agg = sql.groupBy("app_id", F.col("e.executionId").alias("execution_id")).agg(
        F.count_if(_is(SQL_START)).alias("starts"),
        F.min(_when(SQL_START, "e.description")).alias("description"),
        F.max(_when(SQL_START, F.struct("line_no", plan.alias("p")))).alias("start"),
        F.max(_when(SQL_ADAPTIVE, F.struct("line_no", plan.alias("p")))).alias("last_update"))
    return agg.filter(F.col("starts") > 0).select(
        "app_id", F.col("execution_id").cast("bigint"), "description",
        F.col("start.p").alias("initial_plan"),
        F.coalesce(F.col("last_update.p"), F.col("start.p")).alias("final_plan"))


def plan_census(ev: DataFrame) -> DataFrame:
    """Join, exchange, aggregate and sort operators in each query's final plan."""
    p = sql_plans(ev)
    return p.select("app_id", "execution_id", "description",
                    *[count_nodes(F.col("final_plan"), node).alias(name) for name, node in PLAN_NODES.items()])


def adaptive_plan_changes(ev: DataFrame) -> DataFrame:
    """Queries whose sort-merge or broadcast-hash join count changed under adaptive execution."""
    p = sql_plans(ev).select(
        "app_id", "execution_id",
        count_nodes(F.col("initial_plan"), "SortMergeJoin").alias("initial_sort_merge_joins"),
        count_nodes(F.col("final_plan"), "SortMergeJoin").alias("final_sort_merge_joins"),
        count_nodes(F.col("initial_plan"), "BroadcastHashJoin").alias("initial_broadcast_hash_joins"),
        count_nodes(F.col("final_plan"), "BroadcastHashJoin").alias("final_broadcast_hash_joins"))
    return p.filter((F.col("initial_sort_merge_joins") != F.col("final_sort_merge_joins"))
                    | (F.col("initial_broadcast_hash_joins") != F.col("final_broadcast_hash_joins")))


def cache_footprint(ev: DataFrame) -> DataFrame:
    """Cached RDD bytes per run in memory and on disk; the last update of each block wins."""
    b = "e.`Block Updated Info`"
    blocks = ev.filter(_is(BLOCK_UPDATED) & F.col(f"{b}.`Block ID`").startswith("rdd_")).select(
        "app_id", F.col(f"{b}.`Block ID`").alias("block_id"),
        F.col(f"{b}.`Block Manager ID`.`Executor ID`").alias("executor_id"), "line_no",
        F.coalesce(F.col(f"{b}.`Memory Size`"), F.lit(0)).alias("mem"),
        F.coalesce(F.col(f"{b}.`Disk Size`"), F.lit(0)).alias("disk"))
    last = (blocks.groupBy("app_id", "block_id", "executor_id")
            .agg(F.max(F.struct("line_no", "mem", "disk")).alias("u"))
            .select("app_id", F.split("block_id", "_").getItem(1).try_cast("int").alias("rdd_id"),
                    "u.mem", "u.disk"))
    return (last.groupBy("app_id", "rdd_id")
            .agg(F.count_if((F.col("mem") + F.col("disk")) > 0).cast("bigint").alias("blocks"),
                 F.sum("mem").cast("bigint").alias("memory_bytes"),
                 F.sum("disk").cast("bigint").alias("disk_bytes"))
            .withColumn("fits_in_memory", F.col("disk_bytes") == 0))


def config_audit(ev: DataFrame, settings: Sequence[str] = AUDITED_SETTINGS) -> DataFrame:
    """Per run and audited setting: configured, per-query override and effective value."""
    names = F.array(*[F.lit(s) for s in settings])
    apps = ev.filter(_is(APP_START)).select("app_id").distinct()
    grid = apps.select("app_id", F.explode(names).alias("setting"))
    env = (ev.filter(_is(ENV_UPDATE)).select("app_id", "line_no", F.col("e.`Spark Properties`").alias("props"))
           .select("app_id", "line_no", "props", F.explode(names).alias("setting"))
           .select("app_id", "setting", "line_no", F.col("props")[F.col("setting")].alias("v"))
           .groupBy("app_id", "setting")
           .agg(F.max(F.when(F.col("v").isNotNull(), F.struct("line_no", "v"))).alias("c")))
    mod = (ev.filter(_is(SQL_START)).select("app_id", "line_no", F.col("e.modifiedConfigs").alias("mc"))
           .select("app_id", "line_no", "mc", F.explode(names).alias("setting"))
           .select("app_id", "setting", "line_no", F.col("mc")[F.col("setting")].alias("v"))
           .filter(F.col("v").isNotNull())
           .groupBy("app_id", "setting").agg(F.max(F.struct("line_no", "v")).alias("m")))
    out = grid.join(env, ["app_id", "setting"], "left").join(mod, ["app_id", "setting"], "left")
    return out.select("app_id", "setting", F.col("c.v").alias("configured_value"),
                      F.col("m.v").alias("modified_value"),
                      F.coalesce(F.col("m.v"), F.col("c.v")).alias("effective_value"))


def app_cores(ev: DataFrame) -> DataFrame:
    """Cores per app = executor instances x executor cores (each 1 when not logged)."""
    props = F.col("e.`Spark Properties`")

    def setting(key: str) -> Column:
        return F.max(_when(ENV_UPDATE, props[key]).try_cast("int"))

    agg = ev.filter(_is(ENV_UPDATE) | _is(APP_START)).groupBy("app_id").agg(
        setting("spark.executor.instances").alias("inst"), setting("spark.executor.cores").alias("cores"))
    return agg.select("app_id", (F.coalesce("inst", F.lit(1)) * F.coalesce("cores", F.lit(1)))
                      .cast("bigint").alias("cores"))


# Default thresholds of the tuning rules; every one is a parameter.
DEFAULT_THRESHOLDS = {
    "straggler_factor": 5.0, "gc_share": 0.1, "tiny_median_ms": 100.0, "huge_median_ms": 300_000.0,
    "heavy_shuffle_bytes": 134_217_728.0, "backlog_tasks_per_core": 4.0,
}

ADVICE = {
    "straggler": "one task dominates: repartition by a better key, salt the hot key, or enable adaptive skew join",
    "spill": "tasks spill to disk: give executors more memory or use more, smaller partitions",
    "gc": "high GC time: cache less or give executors more memory",
    "tiny_tasks": "tasks are tiny: use fewer shuffle partitions",
    "huge_tasks": "tasks run for minutes: use more shuffle partitions",
    "heavy_shuffle": "heavy shuffle reads: broadcast the small side or remove a wide operation",
    "backlog": "balanced but queued: add workers",
}


def tuning_advice(stages: DataFrame, skew: DataFrame, cores: DataFrame,
                  thresholds: dict | None = None) -> DataFrame:
    """One row per (stage attempt, symptom) found, with a suggested fix."""
    th = dict(DEFAULT_THRESHOLDS, **(thresholds or {}))
    s = (stages.join(skew.select(*STAGE_KEY, "median_run_ms", "median_shuffle_read_bytes", "run_ratio"),
                     list(STAGE_KEY), "left")
         .join(cores, "app_id", "left")
         .withColumn("cores", F.coalesce("cores", F.lit(1))))
    checks = {
        "straggler": F.coalesce(F.col("run_ratio") >= F.lit(th["straggler_factor"]), F.lit(False)),
        "spill": F.col("disk_spill_bytes") > 0,
        "gc": (F.col("run_ms") > 0) & (F.col("gc_ms") >= F.lit(th["gc_share"]) * F.col("run_ms")),
        "tiny_tasks": F.coalesce((F.col("median_run_ms") < F.lit(th["tiny_median_ms"]))
                                 & (F.col("tasks") > F.col("cores")), F.lit(False)),
        "huge_tasks": F.coalesce(F.col("median_run_ms") >= F.lit(th["huge_median_ms"]), F.lit(False)),
        "heavy_shuffle": F.coalesce(F.col("median_shuffle_read_bytes") >= F.lit(th["heavy_shuffle_bytes"]),
                                    F.lit(False)),
    }
    any_other = F.lit(False)
    for c in checks.values():
        any_other = any_other | c
    checks["backlog"] = (F.col("tasks") > F.lit(th["backlog_tasks_per_core"]) * F.col("cores")) & ~any_other
    found = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks.items()]))
    advice = F.create_map(*[x for k, v in ADVICE.items() for x in (F.lit(k), F.lit(v))])
    return (s.select(*STAGE_KEY, F.explode(found).alias("symptom"))
            .withColumn("advice", advice[F.col("symptom")]))


def shuffle_balance(tasks: DataFrame, cores: DataFrame, factor: float = 5.0,
                    large_bytes: int = 134_217_728) -> DataFrame:
    """Largest against median shuffle read per task of each stage attempt, with a verdict.

    One task far above the median points to a hot key; a high median to too few
    partitions; many tasks that end at once to too many.
    """
    read = F.col("shuffle_read_bytes")
    per = tasks.groupBy(*STAGE_KEY).agg(
        F.count(F.lit(1)).alias("tasks"), F.sum(read).alias("total_bytes"), F.max(read).alias("largest_bytes"),
        F.median(read).alias("median_bytes"), F.median("run_ms").alias("median_run_ms"))
    largest, median = F.col("largest_bytes"), F.col("median_bytes")
    tiny = F.col("median_run_ms") < F.lit(DEFAULT_THRESHOLDS["tiny_median_ms"])
    verdict = (F.when(largest == 0, "no_shuffle").when(largest >= F.lit(factor) * median, "key_skew")
               .when(median >= F.lit(large_bytes), "too_few_partitions")
               .when(tiny & (F.col("tasks") > F.coalesce("cores", F.lit(1))), "too_many_partitions")
               .otherwise("balanced"))
    return per.join(cores, "app_id", "left").select(
        *STAGE_KEY, "tasks", "total_bytes", "largest_bytes", "median_bytes",
        F.when(median != 0, largest / median).alias("ratio"), verdict.alias("verdict"))


def core_saturation(tasks: DataFrame, apps: DataFrame, slice_ms: int = 600_000) -> DataFrame:
    """How busy each run kept its cores, from the moments at which tasks start and end.

    ``apps``: app_id, run_label, cores.  A task runs from its launch up to, not
    including, its finish; tasks without both times in order are left out.  The
    running count of tasks is summed per slice of ``slice_ms`` first, so that a
    long run is spread over many tasks.
    """
    timed = (tasks.select("app_id", F.unix_millis("launch_time").alias("start"), F.unix_millis("finish_time").alias("end"))
             .where("start <= end"))
    totals = timed.groupBy("app_id").agg((F.max("end") - F.min("start")).alias("span_ms"),
                                         F.sum(F.col("end") - F.col("start")).alias("task_ms"))
    change = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("by")),
                               F.struct(F.col("end").alias("at"), F.lit(-1).alias("by"))))
    moments = (timed.select("app_id", change.alias("c")).groupBy("app_id", F.col("c.at").alias("at"))
               .agg(F.sum("c.by").alias("by")).withColumn("slice", F.floor(F.col("at") / F.lit(slice_ms))))
    by_slice = Window.partitionBy("app_id").orderBy("slice")
    slices = (moments.groupBy("app_id", "slice").agg(F.sum("by").alias("net"), F.min("at").alias("first"))
              .select("app_id", "slice", F.lead("first").over(by_slice).alias("next_slice"),
                      (F.sum("net").over(by_slice) - F.col("net")).alias("before")))
    in_slice = Window.partitionBy("app_id", "slice").orderBy("at")
    spans = moments.join(slices, ["app_id", "slice"]).select(
        "app_id", (F.col("before") + F.sum("by").over(in_slice)).alias("running"),
        (F.coalesce(F.lead("at").over(in_slice), "next_slice", "at") - F.col("at")).alias("ms"))
    cores = F.coalesce("cores", F.lit(1))
    busy = (spans.join(apps, "app_id", "left").groupBy("app_id", "run_label", cores.cast("int").alias("cores"))
            .agg(F.max("running").alias("peak_tasks"),
                 F.sum(F.when(F.col("running") >= cores, F.col("ms")).otherwise(0)).alias("saturated_ms"),
                 F.sum(F.when(F.col("running") == 0, F.col("ms")).otherwise(0)).alias("idle_ms")))
    room = F.col("cores") * F.col("span_ms")
    return busy.join(totals, "app_id").select(
        "app_id", "run_label", "cores", "span_ms", "task_ms",
        F.when(room != 0, F.col("task_ms") / room).alias("utilization"), "peak_tasks", "saturated_ms", "idle_ms")


def run_comparison(apps: DataFrame, tasks: DataFrame, baseline: str = "baseline") -> DataFrame:
    """Mean duration, tasks, run time, shuffle, spill and GC per run label, against the baseline."""
    per_run = tasks.groupBy("app_id").agg(
        F.sum("run_ms").alias("run_ms"), F.sum("shuffle_read_bytes").alias("shuffle_read_bytes"),
        F.sum("disk_spill_bytes").alias("disk_spill_bytes"), F.sum("gc_ms").alias("gc_ms"))
    runs = (apps.filter(F.col("finished") & F.col("run_label").isNotNull())
            .join(per_run, "app_id", "left").na.fill(0, ["run_ms", "shuffle_read_bytes", "disk_spill_bytes", "gc_ms"]))
    by_label = runs.groupBy("run_label").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.avg("duration_ms").alias("avg_duration_ms"), F.avg("tasks").alias("avg_tasks"),
        F.avg("run_ms").alias("avg_run_ms"), F.avg("shuffle_read_bytes").alias("avg_shuffle_read_bytes"),
        F.avg("disk_spill_bytes").alias("avg_disk_spill_bytes"), F.avg("gc_ms").alias("avg_gc_ms"))
    base = by_label.filter(F.col("run_label") == F.lit(baseline)).select(
        F.col("avg_duration_ms").alias("base_ms"))
    base_ms = base.select(F.max("base_ms")).scalar()
    return by_label.withColumn("duration_change", F.col("avg_duration_ms") / base_ms - F.lit(1.0))
