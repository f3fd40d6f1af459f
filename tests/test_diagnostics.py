"""Event-log parsing and diagnostics on a small invented log."""

import json

import pytest
from pyspark.sql import functions as F

from curata.operators import diagnostics as D
from curata.sources import event_log as L


def _task(tid, stage, run, failed=False, index=None, launch=1000, reads=0):
    return {"Event": L.TASK_END, "Stage ID": stage, "Stage Attempt ID": 0,
            "Task End Reason": {"Reason": "ExceptionFailure" if failed else "Success"},
            "Task Info": {"Task ID": tid, "Index": tid if index is None else index, "Attempt": 0,
                          "Launch Time": launch + tid, "Executor ID": str(tid % 2 + 1),
                          "Finish Time": launch + tid + run, "Failed": failed},
            "Task Metrics": {"Executor Run Time": run, "JVM GC Time": run // 10,
                             "Shuffle Read Metrics": {"Remote Bytes Read": reads, "Local Bytes Read": 1}}}


@pytest.fixture
def lines(spark):
    # An invented two-file log: one finished run, one cut off mid-line.
    app = [{"Event": "SparkListenerLogStart"},
           {"Event": L.APP_START, "App Name": "demo", "App ID": "app-1", "Timestamp": 1000},
           {"Event": L.ENV_UPDATE, "Spark Properties": {"spark.curation.run_label": "baseline",
                                                        "spark.executor.instances": "2", "spark.executor.cores": "2"}},
           {"Event": L.JOB_START, "Job ID": 0, "Submission Time": 1000, "Stage IDs": [0, 1],
            "Properties": {"spark.job.description": "count"}}]
    app += [_task(i, 0, 100) for i in range(9)] + [_task(9, 0, 5000)]
    app += [_task(10, 1, 50, failed=True, index=0), _task(11, 1, 60, index=0, launch=2000)]
    app += [{"Event": L.JOB_END, "Job ID": 0, "Completion Time": 9000, "Job Result": {"Result": "JobSucceeded"}},
            {"Event": 5}, {"Event": L.APP_END, "Timestamp": 10000}]
    rows = [("f1", i + 1, json.dumps(e)) for i, e in enumerate(app)]
    rows.append(rows[5])  # a line collected twice
    rows += [("f2", 1, json.dumps({"Event": L.APP_START, "App ID": "app-2", "Timestamp": 5})),
             ("f2", 2, '{"Event":"SparkListenerTaskEnd","Stage ID":0,"Task In')]
    return spark.createDataFrame(rows, "log_file string, line_no bigint, line string")


def test_tasks_and_bad_lines(lines):
    ev = L.events(lines)
    tasks = L.task_rows(ev).collect()
    assert len(tasks) == 12 and {t.app_id for t in tasks} == {"app-1"}
    parsed = L.line_report(lines)
    bad = {(r.log_file, r.line_no): r for r in parsed.filter(~F.col("valid") | F.col("event").isNull()).collect()}
    assert ("f2", 2) in bad and not bad[("f2", 2)].valid
    assert any(r.valid and r.event is None for r in bad.values())
    copies = {r.line_no: r.copies for r in parsed.filter(F.col("log_file") == "f1").collect()}
    assert copies[6] == 2


def test_summaries(lines):
    ev = L.events(lines)
    apps = {r.app_id: r for r in D.application_summary(ev).collect()}
    assert apps["app-1"].finished and apps["app-1"].duration_ms == 9000 and apps["app-1"].tasks == 12
    assert not apps["app-2"].finished and apps["app-2"].run_label is None
    job = D.job_summary(ev).first()
    assert (job.duration_ms, job.stage_count, job.result) == (8000, 2, "JobSucceeded")


def test_skew_and_advice(lines):
    ev = L.events(lines)
    tasks = L.task_rows(ev)
    skew = {r.stage_id: r for r in D.task_skew(tasks).collect()}
    assert skew[0].median_run_ms == 100.0 and skew[0].straggler
    assert skew[1].median_run_ms == 55.0
    advice = {(r.stage_id, r.symptom) for r in D.tuning_advice(D.stage_summary(ev, tasks), D.task_skew(tasks),
                                                               D.app_cores(ev)).collect()}
    assert (0, "straggler") in advice and (0, "gc") in advice
    failed = D.failed_tasks(ev).collect()
    assert len(failed) == 1 and failed[0].recovered


def test_approx_median_rank_bound(spark, data_dir):
    from curata.plans import diagnostics
    root = f"{data_dir}/sf0.01"
    exact = {(r.app_id, r.stage_id, r.stage_attempt): r for r in diagnostics.task_skew(spark, root).collect()}
    tasks = diagnostics.event_log_tasks(spark, root).collect()
    by_stage = {}
    for t in tasks:
        by_stage.setdefault((t.app_id, t.stage_id, t.stage_attempt), []).append(t.run_ms)
    for r in diagnostics.task_skew_approx(spark, root).collect():
        key = (r.app_id, r.stage_id, r.stage_attempt)
        values = sorted(by_stage[key])
        n = len(values)
        positions = [i + 1 for i, v in enumerate(values) if v == r.median_run_ms]
        assert positions and min(abs(p - (n + 1) / 2) for p in positions) <= max(1, 0.01 * n)
        assert r.max_run_ms == exact[key].max_run_ms and r.tasks == exact[key].tasks


def test_spillable_median_equals_percentile(spark, data_dir):
    from curata.plans import diagnostics
    from tests.conftest import rows_of
    tasks = diagnostics.event_log_tasks(spark, f"{data_dir}/sf0.01")
    assert rows_of(D.task_skew(tasks, spillable_median=True).collect()) == rows_of(D.task_skew(tasks).collect())


def test_core_saturation_counts_every_moment(spark):
    # Made-up tasks; the long one spans several slices of the running count.
    tasks = [(0, 40), (5, 40), (5, 5), (40, 95), (120, 130), (130, 131), (9, 3), (None, 7)]
    frame = (spark.createDataFrame([("a", x, y) for x, y in tasks], "app_id string, x long, y long")
             .select("app_id", F.timestamp_millis("x").alias("launch_time"), F.timestamp_millis("y").alias("finish_time")))
    apps = spark.createDataFrame([("a", "baseline", 2)], "app_id string, run_label string, cores long")
    ran = [(x, y) for x, y in tasks if x is not None and x <= y]
    running = [sum(x <= t < y for x, y in ran) for t in range(131)]
    row = D.core_saturation(frame, apps, slice_ms=20).collect()
    assert [tuple(r) for r in row] == [("a", "baseline", 2, 131, sum(running), sum(running) / 262, max(running),
                                        sum(n >= 2 for n in running), running.count(0))]


def test_shuffle_balance_verdicts(spark):
    def stage(n, reads, run_ms=1000):
        return [("a", n, 0, r, run_ms) for r in reads]

    big = 134_217_728
    rows = (stage(0, [0, 0]) + stage(1, [1, 1, 90]) + stage(2, [big, big + 2]) + stage(3, [5, 6, 7, 8, 9], 10)
            + stage(4, [5, 6, 7]) + stage(5, [0, 0, 3]))
    tasks = spark.createDataFrame(rows, "app_id string, stage_id int, stage_attempt int, shuffle_read_bytes long, run_ms long")
    cores = spark.createDataFrame([("a", 4)], "app_id string, cores long")
    got = {r.stage_id: r for r in D.shuffle_balance(tasks, cores).collect()}
    assert [got[i].verdict for i in range(6)] == [
        "no_shuffle", "key_skew", "too_few_partitions", "too_many_partitions", "balanced", "key_skew"]
    assert got[2].median_bytes == big + 1 and got[5].ratio is None and got[1].ratio == 90 and got[1].total_bytes == 92
