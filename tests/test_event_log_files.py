"""Reading real Spark event-log files written by a child Spark process."""

import glob
import os
import subprocess
import sys
import textwrap

import pytest

from curata.operators import diagnostics as D
from curata.sources import event_log as L

JOB = textwrap.dedent('''
    import sys
    from pyspark.sql import SparkSession, functions as F
    spark = (SparkSession.builder.master("local[2]").appName("logged-run")
             .config("spark.ui.enabled", "false").config("spark.eventLog.enabled", "true")
             .config("spark.eventLog.dir", sys.argv[1]).config("spark.eventLog.compress", "false")
             .config("spark.eventLog.logBlockUpdates.enabled", "true")
             .config("spark.sql.shuffle.partitions", "4").getOrCreate())
    facts = spark.range(20000).withColumn("k", F.col("id") % 50).cache()
    facts.count()
    dim = spark.range(50).withColumnRenamed("id", "k")
    facts.join(dim, "k").groupBy("k").count().collect()
    facts.join(dim.hint("merge"), "k").groupBy("k").count().collect()
    spark.stop()
''')


@pytest.fixture(scope="module")
def log_dir(tmp_path_factory):
    out = tmp_path_factory.mktemp("eventlogs")
    script = out / "job.py"
    script.write_text(JOB)
    subprocess.run([sys.executable, str(script), f"file://{out}"], check=True, timeout=300,
                   stdout=subprocess.DEVNULL, stderr=subprocess.DEVNULL)
    return str(out)


def test_line_numbers_are_exact_across_splits(spark, log_dir):
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        got = {(r.log_file, r.line_no): r.line for r in L.read_log_files(spark, log_dir).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    path = glob.glob(os.path.join(log_dir, "eventlog_v2_*", "events_*"))[0]
    with open(path) as f:
        want = [line.rstrip("\n") for line in f]
    name = os.path.relpath(path, log_dir)
    assert [got[(name, i + 1)] for i in range(len(want))] == want
    assert os.path.getsize(path) > 8192 * 2


def test_diagnostics_on_a_real_log(spark, log_dir):
    ev = L.events(L.read_log_files(spark, log_dir), rolled=True)
    app = D.application_summary(ev).first()
    assert app.app_name == "logged-run" and app.finished and app.tasks > 0
    census = D.plan_census(ev).collect()
    assert any(r.broadcast_hash_joins > 0 for r in census) and any(r.sort_merge_joins > 0 for r in census)
    cache = D.cache_footprint(ev).collect()
    assert cache and all(r.fits_in_memory for r in cache)
    assert L.task_rows(ev).count() == app.tasks


@pytest.fixture(scope="module")
def default_log_dir(tmp_path_factory):
    """A log written with Spark's default event-log settings (rolling, zstd-compressed)."""
    out = tmp_path_factory.mktemp("default_eventlogs")
    script = out / "job.py"
    script.write_text(JOB.replace('.config("spark.eventLog.compress", "false")', ""))
    subprocess.run([sys.executable, str(script), f"file://{out}"], check=True, timeout=300,
                   stdout=subprocess.DEVNULL, stderr=subprocess.DEVNULL)
    return str(out)


def test_compressed_rolling_log(spark, default_log_dir):
    import io

    import zstandard

    paths = glob.glob(os.path.join(default_log_dir, "eventlog_v2_*", "events_*.zstd"))
    assert paths, "expected a zstd-compressed rolling log"
    lines = L.read_log_files(spark, default_log_dir)
    got = {(r.log_file, r.line_no): r.line for r in lines.collect()}
    for path in paths:
        with open(path, "rb") as f:
            text = io.TextIOWrapper(zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True),
                                    encoding="utf-8").read()
        want = text.splitlines()
        name = os.path.relpath(path, default_log_dir)
        assert [got[(name, i + 1)] for i in range(len(want))] == want
    app = D.application_summary(L.events(lines, rolled=True)).first()
    assert app.app_name == "logged-run" and app.finished and app.tasks > 0


def test_rolled_log_keeps_later_files(spark):
    # Made-up log lines: only the first file of a rolled log names the application.
    start = '{"Event":"SparkListenerApplicationStart","App ID":"a1"}'
    task = '{"Event":"SparkListenerTaskEnd","Stage ID":3,"Task Info":{"Task ID":7}}'
    lines = spark.createDataFrame([("eventlog_v2_a1/events_1_a1", 1, start), ("eventlog_v2_a1/events_2_a1", 1, task)],
                                  "log_file string, line_no bigint, line string")
    row = L.task_rows(L.events(lines, rolled=True)).first()
    assert (row.app_id, row.stage_id, row.task_id) == ("a1", 3, 7)
    assert L.task_rows(L.events(lines)).count() == 0  # taken file by file, the second has no start


def test_lines_are_parsed_once_per_scan(spark):
    lines = spark.createDataFrame([], "log_file string, line_no bigint, line string")
    plan = L.task_rows(L.events(lines, [L.TASK_END], L.TASK_FIELDS))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") <= 2  # once for the tasks, once for the lines that name an application


def test_only_whole_objects_are_valid_lines(spark):
    cases = {'{"Event":"X"}': True, '{"Event":"X","Timestamp":"text"}': True, '{"Event":"X"} more': False,
             '{"Event":"X"},{}': False, '[1]': False, '{"Event"': False, "": False, "{}": True, "3": False}
    lines = spark.createDataFrame([("f", i, line) for i, line in enumerate(cases)],
                                  "log_file string, line_no bigint, line string")
    got = {r.line: r.valid for r in L.parse_lines(lines).select("line", "valid").collect()}
    assert got == cases


def test_unreadable_codec_is_an_error(spark, tmp_path):
    (tmp_path / "events_1_a.lz4").write_bytes(b"made up")
    with pytest.raises(ValueError, match="lz4"):
        L.read_log_files(spark, str(tmp_path))
