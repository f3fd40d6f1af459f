"""Spark event logs as tables.

Input is one row per collected log line: ``(log_file, line_no, line)``.
Each line is parsed once with ``from_json`` against an explicit schema that
covers every field the diagnostics read (no schema inference).  Lines that
are not a JSON object are flagged instead of failing the job.  Nested plan trees are kept as their raw JSON text.

Lines collected twice are dropped after parsing by an aggregate on (log_file,
line_no), which combines copies map-side and shuffles parsed fields, not lines.
Every event gets the ``app_id`` of its log's ApplicationStart.
"""

from __future__ import annotations

import re
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SQL_PREFIX = "org.apache.spark.sql.execution.ui."
APP_START = "SparkListenerApplicationStart"
APP_END = "SparkListenerApplicationEnd"
ENV_UPDATE = "SparkListenerEnvironmentUpdate"
JOB_START = "SparkListenerJobStart"
JOB_END = "SparkListenerJobEnd"
TASK_END = "SparkListenerTaskEnd"
STAGE_COMPLETED = "SparkListenerStageCompleted"
BLOCK_UPDATED = "SparkListenerBlockUpdated"
SQL_START = SQL_PREFIX + "SparkListenerSQLExecutionStart"
SQL_ADAPTIVE = SQL_PREFIX + "SparkListenerSQLAdaptiveExecutionUpdate"
# The events that the diagnostics read.
EVENTS = (APP_START, APP_END, ENV_UPDATE, JOB_START, JOB_END, TASK_END, STAGE_COMPLETED, BLOCK_UPDATED,
          SQL_START, SQL_ADAPTIVE)

_L, _I, _S, _B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()
_SMAP = T.MapType(_S, _S)


def _st(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


# Fields of the listener events that the diagnostics use, by JSON name.
EVENT_SCHEMA = _st(
    ("Event", T.VariantType()),
    ("App Name", _S), ("App ID", _S), ("Timestamp", _L),
    ("Spark Properties", _SMAP),
    ("Job ID", _I), ("Submission Time", _L), ("Completion Time", _L),
    ("Stage IDs", T.ArrayType(_I)), ("Properties", _SMAP),
    ("Job Result", _st(("Result", _S))),
    ("Stage ID", _I), ("Stage Attempt ID", _I),
    ("Task End Reason", _st(("Reason", _S), ("Class Name", _S), ("Description", _S))),
    ("Task Info", _st(("Task ID", _L), ("Index", _I), ("Attempt", _I), ("Launch Time", _L),
                      ("Executor ID", _S), ("Finish Time", _L), ("Failed", _B), ("Killed", _B))),
    ("Task Metrics", _st(("Executor Run Time", _L), ("JVM GC Time", _L),
                         ("Memory Bytes Spilled", _L), ("Disk Bytes Spilled", _L),
                         ("Input Metrics", _st(("Bytes Read", _L))),
                         ("Shuffle Read Metrics", _st(("Remote Bytes Read", _L), ("Local Bytes Read", _L))),
                         ("Shuffle Write Metrics", _st(("Shuffle Bytes Written", _L))))),
    ("Stage Info", _st(("Stage ID", _I), ("Stage Attempt ID", _I), ("Number of Tasks", _I),
                       ("Submission Time", _L), ("Completion Time", _L), ("Failure Reason", _S))),
    ("Block Updated Info", _st(("Block Manager ID", _st(("Executor ID", _S))), ("Block ID", _S),
                               ("Memory Size", _L), ("Disk Size", _L))),
    ("executionId", _L), ("description", _S), ("sparkPlanInfo", _S),
    ("modifiedConfigs", _SMAP), ("time", _L),
)
# The fields of task-end events, for readers that need no others: figures, and failures.
TASK_FIELDS = ("Stage ID", "Stage Attempt ID", "Task Info", "Task Metrics")
FAILURE_FIELDS = ("Stage ID", "Stage Attempt ID", "Task Info", "Task End Reason")


def parse_lines(lines: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Parse lines as they are scanned: adds ``e`` (the event struct), ``event`` (text
    Event name or NULL) and ``valid`` (the line is a JSON object).

    ``fields`` names the JSON fields to read besides ``Event`` (default: all).
    """
    schema = T.StructType([f for f in EVENT_SCHEMA if fields is None or f.name == "Event" or f.name in fields])
    # In brackets, text after the object is an error or a second object.
    found = F.from_json(F.concat(F.lit("["), "line", F.lit("]")), T.ArrayType(schema))
    # The explode keeps the optimizer from copying the parser into each expression that reads its result.
    parsed = lines.withColumn("__found", F.explode(F.array(found)))
    is_text = F.expr("schema_of_variant(e.Event)") == F.lit("STRING")
    return (parsed.withColumn("e", F.get("__found", F.lit(0)))
            .withColumn("valid", F.coalesce((F.size("__found") == 1) & F.col("e").isNotNull(), F.lit(False)))
            .drop("__found")
            .withColumn("event", F.when(F.col("valid") & is_text,
                                        F.expr("variant_get(e.Event, '$', 'string')"))))


def line_report(lines: DataFrame) -> DataFrame:
    """Per (log_file, line_no): valid, event, chars, and ``copies``, the number of rows collected."""
    slim = parse_lines(lines).select("log_file", "line_no", "valid", "event", F.length("line").alias("chars"))
    return slim.groupBy("log_file", "line_no").agg(
        *[F.first(c).alias(c) for c in ("valid", "event", "chars")], F.count(F.lit(1)).alias("copies"))


def run_of(log_file: str = "log_file") -> Column:
    """What names the run of a log file.

    A rolled log is a folder ``eventlog_v2_...`` whose first file alone has the
    ApplicationStart; a log of one file stands for itself.
    """
    folder = F.regexp_extract(log_file, r"^(.*/)?eventlog_v2_[^/]+/", 0)
    return F.coalesce(F.nullif(folder, F.lit("")), F.col(log_file))


def app_ids(lines: DataFrame, rolled: bool = False) -> DataFrame:
    """(run, app_id) of every log that has an ApplicationStart.

    A log is a file, or with ``rolled`` also a folder of rolled files, of which
    only the first has the start.
    """
    starts = parse_lines(lines.where(F.col("line").contains(APP_START)), ["App ID"]).where(F.col("event") == APP_START)
    return (starts.groupBy((run_of() if rolled else F.col("log_file")).alias("run"))
            .agg(F.min(F.col("e.`App ID`")).alias("app_id")).where("app_id is not null"))


def events(lines: DataFrame, kinds: Sequence[str] = EVENTS, fields: Sequence[str] | None = None,
           rolled: bool = False) -> DataFrame:
    """Parsed, deduplicated events with their App ID: log_file, line_no, app_id, event, e.

    Logs without an ApplicationStart are left out.
    Only events of ``kinds`` are kept, and only their parsed ``fields`` are shuffled.
    ``rolled``: files of one folder ``eventlog_v2_...`` are one log.
    """
    names = [f.name for f in EVENT_SCHEMA if f.name != "Event" and (fields is None or f.name in fields)]
    usable = (parse_lines(lines, names).filter(F.col("event").isin(*kinds))
              .select("log_file", "line_no", F.struct("event", F.struct(*[F.col(f"e.`{n}`") for n in names]).alias("e"))
                      .alias("parsed")))
    once = usable.groupBy("log_file", "line_no").agg(F.first("parsed").alias("parsed"))
    return (once.withColumn("run", run_of() if rolled else F.col("log_file")).join(app_ids(lines, rolled), "run")
            .select("log_file", "line_no", "app_id", "parsed.*"))


def ms_to_ts(c: Column) -> Column:
    """Epoch milliseconds (as logged) to a timestamp."""
    return F.timestamp_millis(c)


def task_fields() -> list[Column]:
    """Task-end figures as columns (stage, task, executor, times, metrics, failed).

    A missing metric counts as 0.
    """
    m = "e.`Task Metrics`"
    info = "e.`Task Info`"

    def metric(path: str) -> Column:
        return F.coalesce(F.col(f"{m}.{path}"), F.lit(0)).cast("bigint")

    return [
        F.col("e.`Stage ID`").cast("int").alias("stage_id"),
        F.col("e.`Stage Attempt ID`").cast("int").alias("stage_attempt"),
        F.col(f"{info}.`Task ID`").cast("bigint").alias("task_id"),
        F.col(f"{info}.`Attempt`").cast("int").alias("attempt"),
        F.col(f"{info}.`Executor ID`").alias("executor_id"),
        ms_to_ts(F.col(f"{info}.`Launch Time`")).alias("launch_time"),
        ms_to_ts(F.col(f"{info}.`Finish Time`")).alias("finish_time"),
        metric("`Executor Run Time`").alias("run_ms"),
        metric("`JVM GC Time`").alias("gc_ms"),
        metric("`Input Metrics`.`Bytes Read`").alias("input_bytes"),
        (metric("`Shuffle Read Metrics`.`Remote Bytes Read`")
         + metric("`Shuffle Read Metrics`.`Local Bytes Read`")).alias("shuffle_read_bytes"),
        metric("`Shuffle Write Metrics`.`Shuffle Bytes Written`").alias("shuffle_write_bytes"),
        metric("`Memory Bytes Spilled`").alias("memory_spill_bytes"),
        metric("`Disk Bytes Spilled`").alias("disk_spill_bytes"),
        F.coalesce(F.col(f"{info}.`Failed`"), F.lit(False)).alias("failed"),
    ]


def task_rows(ev: DataFrame) -> DataFrame:
    """One row per task-end event; failed attempts and retries are separate rows."""
    return ev.filter(F.col("event") == TASK_END).select("app_id", *task_fields())


def read_log_files(spark, path: str, root: str | None = None) -> DataFrame:
    """Read Spark event-log files as (log_file, line_no, line).

    Folders are searched recursively, so rolling logs (``eventlog_v2_*/events_*``)
    and single-file logs both work.  ``log_file`` is the path relative to
    ``root`` (default: ``path``).  Plain files go through Spark's splittable
    text reader; ``.zstd`` files (the default codec of rolling logs) are
    decompressed file by file.  Logs in other codecs raise an error.
    """
    other = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.{lz4,lzf,snappy}*").load(path).select("path").first())
    if other:
        raise ValueError(f"only plain and zstd event logs can be read, not {other[0]}")
    base = (root or path).rstrip("/")
    plain = _read_plain_lines(spark, path)
    packed = _read_zstd_lines(spark, path)
    root_path = base.split(":", 1)[-1].lstrip("/")
    # Strip everything up to and including the root folder (scheme and authority included).
    rel = F.regexp_replace(F.col("path"), "^.*?" + re.escape(root_path) + "/?", "")
    return (plain.unionByName(packed)
            .select(rel.alias("log_file"), F.col("line_no").cast("bigint"), "line"))


def _read_plain_lines(spark, path: str) -> DataFrame:
    """Exact 1-based line numbers without putting a whole file into one task.

    Lines are counted per file split, a running sum over those few split
    counts gives each split's first line number, and each line adds its
    position inside its split.
    """
    from pyspark.sql import Window

    raw = (spark.read.option("recursiveFileLookup", "true").text(path)
           .select(F.col("_metadata.file_path").alias("path"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("pos"),
                   F.col("value").alias("line")))
    raw = raw.filter(~F.col("path").rlike(r"\.zstd(\.[^/]*)?$"))
    splits = raw.groupBy("path", "block").agg(F.count(F.lit(1)).alias("n"), F.min("pos").alias("first_pos"))
    w = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("before", F.coalesce(F.sum("n").over(w), F.lit(0))).drop("n")
    return (raw.join(offsets, ["path", "block"])
            .select("path", (F.col("before") + F.col("pos") - F.col("first_pos") + 1).alias("line_no"), "line"))


_LINES_SCHEMA = "path string, line_no bigint, line string"
_CHUNK_LINES = 20_000


def _zstd_file_lines(batches):
    """Decompress whole .zstd files (one stream each) into numbered lines, in bounded chunks.

    A log cut off mid-frame (a run still writing or stopped) yields the lines
    decoded before the cut.
    """
    import io

    import pandas as pd
    import zstandard

    for pdf in batches:
        for file_path, content in zip(pdf["path"], pdf["content"]):
            reader = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(content), read_across_frames=True)
            text = io.TextIOWrapper(reader, encoding="utf-8", errors="replace")
            rows, n = [], 0
            for line in text:
                n += 1
                rows.append((file_path, n, line.rstrip("\r\n")))
                if len(rows) >= _CHUNK_LINES:
                    yield pd.DataFrame(rows, columns=["path", "line_no", "line"])
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=["path", "line_no", "line"])


def _read_zstd_lines(spark, path: str) -> DataFrame:
    """Lines of the .zstd logs below ``path`` (zstd streams cannot be split, so one task per file)."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.zstd*").load(path).select("path", "content"))
    return files.mapInPandas(_zstd_file_lines, _LINES_SCHEMA)

