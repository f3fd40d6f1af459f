"""Session helpers: building a session and finding shared storage.

Jobs never invent machine-local folders on a cluster.  Outputs and lineage
cuts go under the shared folder that the cluster names in
``spark.checkpoint.dir`` (or an explicit ``curata.output.root``).  Only a
local-mode session with neither setting gets a fresh scratch folder, which
is then recorded as the session's checkpoint folder.
"""

from __future__ import annotations

import tempfile
from contextlib import contextmanager

from pyspark.sql import SparkSession

OUTPUT_ROOT_CONF = "curata.output.root"


def build_session(app_name: str = "curata", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with settings suited to this workload."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Streaming state (seen order ids, dedup keys) lives in RocksDB, off the JVM heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="curata-ckpt-"))
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession, job: str) -> str:
    """Where a job publishes its zones when the caller names no root.

    ``curata.output.root`` wins; otherwise the shared checkpoint folder.  The
    folder is the same for every run of a job, so a run replaces the last one's
    zones.
    """
    base = spark.conf.get(OUTPUT_ROOT_CONF, None) or f"{shared_dir(spark)}/zones"
    return f"{base.rstrip('/')}/{job}"


@contextmanager
def small_scan_tasks(spark: SparkSession, max_bytes: int = 32 * 1024 * 1024):
    """Let the jobs run inside read at most ``max_bytes`` of a table's files per task.

    For jobs that group or sort rows in the tasks that scan them: narrow rows take
    about ten times as much memory there as in compressed files, and Spark's default
    of 128 MB a task lets that grow to gigabytes on large tables.
    """
    setting = "spark.sql.files.maxPartitionBytes"
    previous = spark.conf.get(setting)
    spark.conf.set(setting, str(min(max_bytes, _bytes(previous))))
    try:
        yield
    finally:
        spark.conf.set(setting, previous)


@contextmanager
def small_shuffle_tasks(spark: SparkSession, rows: int, most_rows: int = 1_000_000):
    """Let the tasks after a shuffle of ``rows`` rows inside get about ``most_rows`` each.

    For jobs that group narrow rows by a key with many values: a distinct id takes
    about 8 bytes in shuffle files and twenty times as much in a task that counts it.
    Larger tables get more partitions, and adaptive execution merges only small ones.
    """
    number, size = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    previous = {setting: spark.conf.get(setting) for setting in (number, size)}
    spark.conf.set(number, str(max(int(previous[number]), -(-rows // most_rows))))
    spark.conf.set(size, str(min(8 * most_rows, _bytes(previous[size]))))
    try:
        yield
    finally:
        for setting, value in previous.items():
            spark.conf.set(setting, value)


def _bytes(size: str) -> int:
    """A size setting such as ``128MB``, ``64m`` or ``1048576`` in bytes."""
    number = size.strip().lower().removesuffix("b")
    power = "kmgtp".find(number[-1:]) + 1 if number[-1:].isalpha() else 0
    return int(number[:-1] if power else number) * 1024 ** power


def input_bytes(spark: SparkSession, *paths: str) -> int:
    """Total size of the files below ``paths`` (a listing: file contents are not read)."""
    from pyspark.sql import functions as F

    total = 0
    for path in paths:
        listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
                   .select(F.sum("length")))
        total += int(listing.first()[0] or 0)
    return total


def size_shuffle_partitions(spark: SparkSession, *paths: str, target_bytes: int = 256 * 1024 * 1024,
                            expansion: float = 3.0, minimum: int | None = None) -> int:
    """Set ``spark.sql.shuffle.partitions`` so each shuffle partition holds about ``target_bytes``.

    Columnar, compressed input usually grows a few times once decoded into
    shuffle rows (``expansion``).  Adaptive execution then coalesces small
    partitions, so erring high is cheap while erring low spills.
    """
    floor = minimum or 2 * spark.sparkContext.defaultParallelism
    wanted = int(input_bytes(spark, *paths) * expansion / target_bytes) + 1
    n = max(floor, wanted)
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    return n
