"""Publishing Parquet zones.

Every zone is overwritten, never appended.  Row counts are gathered while
the zone is written (``DataFrame.observe``), so publishing costs no extra
scan, and each run leaves a small manifest per zone (run id, rows) that lets
a later check tell whether two zones came from the same run.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Zone folders below an output root, in the order a curation run writes them.
ZONE_AGGREGATES = "aggregates/revenue_by_country_category"
ZONE_CLEAN = "curated/orders_clean"
ZONE_QUARANTINE = "quarantine/orders_invalid"
ZONE_QUALITY = "quality/dq_report"
ZONE_DRIFT = "quality/drift_report"
MANIFESTS = "_manifests"


def new_run_id() -> str:
    """A sortable, unique id for one publishing run (UTC time plus a random suffix)."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def zone_path(root: str, zone: str) -> str:
    """The folder of ``zone`` below an output root."""
    return f"{root.rstrip('/')}/{zone}"


def write_table(df: DataFrame, path: str, files: int | None = None,
                max_records_per_file: int | None = None, partition_by=None) -> int:
    """Overwrite ``path`` with ``df`` as Parquet; returns the rows written.

    ``files`` first spreads the rows round-robin over that many tasks, which
    gives that many evenly sized files whatever the key skew.
    """
    obs = Observation()
    # Counted by the tasks that write: these count once even if Spark runs one of them again.
    out = (df.repartition(files) if files else df).observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = out.write.mode("overwrite")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get.get("rows", 0))


@dataclass
class Publisher:
    """Writes zones below one root under one run id and records manifests."""

    spark: SparkSession
    root: str
    run_id: str = field(default_factory=new_run_id)
    written: dict = field(default_factory=dict)

    def write(self, df: DataFrame, zone: str, **kw) -> int:
        rows = write_table(df, zone_path(self.root, zone), **kw)
        self.written[zone] = rows
        manifest = self.spark.createDataFrame(
            [(self.run_id, zone, rows, _dt.datetime.now(_dt.timezone.utc))],
            "run_id string, zone string, rows bigint, written_at timestamp")
        manifest.coalesce(1).write.mode("overwrite").json(self.manifest_path(zone))
        return rows

    def manifest_path(self, zone: str) -> str:
        return zone_path(self.root, f"{MANIFESTS}/{zone.replace('/', '__')}")

    def read(self, zone: str) -> DataFrame:
        return self.spark.read.parquet(zone_path(self.root, zone))


def read_manifest(spark: SparkSession, root: str, zone: str) -> DataFrame:
    """The manifest (run id, rows, time) last written for ``zone`` below ``root``."""
    path = zone_path(root, f"{MANIFESTS}/{zone.replace('/', '__')}")
    return spark.read.schema("run_id string, zone string, rows bigint, written_at timestamp").json(path)
