"""Loading landed orders batch by batch into published zones.

A daily load reads its own batch and, of the clean zone, only the orders that
the batch holds too.  An order keeps the copy that arrived first: a copy in the
batch that comes before the published one takes its place, and the row it
replaces moves to the quarantine zone.

Zones consist of parts.  The clean zone has one part per batch whose rows it
holds, and a load writes its own part and those that lose a row, as new files.
A load takes effect when its entry in the load log is written, in one step: one
that breaks off before leaves the zones as they were and can be run again.  Loads
into the same zones must run one at a time.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.functions.rules import DUPLICATE_REASON
from curata.operators import joins, quality
from curata.operators.metrics import revenue_by
from curata.operators.schema import ORDER_CONTRACT, align
from curata.plans import inputs
from curata.plans.inputs import CARRY, CONTRACT_COLUMNS
from curata.session import output_root
from curata.sources.archive import archive_raw, read_archive
from curata.sources.tables import written_once
from curata.sources.zones import ZONE_AGGREGATES, ZONE_CLEAN, ZONE_QUARANTINE, new_run_id, write_table, zone_path

LOAD_LOG = "_loads"
_COUNTS = ["landed_rows", "new_orders", "replaced_orders", "clean_rows", "quarantine_rows"]
_LOG_SCHEMA = (f"number int, batch_id int, {', '.join(f'{c} bigint' for c in _COUNTS)}, "
               "clean_parts map<int,struct<run:string,rows:bigint>>, quarantine_parts array<string>")
_ORDER_COLUMNS = (", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ORDER_CONTRACT.fields)
                  + ", ingested_at timestamp, batch_id int")
_ZONE_SCHEMAS = {
    ZONE_CLEAN: _ORDER_COLUMNS,
    ZONE_QUARANTINE: f"{_ORDER_COLUMNS}, reasons array<string>",
    ZONE_AGGREGATES: "country string, category string, order_count bigint, total_amount double",
}


@dataclass
class LoadedZones:
    """The zones below ``root`` as the loads so far left them."""

    spark: SparkSession
    root: str
    loads: int = 0
    batches: set = field(default_factory=set)
    clean_parts: dict = field(default_factory=dict)   # batch_id -> (run that wrote the part, rows)
    quarantine_parts: list = field(default_factory=list)
    quarantine_rows: int = 0

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "LoadedZones":
        """What the load log says; without a log, zones that hold nothing."""
        try:
            log = read_load_log(spark, root)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return cls(spark, root)
        entries = log.orderBy("number").collect()  # one small row per load
        if not entries:
            return cls(spark, root)
        last = entries[-1]
        return cls(spark, root, last["number"], {r["batch_id"] for r in entries},
                   {b: (p["run"], p["rows"]) for b, p in last["clean_parts"].items()},
                   last["quarantine_parts"], last["quarantine_rows"])

    def _parts(self, zone: str, batches=None) -> DataFrame | None:
        paths = [f"{zone_path(self.root, zone)}/{run}/part={b}" for b, (run, _) in self.clean_parts.items()
                 if batches is None or b in batches]
        # A given schema spares a look into the files.
        return self.spark.read.schema(_ZONE_SCHEMAS[zone]).parquet(*paths) if paths else None

    def clean(self, batches=None) -> DataFrame | None:
        """The clean orders (of some batches), or None where there are none."""
        return self._parts(ZONE_CLEAN, batches)

    def quarantine(self) -> DataFrame | None:
        """All other rows loaded so far, with their reasons."""
        paths = [f"{zone_path(self.root, ZONE_QUARANTINE)}/{run}" for run in self.quarantine_parts]
        return self.spark.read.schema(_ZONE_SCHEMAS[ZONE_QUARANTINE]).parquet(*paths) if paths else None

    def revenue(self) -> DataFrame | None:
        """Orders and revenue per country and category, added up from those of the parts."""
        parts = self._parts(ZONE_AGGREGATES)
        return parts and parts.groupBy("country", "category").agg(
            F.sum("order_count").alias("order_count"), F.sum("total_amount").alias("total_amount"))


def read_load_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per load: its batch, what it changed, and the parts that made up the zones after it."""
    return spark.read.schema(_LOG_SCHEMA).parquet(f"{zone_path(root, LOAD_LOG)}/*")


def load_batch(spark: SparkSession, batch: DataFrame, batch_id: int, products: DataFrame, root: str) -> LoadedZones:
    """Load one batch of aligned orders into the zones below ``root``.

    A batch that is in the load log already changes nothing.  Categories are
    those of ``products`` when a part is written.
    """
    zones = LoadedZones.read(spark, root)
    if batch_id in zones.batches:
        return zones
    run, columns = new_run_id(), [*CONTRACT_COLUMNS, *CARRY]
    rank = lambda row: F.struct(*[F.col(f"{row}.{c}") for c in quality.FIRST_ARRIVAL_ORDER])
    types = {f.name: f.dataType for f in ORDER_CONTRACT.fields}  # the zones are read by them
    batch = batch.select(*[F.col(c).cast(types[c]) if c in types else c for c in columns])
    split = quality.split_clean_quarantine(batch)
    split = split.sharing(written_once(split.kept, "first-arrivals"))
    first = split.clean.select("order_id", F.struct(*columns).alias("own"))
    published = zones.clean()
    if published is None:
        met = first.withColumn("old", F.lit(None).cast(first.schema["own"].dataType))
    else:
        low, high = first.agg(F.min("order_id"), F.max("order_id")).first()
        # Of the zone only the ids within the range of the batch are shuffled, and none are sorted;
        # the rows of those that both hold, mostly few, are fetched after that.
        published = published.where(F.col("order_id").between(F.lit(low), F.lit(high)))
        both = written_once(published.select("order_id").join(
            first.select("order_id").hint("shuffle_hash"), "order_id", "left_semi"), "loaded-again")
        same = published.join(both, "order_id", "left_semi")
        met = first.join(same.select("order_id", F.struct(*columns).alias("old")), "order_id", "left")
    met = written_once(met.withColumn("enters", F.col("old").isNull() | (rank("own") < rank("old"))), "met-orders")
    refused = split.quarantine.select(*columns, "reasons")
    again = (met.select(F.when(F.col("enters"), F.col("old")).otherwise(F.col("own")).alias("row"))
             .where("row is not null").select("row.*").withColumn("reasons", F.array(F.lit(DUPLICATE_REASON))))
    quarantined = write_table(refused.unionByName(again), f"{zone_path(root, ZONE_QUARANTINE)}/{run}")

    # One row per part that changes: None stands for orders that are new to the zone.
    entered = {r["part"]: r["count"] for r in
               met.where("enters").groupBy(F.col("old.batch_id").alias("part")).count().collect()}
    new, touched = entered.pop(None, 0), set(entered)
    clean = met.where("enters").select("own.*")
    if touched:
        replaced = met.where("enters and old is not null").select("order_id")
        clean = clean.unionByName(zones.clean(touched).join(replaced, "order_id", "left_anti"))
    clean_path = f"{zone_path(root, ZONE_CLEAN)}/{run}"
    write_table(clean.withColumn("part", F.col("batch_id")), clean_path, partition_by=["part"])
    parts = {b: p for b, p in zones.clean_parts.items() if b not in touched}
    if new or touched:
        written = spark.read.schema(f"{_ORDER_COLUMNS}, part int").parquet(clean_path)
        parts |= {r["part"]: (run, r["count"]) for r in written.groupBy("part").count().collect()}
        enriched = joins.enrich(written, products, how="left", strategy="auto")
        write_table(revenue_by(enriched, ["part", "country", "category"]).coalesce(1),
                    f"{zone_path(root, ZONE_AGGREGATES)}/{run}", partition_by=["part"])

    done = LoadedZones(spark, root, zones.loads + 1, zones.batches | {batch_id}, parts,
                       [*zones.quarantine_parts, run], zones.quarantine_rows + quarantined)
    entry = (done.loads, batch_id, new + quarantined, new, sum(entered.values()), sum(n for _, n in parts.values()),
             done.quarantine_rows, parts, done.quarantine_parts)
    spark.createDataFrame([entry], _LOG_SCHEMA).coalesce(1).write.parquet(f"{zone_path(root, LOAD_LOG)}/{run}")
    return done


def load_orders_by_batch(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Load all landed orders one batch after the other; returns what each load changed.

    One row per batch: landed rows, orders that became clean, clean rows that an
    earlier copy replaced, and the rows of both zones after the load.  Without
    ``out_root`` the loads start from empty zones in a new folder.
    """
    out = out_root.rstrip("/") if out_root else f"{output_root(spark, 'load_orders_by_batch')}/{new_run_id()}"
    # Landed rows are dealt out by batch once, so that a load reads no other batch's files.
    archive_raw(inputs.landing(spark, root).where("batch_id is not null"), f"{out}/raw", "landing")
    landed = align(read_archive(spark, f"{out}/raw", "landing"), ORDER_CONTRACT, carry=CARRY)
    products = inputs.products(spark, root)
    for row in landed.select("batch_id").distinct().orderBy("batch_id").collect():
        load_batch(spark, landed.where(F.col("batch_id") == row["batch_id"]), row["batch_id"], products, out)
    return read_load_log(spark, out).select("batch_id", *_COUNTS)
