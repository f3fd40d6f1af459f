"""Order jobs: alignment, drift, quality, the split and the business reports.

Every job reads the order tables below ``root`` and returns a DataFrame.
Jobs whose purpose is to publish a zone write it (overwriting) and return
the zone as read back, so the caller sees exactly what was published.
"""

from __future__ import annotations

import datetime as _dt
import logging
from typing import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from curata.functions.rules import ALLOWED_COUNTRIES, DUPLICATE_REASON, ORDER_CHECK_RULES
from curata.operators import joins, layout, quality, schema
from curata.operators.metrics import revenue_by, top_groups
from curata.plans import inputs
from curata.plans.inputs import CONTRACT_COLUMNS
from curata.session import output_root, small_scan_tasks
from curata.sources.tables import written_once
from curata.sources.zones import (ZONE_AGGREGATES, ZONE_CLEAN, ZONE_QUALITY, ZONE_QUARANTINE,
                                  Publisher)

log = logging.getLogger("curata.orders")

HOT_SHARE = 0.05
CANDIDATE_KEYS = ("product_id", "customer_id", "country")


def _publisher(spark: SparkSession, job: str, out_root: str | None) -> Publisher:
    return Publisher(spark, out_root or output_root(spark, job))


# --- alignment and drift -------------------------------------------------

def align_landing_to_contract(spark: SparkSession, root: str) -> DataFrame:
    """Landed orders projected onto the five-column contract, rows untouched."""
    return schema.align(inputs.landing(spark, root), schema.ORDER_CONTRACT)


def align_feed_to_contract(spark: SparkSession, root: str) -> DataFrame:
    """The drifted feed mapped onto the contract (rename, convert, add, drop)."""
    return schema.align(inputs.feed_v2(spark, root), schema.ORDER_CONTRACT,
                        aliases=schema.FEED_V2_ALIASES)


def drift_report_landing(spark: SparkSession, root: str) -> DataFrame:
    """Per-column drift of the landed orders against the contract."""
    return schema.drift_report(inputs.landing(spark, root), schema.ORDER_CONTRACT)


def drift_report_feed(spark: SparkSession, root: str) -> DataFrame:
    """Per-column drift of the second feed, with values lost in conversion."""
    return schema.drift_report(inputs.feed_v2(spark, root), schema.ORDER_CONTRACT,
                               aliases=schema.FEED_V2_ALIASES)


def strict_schema_check(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Strict contract on both sources: a drifted source is rejected, others curated.

    Returns one row per (source, column_name, change) of the rejected sources.
    """
    pub = _publisher(spark, "strict_schema_check", out_root)
    rows = []
    for source, df in (("landing", inputs.landing(spark, root)), ("feed_v2", inputs.feed_v2(spark, root))):
        try:
            aligned = schema.enforce_strict(df, source)
        except schema.SchemaDriftError as err:
            log.error("source %s rejected: %s", source, err.drift)
            rows.extend((source, c, ch) for c, ch in err.drift)
            continue
        split = quality.split_clean_quarantine(aligned).persist()
        try:
            pub.write(split.clean, f"{source}/{ZONE_CLEAN}")
            pub.write(split.quarantine, f"{source}/{ZONE_QUARANTINE}")
        finally:
            split.unpersist()
    return spark.createDataFrame(rows, "source string, column_name string, change string")


# --- quality --------------------------------------------------------------

def quality_report_landing(spark: SparkSession, root: str, out_root: str | None = None,
                           run_time: _dt.datetime | None = None) -> DataFrame:
    """Seven quality checks over the landed orders, written to the quality zone."""
    pub = _publisher(spark, "quality_report_landing", out_root)
    report = quality.quality_report(inputs.aligned_landing(spark, root), "orders", run_time=run_time)
    pub.write(report, ZONE_QUALITY)
    return pub.read(ZONE_QUALITY)


def quality_report_feed(spark: SparkSession, root: str, out_root: str | None = None,
                        run_time: _dt.datetime | None = None) -> DataFrame:
    """Seven quality checks over the aligned second feed, written to the quality zone."""
    pub = _publisher(spark, "quality_report_feed", out_root)
    report = quality.quality_report(inputs.aligned_feed(spark, root), "orders_feed_v2", run_time=run_time)
    pub.write(report, ZONE_QUALITY)
    return pub.read(ZONE_QUALITY)


def clean_orders(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Valid orders, one per order_id (first to arrive), published to the clean zone."""
    pub = _publisher(spark, "clean_orders", out_root)
    pub.write(inputs.clean_landing(spark, root, carry=("ingested_at",)).select(*CONTRACT_COLUMNS),
              ZONE_CLEAN)
    return pub.read(ZONE_CLEAN)


def quarantine_orders(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Every landed row that is not clean, with all its reasons, published."""
    pub = _publisher(spark, "quarantine_orders", out_root)
    # Only the quarantine is written, so the dedup is used once and nothing is cached.
    split = quality.split_clean_quarantine(inputs.aligned_landing(spark, root))
    pub.write(split.quarantine.select(*CONTRACT_COLUMNS, "reasons"), ZONE_QUARANTINE)
    return pub.read(ZONE_QUARANTINE)


def split_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw, clean, rule-quarantined and duplicate-quarantined row counts."""
    return quality.split_counts(inputs.aligned_landing(spark, root))


def dedup_orders_first_arrival(spark: SparkSession, root: str) -> DataFrame:
    """One row per order_id (earliest arrival) before validation; NULL ids pass through."""
    aligned = inputs.aligned_landing(spark, root, carry=("ingested_at",))
    return quality.dedup_first_arrival(aligned).select(*CONTRACT_COLUMNS, "ingested_at")


def duplicate_order_ids(spark: SparkSession, root: str) -> DataFrame:
    """Order ids delivered more than once: copies, differing versions, first and last arrival."""
    df = inputs.aligned_landing(spark, root, carry=("ingested_at",)).filter(F.col("order_id").isNotNull())
    version = F.struct("customer_id", "product_id", "amount", "country")
    return (df.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(version).alias("versions"),
                 F.min("ingested_at").alias("first_ingested_at"),
                 F.max("ingested_at").alias("last_ingested_at"))
            .filter(F.col("copies") >= 2)
            .select("order_id", F.col("copies").cast("bigint"), F.col("versions").cast("bigint"),
                    "first_ingested_at", "last_ingested_at"))


def quality_policy_outcomes(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """What each bad-row policy (drop, quarantine, fail fast, continue) would publish.

    Two small aggregates decide every policy; the quality report is written
    under each policy that proceeds.
    """
    pub = _publisher(spark, "quality_policy_outcomes", out_root)
    aligned = inputs.aligned_landing(spark, root)
    report = quality.quality_report(aligned, "orders").cache()
    try:
        total_failed = quality.failed_total(report)
        c = quality.split_counts(aligned).first()
        raw, clean = int(c["raw_rows"]), int(c["clean_rows"])
        outcomes = [
            ("drop", True, clean, 0, raw - clean),
            ("quarantine", True, clean, raw - clean, 0),
            ("fail_fast", total_failed == 0,
             clean if total_failed == 0 else 0, raw - clean if total_failed == 0 else 0, 0),
            ("continue", True, raw, 0, 0),
        ]
        for policy, proceeds, *_ in outcomes:
            if proceeds:
                pub.write(report, f"{policy}/{ZONE_QUALITY}")
    finally:
        report.unpersist()
    return spark.createDataFrame(outcomes, "policy string, proceeds boolean, published_rows bigint, "
                                           "quarantined_rows bigint, dropped_rows bigint")


def quality_on_write_single_pass(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publish the clean zone and collect row-level quality counts while the input is read for it.

    The tasks that read the input also write its valid rows, and count all rows
    as they do.  Spark takes the counts of each such task once, even if it has to
    run one again, and repeated orders are dropped from the written rows.
    """
    pub = _publisher(spark, "quality_on_write_single_pass", out_root)
    aligned = inputs.aligned_landing(spark, root, carry=("ingested_at",))
    obs = Observation("row_quality")
    counted = aligned.observe(obs, F.count(F.lit(1)).alias("total_count"),
                              *[F.count_if(F.coalesce(r.column(), F.lit(False))).alias(r.name)
                                for r in ORDER_CHECK_RULES])
    valid = written_once(quality.tag_reasons(counted).where(F.size("reasons") == 0).drop("reasons"), "valid-orders")
    pub.write(quality.clean_rows(valid).select(*CONTRACT_COLUMNS), ZONE_CLEAN)
    m = obs.get
    names = ["total_count"] + [r.name for r in ORDER_CHECK_RULES]
    return spark.createDataFrame([tuple(int(m[n]) for n in names)],
                                 ", ".join(f"{n} bigint" for n in names))


def quarantine_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows per reason, and how many have it as their only reason."""
    aligned = inputs.aligned_landing(spark, root)
    broken = (quality.tag_reasons(aligned).select(F.explode("reasons").alias("reason"), F.size("reasons").alias("n"))
              .groupBy("reason").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("n") == 1).alias("only_reason")))
    copies = F.col("quarantined_as_duplicate")
    repeats = (quality.split_counts(aligned).where(copies > 0)
               .select(F.lit(DUPLICATE_REASON).alias("reason"), copies.alias("rows"), copies.alias("only_reason")))
    return broken.unionByName(repeats)


def quarantine_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows per (load batch, reason), to see which load days carry the bad rows.

    A row with several reasons counts once under each; ``share`` is the
    batch's quarantined rows with that reason over all its landed rows.
    """
    tagged = quality.tag_reasons(inputs.aligned_landing(spark, root))
    totals = tagged.groupBy("batch_id").agg(F.count(F.lit(1)).alias("batch_rows"),
                                            F.count_if(F.size("reasons") == 0).alias("valid"))
    kept = inputs.clean_landing(spark, root).groupBy("batch_id").agg(F.count(F.lit(1)).alias("kept"))
    repeats = (totals.join(kept, "batch_id", "left")
               .select("batch_id", F.lit(DUPLICATE_REASON).alias("reason"),
                       (F.col("valid") - F.coalesce("kept", F.lit(0))).alias("rows")).where("rows > 0"))
    per = (tagged.select("batch_id", F.explode("reasons").alias("reason"))
           .groupBy("batch_id", "reason").agg(F.count(F.lit(1)).alias("rows")).unionByName(repeats))
    return per.join(totals, "batch_id").select(
        F.col("batch_id").cast("int"), "reason", F.col("rows").cast("bigint"),
        (F.col("rows") / F.col("batch_rows")).alias("share"))


def invalid_country_values(spark: SparkSession, root: str) -> DataFrame:
    """Country values failing the allowed-country rule, byte for byte, with counts."""
    c = F.col("country")
    return (inputs.landing(spark, root).select("country")
            .filter(c.isNotNull() & ~c.isin(list(ALLOWED_COUNTRIES)))
            .groupBy(c.alias("country_value")).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .withColumn("chars", F.length("country_value").cast("int")))


def late_arrivals_by_batch(spark: SparkSession, root: str, grace_hours: float = 24) -> DataFrame:
    """Per load batch: rows, rows arriving after the batch day plus grace, largest lag."""
    df = inputs.landing(spark, root).select("batch_id", "ingested_at")
    lag_us = F.unix_micros("ingested_at") - _batch_day_start_us()
    late = _late(grace_hours)
    return (df.groupBy("batch_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.count_if(late).cast("bigint").alias("late_rows"),
                 (F.max(lag_us) / F.lit(3_600_000_000.0)).alias("max_lag_hours")))


def _batch_day_start_us():
    """Start of the batch's UTC business day (batch_id is yyyymmdd), in epoch microseconds."""
    return (F.unix_date(F.to_date(F.col("batch_id").cast("string"), "yyyyMMdd")).cast("bigint")
            * 86_400_000_000)


def _late(grace_hours: float):
    """The row arrived more than ``grace_hours`` after its batch day ended."""
    return (F.unix_micros("ingested_at") - _batch_day_start_us()) > F.lit(int((24 + grace_hours) * 3_600_000_000))


def late_revenue_by_batch(spark: SparkSession, root: str, grace_hours: float = 24) -> DataFrame:
    """Per load batch: clean orders and revenue, and how much of each arrived late.

    A kept order is late when its own row arrived more than ``grace_hours``
    after its batch day ended; late revenue is what a report closed on time
    would have missed.
    """
    clean = inputs.clean_landing(spark, root)
    late = _late(grace_hours)
    return clean.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("amount").alias("total_amount"),
        F.count_if(late).cast("bigint").alias("late_orders"),
        F.coalesce(F.sum(F.when(late, F.col("amount"))), F.lit(0.0)).alias("late_amount"))


def distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct customers over all landed rows (NULL one value) and over clean rows."""
    raw = inputs.landing(spark, root).select("customer_id")
    clean = inputs.clean_landing(spark, root).select("customer_id")
    clean_distinct = clean.select(F.count_distinct("customer_id")).scalar()
    return raw.agg(
        (F.count_distinct("customer_id") + F.max(F.when(F.col("customer_id").isNull(), 1).otherwise(0)))
        .cast("bigint").alias("raw_distinct"),
        clean_distinct.cast("bigint").alias("clean_distinct"))


# --- joins and business results -------------------------------------------

def _clean_contract(spark: SparkSession, root: str) -> DataFrame:
    return inputs.clean_landing(spark, root, carry=("ingested_at",)).select(*CONTRACT_COLUMNS)


def _clean_once(spark: SparkSession, root: str) -> DataFrame:
    """Clean orders as a written table, for jobs that go over them more than once."""
    with small_scan_tasks(spark):
        return written_once(_clean_contract(spark, root), "clean-orders")


def enrich_orders_with_category(spark: SparkSession, root: str) -> DataFrame:
    """Clean orders with their product category; the small product table is broadcast."""
    return joins.enrich(_clean_contract(spark, root), inputs.products(spark, root), how="left",
                        strategy="auto")


def orders_products_inner_join(spark: SparkSession, root: str) -> DataFrame:
    """Clean orders whose product exists, with its category."""
    return joins.enrich(_clean_contract(spark, root), inputs.products(spark, root), how="inner",
                        strategy="auto")


def orders_products_full_join(spark: SparkSession, root: str) -> DataFrame:
    """Full outer join of clean orders and products (unmatched on either side kept)."""
    clean, products = _clean_once(spark, root), inputs.products(spark, root)
    # A full join would put a hot product's orders in one task.
    ordered = joins.enrich(clean, products, how="left", keep_dim_key="product_key")
    used = clean.select(F.col("product_id").cast(products.schema["product_id"].dataType)).distinct()
    unordered = products.join(used, "product_id", "left_anti").withColumnRenamed("product_id", "product_key")
    return ordered.unionByName(unordered, allowMissingColumns=True)


def product_order_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every product with its clean order count and revenue (NULL revenue when unordered).

    Orders are aggregated per product before the join, so the join sees one
    row per ordered product instead of every order.
    """
    per_product = revenue_by(_clean_contract(spark, root), ["product_id"], count_name="orders")
    prods = inputs.products(spark, root)
    pp = per_product.select(F.col("product_id").cast(prods.schema["product_id"].dataType).alias("__pid"),
                            "orders", "total_amount")
    return (prods.join(pp, prods["product_id"] == pp["__pid"], "left")
            .select(prods["product_id"], "category",
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), "total_amount"))


def enrich_sort_merge(spark: SparkSession, root: str) -> DataFrame:
    """Same rows as the broadcast enrichment, through a sort-merge join."""
    return joins.enrich(_clean_contract(spark, root), inputs.products(spark, root), how="left",
                        strategy="merge")


def enrich_shuffle_hash(spark: SparkSession, root: str) -> DataFrame:
    """Same rows as the broadcast enrichment, through a shuffled hash join."""
    return joins.enrich(_clean_contract(spark, root), inputs.products(spark, root), how="left",
                        strategy="shuffle_hash")


def salted_enrich_join(spark: SparkSession, root: str, buckets: int = 64,
                       min_share: float = HOT_SHARE) -> DataFrame:
    """Same rows as the plain enrichment, with hot products spread over salt buckets."""
    return joins.salted_join(_clean_once(spark, root), inputs.products(spark, root),
                             buckets=buckets, how="left", min_share=min_share)


def skew_split_shuffle_join(spark: SparkSession, root: str) -> DataFrame:
    """Same rows as the plain enrichment, through a shuffle join whose skewed
    partitions adaptive execution may split at run time."""
    return joins.enrich(_clean_contract(spark, root), inputs.products(spark, root), how="left",
                        strategy="shuffle_merge")


def _enriched(spark: SparkSession, root: str, carry=()) -> DataFrame:
    clean = inputs.clean_landing(spark, root, carry=("ingested_at",) + tuple(carry))
    return joins.enrich(clean.select(*CONTRACT_COLUMNS, *carry), inputs.products(spark, root), how="left")


def revenue_by_country_category(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Order count and revenue per (country, category); published sorted by revenue."""
    pub = _publisher(spark, "revenue_by_country_category", out_root)
    agg = revenue_by(_enriched(spark, root), ["country", "category"])
    pub.write(agg.orderBy(F.col("total_amount").desc(), "country", "category"), ZONE_AGGREGATES)
    return pub.read(ZONE_AGGREGATES)


def revenue_top_groups(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k (country, category) groups with the most revenue, ranked."""
    agg = revenue_by(_enriched(spark, root), ["country", "category"])
    ranked = top_groups(agg, k, [F.col("total_amount").desc(), F.col("country").asc(),
                                 F.col("category").asc_nulls_last()])
    return ranked.select("rank", "country", "category", "order_count", "total_amount")


def revenue_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Clean orders and revenue per load batch (each kept row's own batch)."""
    return revenue_by(inputs.clean_landing(spark, root), ["batch_id"], count_name="orders")


def country_category_grid(spark: SparkSession, root: str) -> DataFrame:
    """Revenue for every allowed country x product category, zero-filled.

    The grid is built by exploding the four countries onto the distinct
    categories (no cross join); revenue is aggregated first and joined on.
    """
    grid = (inputs.products(spark, root).select("category").distinct()
            .withColumn("country", F.explode(F.array(*[F.lit(c) for c in ALLOWED_COUNTRIES]))))
    agg = revenue_by(_enriched(spark, root).filter(F.col("category").isNotNull()), ["country", "category"])
    return (grid.join(agg, ["country", "category"], "left")
            .select("country", "category",
                    F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
                    F.coalesce("total_amount", F.lit(0.0)).alias("total_amount")))


# Amount bands: name, lower bound (inclusive), upper bound (exclusive, None = unbounded).
DEFAULT_BANDS = (("small", 0.0, 50.0), ("medium", 50.0, 200.0), ("large", 200.0, 500.0),
                 ("outlier", 500.0, None))


def orders_by_amount_band(spark: SparkSession, root: str, bands: Sequence = DEFAULT_BANDS) -> DataFrame:
    """Clean orders placed in amount bands by a range condition, totalled per band."""
    band_df = spark.createDataFrame([(b, float(x), None if y is None else float(y)) for b, x, y in bands], "band string, lower double, upper double")
    clean = _clean_contract(spark, root).select("amount")
    banded = joins.band_join(clean, band_df, "amount")
    agg = banded.groupBy("band").agg(F.count(F.lit(1)).alias("orders"),
                                     F.sum("amount").alias("total_amount"))
    return (band_df.select("band").join(agg, "band", "left")
            .select("band", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("total_amount", F.lit(0.0)).alias("total_amount")))


def orders_without_product(spark: SparkSession, root: str) -> DataFrame:
    """Product ids referenced by clean orders that the product table lacks."""
    per_product = revenue_by(_clean_contract(spark, root), ["product_id"], count_name="orders")
    prods = inputs.products(spark, root)
    dtype = prods.schema["product_id"].dataType
    return (joins.join_on(per_product, prods.select(F.col("product_id").alias("__pid")),
                          F.col("product_id").cast(dtype) == F.col("__pid"), "left_anti", strategy="auto")
            .select("product_id", F.col("orders").cast("bigint"), "total_amount"))


def cross_source_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Order ids present in both the landing and the second feed, with row counts."""
    def counts(df, name):
        return (df.select("order_id").filter(F.col("order_id").isNotNull())
                .groupBy("order_id").agg(F.count(F.lit(1)).cast("bigint").alias(name)))
    return counts(inputs.landing(spark, root), "landing_rows").join(
        counts(inputs.feed_v2(spark, root), "feed_rows"), "order_id", "inner")


# --- layout and skew --------------------------------------------------------

def partition_histogram_by_product(spark: SparkSession, root: str, n: int = 8) -> DataFrame:
    """Rows per partition after hash-partitioning clean orders into n by product_id.

    The partition counts before and after are logged.
    """
    clean = _clean_once(spark, root)
    parted = layout.repartition_by(clean, n, ["product_id"])
    log.info("clean orders: %d partitions before, %d after", layout.partition_count(clean), layout.partition_count(parted))
    return layout.partition_histogram(parted).select(F.col("partition_id").cast("int"),
                                                     F.col("rows").cast("bigint"))


def repartition_before_after(spark: SparkSession, root: str, n: int = 8) -> DataFrame:
    """Rows per partition of the clean orders as they lie and after repartitioning by product_id."""
    clean = _clean_once(spark, root)
    before = layout.partition_count(clean)
    sides = {"before": (clean, before), "after": (clean.repartition(n, "product_id"), n)}
    counts = [layout.partition_histogram(df).withColumn("side", F.lit(side)) for side, (df, _) in sides.items()]

    def rows(side: str):
        found = F.map_from_entries(F.collect_list(F.when(F.col("side") == side, F.struct("partition_id", "rows"))))
        every = F.sequence(F.lit(0), F.lit(sides[side][1] - 1)) if sides[side][1] else F.array().cast("array<int>")
        return F.transform(every, lambda i: F.coalesce(found[i], F.lit(0).cast("bigint"))).alias(f"rows_{side}")

    return counts[0].unionByName(counts[1]).agg(
        F.coalesce(F.sum(F.when(F.col("side") == "after", F.col("rows"))), F.lit(0)).alias("clean_rows"),
        F.lit(before).alias("partitions_before"), rows("before"), F.lit(n).alias("partitions_after"), rows("after"))


def hot_keys(spark: SparkSession, root: str, min_share: float = HOT_SHARE) -> DataFrame:
    """Key values holding at least min_share of clean orders, per candidate column."""
    return layout.hot_keys(_clean_contract(spark, root), CANDIDATE_KEYS, min_share)


def skew_profile(spark: SparkSession, root: str, n: int = 8) -> DataFrame:
    """How evenly each candidate key can split the clean orders over n partitions."""
    return layout.skew_profile(_clean_contract(spark, root), CANDIDATE_KEYS, n)


def salted_repartition(spark: SparkSession, root: str, buckets: int = 64, n: int = 8,
                       min_share: float = HOT_SHARE) -> DataFrame:
    """Clean orders with a salt, laid out by (product_id, salt) so hot products spread."""
    clean = _clean_once(spark, root)
    hot = joins.hot_values(clean, "product_id", min_share)
    return layout.salted_repartition(clean, "product_id", hot, buckets, n,
                                     salt_columns=CONTRACT_COLUMNS)


def coalesce_partitions(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """Clean orders merged into at most n partitions without a shuffle."""
    # Without the written table the dedup itself would run in n tasks.
    return layout.coalesce_partitions(_clean_once(spark, root), n)


def rebalance_output_files(spark: SparkSession, root: str, files: int = 8,
                           out_root: str | None = None) -> DataFrame:
    """Write the clean zone as ``files`` evenly sized files and describe them."""
    pub = _publisher(spark, "rebalance_output_files", out_root)
    pub.write(_clean_contract(spark, root), ZONE_CLEAN, files=files)
    per_file = (pub.read(ZONE_CLEAN).groupBy(F.col("_metadata.file_path").alias("f"))
                .agg(F.count(F.lit(1)).alias("n")))
    return per_file.agg(F.count(F.lit(1)).cast("bigint").alias("files"),
                        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
                        F.max("n").cast("bigint").alias("largest_file_rows"),
                        F.min("n").cast("bigint").alias("smallest_file_rows"))


def choose_salt_buckets(spark: SparkSession, root: str, n: int = 8, tolerance: float = 1.25,
                        candidates: Sequence[int] = (1, 2, 4, 8, 16, 32, 64, 128, 256),
                        min_share: float = HOT_SHARE) -> DataFrame:
    """Raise the salt bucket count for hot products until the largest partition
    is within ``tolerance`` of the mean.

    Every candidate count is measured in one scan with the partitioner's own
    hash; ``chosen`` marks the smallest count meeting the tolerance (or the
    best one when none does).
    """
    clean = _clean_once(spark, root)
    hot = joins.hot_values(clean, "product_id", min_share)
    trials = layout.salt_bucket_trials(clean, "product_id", hot, candidates, n,
                                       salt_columns=CONTRACT_COLUMNS)
    ok = F.col("max_over_mean") <= F.lit(tolerance)
    best = trials.select(F.coalesce(F.min(F.when(ok, F.col("buckets"))),
                                    F.min_by("buckets", "max_over_mean"))).scalar()
    return trials.select("buckets", "max_partition_rows", "mean_partition_rows", "max_over_mean",
                         (F.col("buckets") == best).alias("chosen"))
