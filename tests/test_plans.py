"""Physical plans: single scans, pushed-down filters, and no shuffle where none is needed."""

import re

import pytest

from curata.operators import quality
from curata.plans import batch_loads, diagnostics, inputs, orders
from curata.session import small_scan_tasks, small_shuffle_tasks
from curata.sources.event_log import EVENT_SCHEMA, FAILURE_FIELDS, TASK_END


def _executed(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan):
    return len(re.findall(r"FileScan parquet", plan))


def test_quality_report_reads_the_input_once(spark, sf0001):
    plan = _executed(quality.quality_report(inputs.aligned_landing(spark, sf0001)))
    assert _scans(plan) == 1


def test_split_counts_reads_the_input_once(spark, sf0001):
    plan = _executed(orders.split_counts(spark, sf0001))
    assert _scans(plan) == 1


def test_clean_rows_push_filters_and_prune_columns(spark, sf0001):
    plan = _executed(quality.clean_rows(inputs.aligned_landing(spark, sf0001)))
    assert "PushedFilters: [IsNotNull(order_id)" in plan
    assert "coupon_code" not in plan


def test_broadcast_enrichment_does_not_shuffle_orders_by_product(spark, sf0001):
    plan = _executed(orders.enrich_orders_with_category(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan
    assert not re.search(r"hashpartitioning\([^)]*product_id", plan)


def test_sort_merge_and_shuffle_hash_shuffle_both_sides_by_product(spark, sf0001):
    for job, node in ((orders.enrich_sort_merge, "SortMergeJoin"), (orders.enrich_shuffle_hash, "ShuffledHashJoin")):
        plan = _executed(job(spark, sf0001))
        assert node in plan
        assert len(re.findall(r"hashpartitioning\(cast\(product_id#\d+ as bigint\)|hashpartitioning\(__dim_key", plan)) >= 2


def test_top_groups_keep_k_rows_per_task(spark, sf0001):
    plan = _executed(orders.revenue_top_groups(spark, sf0001))
    assert "TakeOrderedAndProject" in plan


def test_coalesced_orders_are_deduplicated_before(spark, sf0001):
    df = orders.coalesce_partitions(spark, sf0001, 2)
    assert df.rdd.getNumPartitions() <= 2
    assert "Aggregate" not in _executed(df)


def test_failed_tasks_parse_no_other_events(spark, sf0001, monkeypatch):
    stored = []
    monkeypatch.setattr(diagnostics, "written_once", lambda df, name: stored.append(df) or df)
    diagnostics.failed_tasks(spark, sf0001)
    assert stored[0].schema["e"].dataType.names == [f.name for f in EVENT_SCHEMA if f.name in FAILURE_FIELDS]
    assert [r.event for r in stored[0].select("event").distinct().collect()] == [TASK_END]


def test_row_tags_are_short(spark, sf0001):
    """They are sorted with the rows, so they hold no paths."""
    kept = quality.split_clean_quarantine(inputs.aligned_landing(spark, sf0001)).kept
    assert kept.schema[quality.ROW_TAG].dataType.simpleString() == "struct<file:bigint,row:bigint>"


def test_small_scan_tasks_keep_a_smaller_setting(spark):
    setting = "spark.sql.files.maxPartitionBytes"
    previous = spark.conf.get(setting)
    try:
        for size, used in (("64k", 65536), ("1MB", 1 << 20), ("2048", 2048), ("1g", 32 << 20)):
            spark.conf.set(setting, size)
            with small_scan_tasks(spark):
                assert spark.conf.get(setting) == str(used)
            assert spark.conf.get(setting) == size
    finally:
        spark.conf.set(setting, previous)


def test_tasks_that_count_ids_stay_small(spark):
    """More rows give more tasks after a shuffle, and small tables keep the session's number."""
    setting = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(setting)
    for rows, used in ((1000, previous), (40_000_001, "41")):
        with small_shuffle_tasks(spark, rows):
            assert spark.conf.get(setting) == used
        assert spark.conf.get(setting) == previous


def test_loads_read_only_their_batch(spark, sf0001, tmp_path, monkeypatch):
    plans = []
    monkeypatch.setattr(batch_loads, "load_batch", lambda spark, batch, *rest: plans.append(_executed(batch)))
    monkeypatch.setattr(batch_loads, "read_load_log", lambda spark, root: spark.createDataFrame(
        [], batch_loads._LOG_SCHEMA))
    batch_loads.load_orders_by_batch(spark, sf0001, str(tmp_path))
    assert plans and all(re.search(r"PartitionFilters: \[[^\]]*batch_id", plan) for plan in plans)
