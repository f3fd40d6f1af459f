"""Jobs whose output SQL cannot state exactly: checked by laws, brute force or a real shuffle."""

import math
import os

import pytest

from curata.operators import layout
from curata.plans import diagnostics, orders
from curata.plans.reference_sql import CLEAN_ORDERS, TUNING_ADVICE_SYMPTOMS
from tests.conftest import duck, rows_of


@pytest.fixture(scope="module")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_salted_repartition(spark, sf001):
    out = orders.salted_repartition(spark, sf001)
    rows = out.collect()
    assert rows_of([r[:5] for r in rows]) == rows_of(duck(sf001).execute(CLEAN_ORDERS).fetchall())
    assert layout.partition_count(out) == 8
    hot = {r.product_id for r in rows if r.salt != 0}
    assert hot == {1}
    assert len({r.salt for r in rows if r.product_id == 1}) > 1
    assert all(0 <= r.salt < 64 for r in rows)
    again = {r.order_id: r.salt for r in orders.salted_repartition(spark, sf001).collect()}
    assert all(again[r.order_id] == r.salt for r in rows)


def test_rebalance_output_files(spark, sf001):
    r = orders.rebalance_output_files(spark, sf001, files=8).first()
    clean = len(duck(sf001).execute(CLEAN_ORDERS).fetchall())
    assert (r.files, r.total_rows) == (8, clean)
    assert r.largest_file_rows <= 2 * math.ceil(clean / 8)


def test_choose_salt_buckets_predicts_the_real_layout(spark, sf001):
    trials = {r.buckets: r for r in orders.choose_salt_buckets(spark, sf001).collect()}
    chosen = [b for b, r in trials.items() if r.chosen]
    assert len(chosen) == 1
    for buckets in (1, chosen[0]):
        real = orders.salted_repartition(spark, sf001, buckets=buckets)
        sizes = [r.rows for r in layout.partition_histogram(real).collect()]
        assert max(sizes) == trials[buckets].max_partition_rows
    assert trials[chosen[0]].max_over_mean <= 1.25 or chosen[0] == min(trials, key=lambda b: trials[b].max_over_mean)


def test_tuning_advice_symptoms(spark, sf001):
    got = diagnostics.tuning_advice(spark, sf001).collect()
    assert all(r.advice for r in got)
    assert rows_of([r[:4] for r in got]) == rows_of(duck(sf001).execute(TUNING_ADVICE_SYMPTOMS).fetchall())
    symptoms = {r.symptom for r in got}
    assert {"straggler", "spill", "gc", "tiny_tasks", "huge_tasks", "heavy_shuffle"} <= symptoms


def test_small_lookup_sort_merge(spark, sf001):
    flagged = diagnostics.small_lookup_sort_merge(spark, sf001).collect()
    census = {(r.app_id, r.execution_id): r for r in diagnostics.plan_census(spark, sf001).collect()}
    assert flagged
    for r in flagged:
        assert census[(r.app_id, r.execution_id)].sort_merge_joins > 0
        assert 0 < r.smallest_shuffle_bytes <= r.broadcast_threshold_bytes


def test_registered_jobs_scan_whole_tables(spark, sf001):
    plan = orders.clean_orders(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Limit" not in plan and "Sample" not in plan
    counts = orders.split_counts(spark, sf001).first()
    assert counts.raw_rows == spark.read.parquet(f"{sf001}/order_landing.parquet").count()


def test_layouts_before_and_after_repartitioning(spark, sf0001):
    row = orders.repartition_before_after(spark, sf0001, n=5).first()
    want = {r.partition_id: r.rows for r in orders.partition_histogram_by_product(spark, sf0001, n=5).collect()}
    assert row.rows_after == [want.get(i, 0) for i in range(5)] and row.partitions_after == 5
    assert len(row.rows_before) == row.partitions_before and sum(row.rows_before) == sum(row.rows_after) == row.clean_rows
