"""The clean/quarantine split on hand-built edge rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from curata.operators import quality
from curata.operators.schema import ORDER_CONTRACT
from tests.conftest import rows_of

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

# Made-up orders, one per trap: NULLs in each column, a bad twin before a
# good one, an exact re-delivery, lower-case country, NaN amount, unknown product.
EDGE_ROWS = [
    (1, 1, 10, 1, 100.0, "US"), (2, 2, 10, 1, 0.0, "IN"), (3, None, 10, 1, 5.0, "US"),
    (4, None, 11, 2, 5.0, "US"), (5, 3, None, 1, 5.0, "UK"), (6, 4, 10, None, 5.0, "UK"),
    (7, 5, 10, 1, None, "CA"), (8, 6, None, 1, -1.0, "UNKNOWN"), (9, 7, 10, 1, 5.0, None),
    (10, 8, 10, 1, 5.0, "us"), (11, 1, 12, 1, 7.0, "US"), (12, 9, 10, 1, -2.0, "US"),
    (13, 9, 10, 1, 2.0, "US"), (14, 10, 10, 5000, 3.0, "CA"), (15, 11, 10, 1, float("nan"), "US"),
]


@pytest.fixture
def edge(spark):
    rows = [(o, c, p, a, k, T0 + dt.timedelta(minutes=s), 20260301) for s, o, c, p, a, k in EDGE_ROWS]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ORDER_CONTRACT.fields)
    return spark.createDataFrame(rows, schema + ", ingested_at timestamp, batch_id int")


def test_every_row_lands_once(edge):
    split = quality.split_clean_quarantine(edge)
    clean, quar = split.clean.collect(), split.quarantine.collect()
    assert len(clean) == 5 and len(quar) == 10
    assert sorted(r.order_id for r in clean) == [1, 2, 9, 10, 11]


def test_reasons(edge):
    q = {(r.order_id, r.customer_id): r.reasons for r in quality.split_clean_quarantine(edge).quarantine.collect()}
    assert q[(6, None)] == ["null_customer_id", "negative_amount", "invalid_country"]
    assert q[(7, 10)] == ["null_country"]
    assert q[(1, 12)] == ["duplicate_order_id"]
    assert q[(8, 10)] == ["invalid_country"]
    assert all(len(v) > 0 for v in q.values())


def test_valid_copy_wins_over_invalid_earlier_copy(edge):
    clean = {r.order_id: r for r in quality.clean_rows(edge).collect()}
    assert clean[9].amount == 2.0
    assert math.isnan(clean[11].amount)


def test_report_counts(edge):
    report = {r.check_name: r.failed_count for r in quality.quality_report(edge).collect()}
    assert [report[n] for n in ("null_order_id", "null_customer_id", "null_product_id", "null_amount",
                                "negative_amount", "invalid_country", "duplicate_order_id")] == [2, 2, 1, 1, 2, 2, 3]
    assert quality.failed_total(quality.quality_report(edge)) == 13


def test_gate(edge):
    report = quality.quality_report(edge)
    assert quality.gate(report, fail_fast=False) == 13
    with pytest.raises(quality.QualityGateError) as err:
        quality.gate(report, fail_fast=True)
    assert err.value.failed_total == 13 and len(err.value.report) == 7


def test_split_counts_law(edge):
    c = quality.split_counts(edge).first()
    assert c.raw_rows == c.clean_rows + c.quarantined_by_rule + c.quarantined_as_duplicate
    assert (c.clean_rows, c.quarantined_by_rule, c.quarantined_as_duplicate) == (5, 9, 1)


def test_exact_redelivery_quarantined_once(spark, edge):
    doubled = edge.unionByName(edge.filter(F.col("order_id") == 2))
    split = quality.split_clean_quarantine(doubled)
    assert split.clean.count() == 5
    dups = [r for r in split.quarantine.collect() if r.order_id == 2]
    assert len(dups) == 1 and dups[0].reasons == ["duplicate_order_id"]


def test_dedup_first_arrival_keeps_null_keys(edge):
    out = quality.dedup_first_arrival(edge).collect()
    assert sum(1 for r in out if r.order_id is None) == 2
    firsts = {r.order_id: r for r in out if r.order_id is not None}
    assert firsts[9].amount == -2.0 and firsts[1].customer_id == 10


def test_empty_input(spark, edge):
    empty = edge.limit(0)
    split = quality.split_clean_quarantine(empty)
    assert split.clean.count() == 0 and split.quarantine.count() == 0
    assert {r.failed_count for r in quality.quality_report(empty).collect()} == {0}


def test_persisted_split_matches_lazy_split(spark, edge):
    doubled = edge.unionByName(edge.filter(F.col("order_id").isin(1, 2)))
    lazy = quality.split_clean_quarantine(doubled)
    shared = lazy.persist()
    try:
        assert rows_of(shared.quarantine.collect()) == rows_of(lazy.quarantine.collect())
        assert rows_of(shared.clean.collect()) == rows_of(lazy.clean.collect())
    finally:
        shared.unpersist()


def test_row_tags_do_not_depend_on_split_planning(spark, data_dir):
    from curata.plans import inputs
    root = f"{data_dir}/sf0.01"
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")

    def kept_tags():
        split = quality.split_clean_quarantine(inputs.aligned_landing(spark, root))
        return sorted(tuple(r[0]) for r in split.kept.select("__row_tag").collect())

    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(128 * 1024 * 1024))
        whole = kept_tags()
        spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
        assert inputs.landing(spark, root).rdd.getNumPartitions() > 4
        assert kept_tags() == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
