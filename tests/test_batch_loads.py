"""Loading orders batch by batch ends where curating them all at once does."""

import datetime

from pyspark.sql import functions as F

from curata.operators.quality import split_clean_quarantine
from curata.plans import inputs
from curata.plans.batch_loads import LoadedZones, load_batch, load_orders_by_batch
from curata.plans.reference_sql import CLEAN_ORDERS, CURATE_ORDERS_RUN, LOAD_ORDERS_BY_BATCH
from tests.conftest import duck, rows_of


def test_loads_end_where_one_run_over_everything_does(spark, sf0001, tmp_path):
    folder, out = sf0001, str(tmp_path / "zones")
    got = load_orders_by_batch(spark, folder, out).collect()
    assert rows_of(got) == rows_of(duck(folder).execute(LOAD_ORDERS_BY_BATCH).fetchall())
    zones = LoadedZones.read(spark, out)
    assert rows_of(zones.clean().select(*inputs.CONTRACT_COLUMNS).collect()) == rows_of(
        duck(folder).execute(CLEAN_ORDERS).fetchall())
    assert rows_of(zones.revenue().collect()) == rows_of(duck(folder).execute(CURATE_ORDERS_RUN).fetchall())
    last = max(got, key=lambda r: r.batch_id)
    assert (zones.clean().count(), zones.quarantine().count()) == (last.clean_rows, last.quarantine_rows)
    whole = split_clean_quarantine(inputs.aligned_landing(spark, folder)).quarantine
    reasons = lambda df: rows_of(df.groupBy("reasons").count().collect())
    assert reasons(zones.quarantine()) == reasons(whole)


def test_earlier_copies_replace_published_rows(spark, tmp_path):
    """Made-up orders: copies that arrived before, after and together with the published one."""
    at = lambda hour: datetime.datetime(2026, 1, 1, hour)
    schema = "order_id long, customer_id long, product_id int, amount double, country string, ingested_at timestamp, batch_id int"
    batches = {
        1: [(1, 7, 1, 5.0, "US", at(5), 1), (2, 7, 1, 6.0, "US", at(5), 1), (3, 7, 2, 7.0, "UK", at(5), 1)],
        2: [(1, 7, 1, 4.0, "US", at(4), 2), (2, 7, 1, 6.0, "US", at(5), 2), (3, 7, 2, 8.0, "UK", at(6), 2),
            (4, None, 2, 1.0, "UK", at(6), 2), (5, 7, 9, 2.0, "CA", at(6), 2), (5, 7, 9, 2.0, "CA", at(6), 2)],
        3: [(9, 7, 1, -1.0, "US", at(7), 3)],  # nothing becomes clean
        4: [(i, 7, 2, 3.0, "IN", at(1), 4) for i in (2, 3)],  # nothing is left of the first part
    }
    products = spark.createDataFrame([(1, "toys"), (2, "books")], "product_id int, category string")
    out = str(tmp_path / "zones")
    for number, rows in batches.items():
        path = str(tmp_path / f"batch{number}")
        spark.createDataFrame(rows, schema).write.parquet(path)
        for _ in range(2):  # the second time changes nothing
            zones = load_batch(spark, spark.read.parquet(path), number, products, out)
            assert zones == LoadedZones.read(spark, out) and zones.loads == number
        if number == 2:
            assert rows_of(zones.clean().select("order_id", "amount", "batch_id").collect()) == rows_of(
                [(1, 4.0, 2), (2, 6.0, 1), (3, 7.0, 1), (5, 2.0, 2)])
            assert rows_of(zones.quarantine().select("order_id", "amount", F.element_at("reasons", 1)).collect()) == rows_of(
                [(1, 5.0, "duplicate_order_id"), (2, 6.0, "duplicate_order_id"), (3, 8.0, "duplicate_order_id"),
                 (4, 1.0, "null_customer_id"), (5, 2.0, "duplicate_order_id")])
    assert set(zones.clean_parts) == {2, 4}
    assert rows_of(zones.revenue().collect()) == rows_of(
        [("US", "toys", 1, 4.0), ("CA", None, 1, 2.0), ("IN", "books", 2, 6.0)])
    assert zones.clean().count() + zones.quarantine().count() == sum(map(len, batches.values()))
