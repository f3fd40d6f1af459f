"""Alignment and drift reporting on each kind of drift."""

import pytest

from curata.operators import schema


def test_drift_cases(spark):
    # Made-up feed rows: a renamed, a retyped, a missing and extra columns, and bad number texts.
    df = spark.createDataFrame(
        [(1, 5, 3_000_000_000, "1.5", "x", "CPN_1"), (2, 6, 7, " 2e1 ", "y", None), (3, None, 8, "1,234.50", "z", None),
         (4, 7, 9, "x", "w", None), (5, 8, 1, "NaN", "v", None)],
        "Order_ID bigint, cust_id int, product_id bigint, amount string, channel string, coupon_code string")
    aligned = schema.align(df, schema.ORDER_CONTRACT, aliases={"cust_id": "customer_id"})
    assert aligned.columns == ["order_id", "customer_id", "product_id", "amount", "country"]
    rows = aligned.orderBy("order_id").collect()
    assert rows[0].product_id is None and rows[0].amount == 1.5 and rows[0].customer_id == 5
    assert rows[1].amount == 20.0 and rows[2].amount is None and rows[3].amount is None
    assert rows[4].amount != rows[4].amount  # NaN
    assert all(r.country is None for r in rows)
    report = {r.column_name: r for r in schema.drift_report(df, schema.ORDER_CONTRACT,
                                                            aliases={"cust_id": "customer_id"}).collect()}
    assert report["customer_id"].change == "renamed"
    assert (report["product_id"].change, report["product_id"].cast_failures) == ("type_changed", 1)
    assert (report["amount"].change, report["amount"].cast_failures) == ("type_changed", 2)
    assert report["country"].change == "missing" and report["country"].actual_type is None
    assert report["channel"].change == "extra" and report["coupon_code"].expected_type is None
    assert "order_id" not in report


def test_alignment_is_idempotent_and_keeps_rows(spark):
    df = spark.createDataFrame([(1, 2, 3, 4.0, " us", "c")] * 3,
                               "order_id bigint, customer_id int, product_id int, amount double, country string, x string")
    once = schema.align(df)
    twice = schema.align(once)
    assert once.collect() == twice.collect() and once.count() == 3
    assert once.first().country == " us"


def test_strict_mode(spark):
    df = spark.createDataFrame([(1, 2)], "order_id bigint, cust_id int")
    with pytest.raises(schema.SchemaDriftError) as err:
        schema.enforce_strict(df, "feed")
    assert ("cust_id", "extra") in err.value.drift and ("customer_id", "missing") in err.value.drift
    good = spark.createDataFrame([(1, 2, 3, 4.0, "US")], schema.ORDER_CONTRACT)
    assert schema.enforce_strict(good, "landing").count() == 1


def test_no_rows(spark):
    empty = spark.createDataFrame([], "order_id bigint, customer_id int")
    out = schema.align(empty)
    assert out.count() == 0 and out.schema.simpleString() == schema.ORDER_CONTRACT.simpleString()


def test_names_match_regardless_of_case_in_a_case_sensitive_session(spark):
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        df = spark.createDataFrame([(1, "2.5", "x")], "ORDER_ID bigint, Amount string, extra string")
        aligned = schema.align(df)
        row = aligned.first()
        assert (row.order_id, row.amount) == (1, 2.5)
        drift = {(r.column_name, r.change) for r in schema.drift_report(df, alert=False).collect()}
        assert ("amount", "type_changed") in drift and ("extra", "extra") in drift
        both = spark.createDataFrame([(1, 2.0, 3.0)], "order_id bigint, Amount double, amount double")
        assert schema.align(both).first().amount == 3.0
        assert {c for c, ch in schema.strict_drift(both)} == {"Amount", "customer_id", "product_id", "country"}
    finally:
        spark.conf.set("spark.sql.caseSensitive", "false")
