"""Join strategies, salting and layout operators: same rows, requested plans."""

import pytest
from pyspark.sql import functions as F

from curata.functions.numbers import parse_decimal_text
from curata.functions.salting import hash_partition
from curata.operators.metrics import revenue_by
from curata.operators import joins, layout


@pytest.fixture
def fact(spark):
    # Made-up orders: product 1 is hot, 5000 and -3 have no product.
    rows = [(i, i % 97, 1 if i % 3 else (i * 7) % 50, float(i % 500) + 0.25) for i in range(3000)]
    rows += [(3000, 1, 5000, 1.0), (3001, 2, -3, 2.0), (3002, 3, None, 3.0)]
    return spark.createDataFrame(rows, "order_id bigint, customer_id int, product_id int, amount double")


@pytest.fixture
def dim(spark):
    return spark.createDataFrame([(i, f"cat_{i % 10}") for i in range(100)], "product_id bigint, category string")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("strategy,node", [("broadcast", "BroadcastHashJoin"), ("merge", "SortMergeJoin"),
                                           ("shuffle_hash", "ShuffledHashJoin"), ("auto", "BroadcastHashJoin")])
def test_strategies_same_rows(fact, dim, strategy, node):
    plain = sorted(joins.enrich(fact, dim, strategy="broadcast").collect())
    out = joins.enrich(fact, dim, strategy=strategy)
    assert sorted(out.collect()) == plain
    out.collect()
    assert node in _plan(out)


def test_auto_leaves_the_choice_to_table_sizes(spark, fact, dim):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = joins.enrich(fact, dim, strategy="auto")
        assert sorted(out.collect()) == sorted(joins.enrich(fact, dim, strategy="broadcast").collect())
        assert "SortMergeJoin" in _plan(out)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_equals_plain_join(fact, dim, how):
    plain = sorted(joins.enrich(fact, dim, how=how).collect())
    assert sorted(joins.salted_join(fact, dim, how=how, buckets=16).collect()) == plain


def test_salted_join_rejects_right_and_full(fact, dim):
    for how in ("right", "full"):
        with pytest.raises(ValueError):
            joins.salted_join(fact, dim, how=how)


def test_band_join(spark):
    facts = spark.createDataFrame([(10.0,), (50.0,), (700.0,), (float("nan"),)], "amount double")
    bands = spark.createDataFrame([("a", 0.0, 50.0), ("b", 50.0, None)], "band string, lower double, upper double")
    got = sorted((r.amount, r.band) for r in joins.band_join(facts, bands, "amount").collect())
    assert got == [(10.0, "a"), (50.0, "b"), (700.0, "b")]


def test_partition_histogram_matches_partitioner(fact):
    clean = fact.filter(F.col("product_id").isNotNull())
    hist = {r.partition_id: r.rows for r in layout.partition_histogram(layout.repartition_by(clean, 8, ["product_id"])).collect()}
    predicted = {r.p: r.n for r in clean.groupBy(hash_partition("product_id", 8).alias("p"))
                 .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert hist == predicted and sum(hist.values()) == clean.count()
    assert clean.select(hash_partition(F.lit(1), 8)).first()[0] == 3


def test_salted_repartition_spreads_hot_key(fact):
    out = layout.salted_repartition(fact, "product_id", [1], buckets=64, n=8)
    assert sorted(out.drop("salt").collect()) == sorted(fact.collect())
    salts = {r.salt for r in out.filter(F.col("product_id") == 1).collect()}
    assert len(salts) > 1 and {r.salt for r in out.filter(F.col("product_id") != 1).collect()} == {0}
    hist = [r.rows for r in layout.partition_histogram(out).collect()]
    plain = [r.rows for r in layout.partition_histogram(layout.repartition_by(fact, 8, ["product_id"])).collect()]
    assert max(hist) < max(plain)


def test_coalesce_has_no_exchange(fact):
    out = layout.coalesce_partitions(fact, 3)
    assert layout.partition_count(out) <= 3 and sorted(out.collect()) == sorted(fact.collect())
    assert "Exchange" not in _plan(out)


def test_hot_keys_and_skew_profile(fact):
    hot = {(r.key_column, r.key_value) for r in layout.hot_keys(fact, ["product_id", "customer_id"], 0.5).collect()}
    assert hot == {("product_id", "1")}
    prof = {r.key_column: r for r in layout.skew_profile(fact, ["product_id", "customer_id"], 8).collect()}
    assert prof["product_id"].top_value == "1" and prof["product_id"].min_max_over_mean > 4
    assert prof["customer_id"].min_max_over_mean < 1.2


def test_totals_are_plain_sums(spark):
    df = spark.createDataFrame([("small", 0.004)] * 1000 + [("large", 1e17), ("large", 1e17), ("none", None)],
                               "g string, amount double")
    got = {r.g: r.total_amount for r in revenue_by(df, ["g"]).collect()}
    assert got["small"] == pytest.approx(4.0) and got["large"] == 2e17 and got["none"] is None


def test_parse_decimal_text(spark):
    cases = [("123.45", 123.45), (" 7.5 ", 7.5), ("-12.30", -12.3), ("1e3", 1000.0), ("1,234.50", None),
             ("x", None), ("12.5\n", None), ("", None), (None, None), (".5", 0.5), ("Infinity", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_decimal_text("t")).collect()]
    assert got == [e for _, e in cases]
    nan = spark.createDataFrame([("NaN",)], "t string").select(parse_decimal_text("t")).first()[0]
    assert nan != nan


def test_no_python_udfs_in_batch_plans(spark, sf0001):
    from curata.plans import orders
    for name in ("revenue_top_groups", "country_category_grid", "salted_enrich_join", "split_counts"):
        plan = _plan(getattr(orders, name)(spark, sf0001))
        assert "Python" not in plan and "ArrowEval" not in plan
