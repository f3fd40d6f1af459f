"""Streaming curation and per-batch quality against the batch jobs, across a restart."""

import datetime as dt

from pyspark.sql import functions as F

from curata.operators import quality
from curata.operators.schema import ORDER_CONTRACT, align
from curata.streaming import orders as SO
from tests.conftest import rows_of

T0 = dt.datetime(2026, 3, 1)
SCHEMA = ("order_id bigint, customer_id int, product_id int, amount double, country string, "
          "coupon_code string, batch_id int, ingested_at timestamp")


def _orders(start_minute, rows):
    # Made-up landed orders; minutes give the arrival order.
    return [(o, c, p, a, k, None, 20260301 + (m // 1440), T0 + dt.timedelta(minutes=start_minute + m))
            for m, (o, c, p, a, k) in enumerate(rows)]


FIRST = _orders(0, [(1, 10, 1, 5.0, "US"), (2, 11, 1, -1.0, "US"), (2, 11, 1, 3.0, "IN"), (3, None, 2, 1.0, "UK"),
                    (1, 12, 1, 6.0, "US"), (4, 13, 3, float("nan"), "CA"), (None, 14, 1, 1.0, "US")])
SECOND = _orders(10_000, [(1, 10, 1, 5.0, "US"), (5, 15, 1, 2.0, "us"), (6, 16, 2, 2.0, None), (7, 17, 2, 9.0, "UK"),
                          (4, 13, 3, 4.0, "CA"), (7, 18, 2, 1.0, "UK")])


def test_stream_split_equals_batch_split_across_a_restart(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "zones"), str(tmp_path / "ckpt")
    for part in (FIRST, SECOND):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        q = SO.start_curation_stream(spark, landing, out, ckpt)
        q.awaitTermination()
        q.stop()
    batch = quality.split_clean_quarantine(align(spark.createDataFrame(FIRST + SECOND, SCHEMA), ORDER_CONTRACT,
                                                 carry=("ingested_at", "batch_id")))
    cols = [f.name for f in ORDER_CONTRACT.fields]
    assert rows_of(SO.read_zone(spark, out, "clean").select(*cols).collect()) == rows_of(batch.clean.select(*cols).collect())
    assert (rows_of(SO.read_zone(spark, out, "quarantine").select(*cols, "reasons").collect())
            == rows_of(batch.quarantine.select(*cols, "reasons").collect()))


def test_stream_quality_by_batch_across_a_restart(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "counts"), str(tmp_path / "ckpt")
    for part in (FIRST, SECOND):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        for q in SO.start_quality_streams(spark, landing, out, ckpt):
            q.awaitTermination()
            q.stop()
    got = {r.batch_id: r for r in SO.read_quality_by_batch(spark, out).collect()}
    df = spark.createDataFrame(FIRST + SECOND, SCHEMA)
    for batch_id, rows in df.groupBy("batch_id").agg(F.collect_list(F.struct("*")).alias("r")).collect():
        r = got[batch_id]
        assert r.total_count == len(rows)
        ids = [x.order_id for x in rows]
        assert r.duplicate_order_id == len(ids) - len(set(ids))
        assert r.negative_amount == sum(1 for x in rows if x.amount is not None and x.amount < 0)


def test_task_stream_holds_tasks_until_the_app_start_arrives(spark, tmp_path):
    import json
    from curata.sources import event_log as L
    from curata.streaming import event_log as SE

    def task(tid):
        return json.dumps({"Event": L.TASK_END, "Stage ID": 0, "Stage Attempt ID": 0,
                           "Task Info": {"Task ID": tid, "Attempt": 0, "Executor ID": "7", "Launch Time": 1000 + tid,
                                         "Finish Time": 2000 + tid, "Failed": False},
                           "Task Metrics": {"Executor Run Time": 10 * tid}})

    # Made-up log lines: the task lines land before the file's application start line.
    first = [("f", 3, task(1)), ("f", 4, task(2)), ("f", 5, '{"Event":"SparkListenerTaskEnd","Sta')]
    second = [("f", 1, json.dumps({"Event": L.APP_START, "App ID": "app-9", "Timestamp": 1})), ("f", 3, task(1))]
    src, out, ckpt = str(tmp_path / "lines"), str(tmp_path / "tasks"), str(tmp_path / "ckpt")
    schema = "log_file string, line_no bigint, line string"
    for part in (first, second):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(src)
        q = SE.start_task_stream(spark, src, out, ckpt)
        q.awaitTermination()
        q.stop()
    assert tuple(SE.line_counts(spark, out).first()) == (4, 1)
    got = rows_of(SE.read_tasks(spark, out).collect())
    want = rows_of(L.task_rows(L.events(spark.createDataFrame(first + second, schema))).collect())
    assert got == want and len(got) == 2
