"""Randomised orders: the split against a plain-Python statement of the rules."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from curata.operators import quality
from curata.operators.schema import ORDER_CONTRACT

ALLOWED = {"US", "IN", "UK", "CA"}
T0 = dt.datetime(2026, 3, 1)

# Made-up order rows with every kind of defect drawn at random.
row = st.tuples(
    st.one_of(st.none(), st.integers(1, 6)),
    st.one_of(st.none(), st.integers(1, 3)),
    st.one_of(st.none(), st.integers(0, 2)),
    st.one_of(st.none(), st.sampled_from([0.0, 1.5, -2.0, 7.25, float("nan")])),
    st.one_of(st.none(), st.sampled_from(["US", "IN", "us", " UK", "CA", ""])),
    st.integers(0, 3),
)


def valid(r):
    o, c, p, a, k, _ = r
    return (o is not None and c is not None and p is not None and a is not None and k is not None
            and not (a < 0) and k in ALLOWED)


def expected_clean(rows):
    best = {}
    for r in rows:
        if valid(r):
            key = (r[5], r[1], r[2], math.inf if math.isnan(r[3]) else r[3], r[4])
            if r[0] not in best or key < best[r[0]][0]:
                best[r[0]] = (key, r)
    return sorted((r[0], r[1], r[2], r[4]) for _, r in best.values())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, max_size=25))
def test_split_matches_plain_rules(spark, rows):
    data = [(o, c, p, a, k, T0 + dt.timedelta(minutes=m), 1) for o, c, p, a, k, m in rows]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ORDER_CONTRACT.fields)
    df = spark.createDataFrame(data, schema + ", ingested_at timestamp, batch_id int")
    split = quality.split_clean_quarantine(df)
    clean, quar = split.clean.collect(), split.quarantine.collect()
    assert len(clean) + len(quar) == len(rows)
    assert sorted((r.order_id, r.customer_id, r.product_id, r.country) for r in clean) == expected_clean(rows)
    assert all(r.reasons for r in quar)
    assert sum(1 for r in quar if r.reasons == ["duplicate_order_id"]) == sum(map(valid, rows)) - len(clean)
