"""Quality-report jobs with a fixed run time, against their reference SQL."""

import datetime as dt

import pytest

from curata.plans import orders
from curata.plans.reference_sql import QUALITY_REPORT_FEED, QUALITY_REPORT_LANDING
from tests.conftest import duck, rows_of

RUN = dt.datetime(2026, 4, 1, 12, 0, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("job,sql", [(orders.quality_report_landing, QUALITY_REPORT_LANDING),
                                     (orders.quality_report_feed, QUALITY_REPORT_FEED)])
def test_report_matches_sql(spark, sf0001, job, sql):
    df = job(spark, sf0001, run_time=RUN)
    rows = df.collect()
    assert {r.checked_at.replace(tzinfo=None) for r in rows} == {RUN.replace(tzinfo=None)}
    assert rows_of([r[:4] for r in rows]) == rows_of(duck(sf0001).execute(sql).fetchall())
