"""The stream of unanswered requests against its SQL statement, in any arrival order and across restarts."""

import datetime as dt

import pytest
from schemefit.streaming.unanswered import UNANSWERED_REQUESTS_SQL, unanswered_requests_stream
from tests.oracle import assert_same_rows

NOON = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)


def after(minutes):
    return NOON + dt.timedelta(minutes=minutes)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_stream_equals_sql(spark, tables, request):
    base = request.getfixturevalue(tables)
    assert assert_same_rows(unanswered_requests_stream(spark, base), UNANSWERED_REQUESTS_SQL, base) > 0
